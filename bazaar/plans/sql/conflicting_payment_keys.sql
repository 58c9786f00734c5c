-- Payment keys whose rows differ.
WITH v AS (SELECT order_id, payment_sequential, payment_value, count(*) AS n FROM raw_payments
           GROUP BY order_id, payment_sequential, payment_type, payment_installments, payment_value)
SELECT order_id, payment_sequential, count(*) AS n_versions, CAST(sum(n) AS BIGINT) AS n_rows,
       min(payment_value) AS min_value, max(payment_value) AS max_value
FROM v GROUP BY 1, 2 HAVING count(*) > 1
