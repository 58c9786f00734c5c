-- Payment rows found two or more times with identical content.
SELECT order_id, payment_sequential, payment_type, payment_installments, payment_value, count(*) AS n_copies
FROM raw_payments GROUP BY ALL HAVING count(*) >= 2
