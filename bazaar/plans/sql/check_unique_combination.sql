-- Payment keys found in more than one row.
SELECT order_id, payment_sequential, count(*) AS n_records FROM raw_payments
GROUP BY order_id, payment_sequential HAVING count(*) > 1
