-- Orders per purchase month and trimmed, lower-cased status.
SELECT CAST(date_trunc('month', order_purchase_timestamp) AS TIMESTAMP) AS order_month,
       lower(trim(order_status, ' ')) AS order_status, count(*) AS n_orders
FROM raw_orders GROUP BY 1, 2
