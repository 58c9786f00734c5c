-- Silver orders with no approval time.
SELECT order_id, lower(order_status) AS order_status, order_approved_at
FROM raw_orders WHERE order_approved_at IS NULL
