-- Stored spellings of the order status, NULL included.
SELECT DISTINCT order_status FROM raw_orders
