-- First five orders by order id.
SELECT * FROM raw_orders ORDER BY order_id LIMIT 5
