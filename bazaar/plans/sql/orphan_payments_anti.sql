-- Raw payments whose order id is NULL or matches no order.
SELECT p.* FROM raw_payments p
WHERE NOT EXISTS (SELECT 1 FROM raw_orders o WHERE o.order_id = p.order_id)
