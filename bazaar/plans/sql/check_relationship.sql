-- Payments with a non-NULL order id that matches no order.
SELECT p.order_id, p.payment_sequential, p.payment_value FROM raw_payments p
WHERE p.order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM raw_orders o WHERE o.order_id = p.order_id)
