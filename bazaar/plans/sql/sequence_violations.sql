-- Orders approved after carrier pickup.
SELECT order_id, order_approved_at, order_delivered_carrier_date FROM raw_orders
WHERE order_approved_at > order_delivered_carrier_date
