-- Boundaries crossed between consecutive milestones of each order.
SELECT order_id,
       date_diff('minute', order_purchase_timestamp, order_approved_at) AS approve_minutes,
       date_diff('hour', order_approved_at, order_delivered_carrier_date) AS carrier_hours,
       CAST(date_diff('day', CAST(order_delivered_carrier_date AS DATE), CAST(order_delivered_customer_date AS DATE)) AS INTEGER) AS deliver_days
FROM raw_orders
