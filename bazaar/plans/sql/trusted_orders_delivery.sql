-- Orders whose milestones are in a valid sequence.
SELECT o.order_id, lower(o.order_status) AS order_status, o.order_purchase_timestamp, o.order_delivered_customer_date,
       CAST(date_diff('day', CAST(o.order_purchase_timestamp AS DATE), CAST(o.order_delivered_customer_date AS DATE)) AS INTEGER) AS days_to_deliver,
       upper(trim(c.customer_state, ' ')) AS customer_state
FROM raw_orders o LEFT JOIN raw_customers c ON c.customer_id = o.customer_id
WHERE NOT coalesce(o.order_approved_at > o.order_delivered_carrier_date
                   OR o.order_approved_at > o.order_delivered_customer_date
                   OR o.order_delivered_carrier_date > o.order_delivered_customer_date, false)
