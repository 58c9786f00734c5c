-- Silver orders: lower-cased status, calendar days to delivery and two never-NULL flags.
WITH o AS (SELECT *, lower(order_status) AS status FROM raw_orders)
SELECT order_id, customer_id, status AS order_status,
       order_purchase_timestamp, order_approved_at, order_delivered_carrier_date,
       order_delivered_customer_date, order_estimated_delivery_date,
       CAST(date_diff('day', CAST(order_purchase_timestamp AS DATE),
                      CAST(order_delivered_customer_date AS DATE)) AS INTEGER) AS days_to_deliver,
       CASE WHEN order_approved_at > order_delivered_carrier_date
              OR order_approved_at > order_delivered_customer_date
              OR order_delivered_carrier_date > order_delivered_customer_date THEN false
            ELSE true END AS is_date_sequence_valid,
       CASE WHEN order_approved_at IS NULL
                 AND status NOT IN ('canceled', 'created', 'processing', 'unavailable') THEN false
            WHEN order_delivered_carrier_date IS NULL
                 AND status NOT IN ('canceled', 'created', 'processing', 'unavailable',
                                    'invoiced', 'approved') THEN false
            WHEN order_delivered_customer_date IS NULL AND status = 'delivered' THEN false
            ELSE true END AS is_null_delivery_consistent
FROM o
