-- Previous order of the same person and the calendar days since it.
WITH j AS (
  SELECT c.customer_unique_id, o.order_id, o.order_purchase_timestamp AS ts,
         lag(o.order_id) OVER w AS prev_order_id, lag(o.order_purchase_timestamp) OVER w AS prev_ts
  FROM raw_orders o JOIN raw_customers c ON c.customer_id = o.customer_id
  WINDOW w AS (PARTITION BY c.customer_unique_id ORDER BY o.order_purchase_timestamp, o.order_id))
SELECT customer_unique_id, order_id, prev_order_id,
       CAST(date_diff('day', CAST(prev_ts AS DATE), CAST(ts AS DATE)) AS INTEGER) AS gap_days
FROM j WHERE prev_order_id IS NOT NULL
