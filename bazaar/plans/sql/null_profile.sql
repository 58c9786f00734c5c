-- NULLs per order column with a half-up rounded percentage.
WITH n AS (
  SELECT count(*) AS total,
         count(*) FILTER (WHERE order_id IS NULL) AS c1,
         count(*) FILTER (WHERE customer_id IS NULL) AS c2,
         count(*) FILTER (WHERE order_status IS NULL) AS c3,
         count(*) FILTER (WHERE order_purchase_timestamp IS NULL) AS c4,
         count(*) FILTER (WHERE order_approved_at IS NULL) AS c5,
         count(*) FILTER (WHERE order_delivered_carrier_date IS NULL) AS c6,
         count(*) FILTER (WHERE order_delivered_customer_date IS NULL) AS c7,
         count(*) FILTER (WHERE order_estimated_delivery_date IS NULL) AS c8
  FROM raw_orders),
u AS (
  SELECT 'order_id' AS column_name, c1 AS null_count, total FROM n
  UNION ALL SELECT 'customer_id', c2, total FROM n
  UNION ALL SELECT 'order_status', c3, total FROM n
  UNION ALL SELECT 'order_purchase_timestamp', c4, total FROM n
  UNION ALL SELECT 'order_approved_at', c5, total FROM n
  UNION ALL SELECT 'order_delivered_carrier_date', c6, total FROM n
  UNION ALL SELECT 'order_delivered_customer_date', c7, total FROM n
  UNION ALL SELECT 'order_estimated_delivery_date', c8, total FROM n)
SELECT column_name, CAST(null_count AS BIGINT) AS null_count, CAST(total AS BIGINT) AS total_rows,
       CAST(CAST((2 * null_count * 10000 + total) // (2 * total) AS DECIMAL(38,0)) * 0.01::DECIMAL(3,2)
            AS DECIMAL(5,2)) AS null_pct
FROM u
