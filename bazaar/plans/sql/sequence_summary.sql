-- For every pair of milestones, reversals and the largest calendar-day gap.
WITH m AS (
  SELECT order_purchase_timestamp AS purchase, order_approved_at AS approved,
         order_delivered_carrier_date AS carrier, order_delivered_customer_date AS delivered
  FROM raw_orders),
pairs AS (
  SELECT 'purchase' AS earlier, 'approved' AS later, purchase AS a, approved AS b FROM m
  UNION ALL SELECT 'purchase', 'carrier', purchase, carrier FROM m
  UNION ALL SELECT 'purchase', 'delivered', purchase, delivered FROM m
  UNION ALL SELECT 'approved', 'carrier', approved, carrier FROM m
  UNION ALL SELECT 'approved', 'delivered', approved, delivered FROM m
  UNION ALL SELECT 'carrier', 'delivered', carrier, delivered FROM m)
SELECT earlier, later, count(*) FILTER (WHERE a > b) AS violations,
       CAST(max(date_diff('day', CAST(b AS DATE), CAST(a AS DATE))) FILTER (WHERE a > b) AS INTEGER) AS max_gap_days
FROM pairs GROUP BY earlier, later
