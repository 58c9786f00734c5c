-- Delivery days per customer state over orders with milestones in order; mean rounded half away from zero.
WITH o AS (
  SELECT customer_id,
         date_diff('day', CAST(order_purchase_timestamp AS DATE), CAST(order_delivered_customer_date AS DATE)) AS d
  FROM raw_orders
  WHERE order_delivered_customer_date IS NOT NULL
    AND NOT coalesce(order_approved_at > order_delivered_carrier_date
                     OR order_approved_at > order_delivered_customer_date
                     OR order_delivered_carrier_date > order_delivered_customer_date, false)),
g AS (
  SELECT upper(trim(c.customer_state, ' ')) AS customer_state, count(*) AS n, sum(d) AS s, max(d) AS mx
  FROM o LEFT JOIN raw_customers c ON c.customer_id = o.customer_id GROUP BY 1)
SELECT customer_state, n AS n_orders,
       CAST(CAST(sign(s) * ((2 * abs(s) * 100 + n) // (2 * n)) AS DECIMAL(38,0)) * 0.01::DECIMAL(3,2)
            AS DECIMAL(12,2)) AS avg_days,
       CAST(mx AS INTEGER) AS max_days
FROM g
