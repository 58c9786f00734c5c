-- Qualifying revenue by payment type per purchase month and cleaned state of the order's customer row,
-- with the type's share of the (month, state) revenue rounded half away from zero.
WITH p AS (
  SELECT order_id,
         CASE WHEN payment_type = 'not_defined' THEN 'unknown' ELSE payment_type END AS payment_type,
         sum(payment_value) AS revenue
  FROM raw_payments WHERE payment_value > 0 GROUP BY 1, 2),
m AS (
  SELECT CAST(date_trunc('month', o.order_purchase_timestamp) AS TIMESTAMP) AS order_month,
         upper(trim(c.customer_state, ' ')) AS customer_state, p.payment_type,
         count(*) AS n_orders, CAST(sum(p.revenue) AS DECIMAL(22,2)) AS revenue
  FROM p JOIN raw_orders o ON o.order_id = p.order_id
  LEFT JOIN raw_customers c ON c.customer_id = o.customer_id
  GROUP BY 1, 2, 3),
t AS (
  SELECT *, CAST(revenue * 100 AS HUGEINT) AS part,
         CAST(sum(revenue) OVER (PARTITION BY order_month, customer_state) * 100 AS HUGEINT) AS total
  FROM m)
SELECT order_month, customer_state, payment_type, n_orders, revenue,
       CAST(CAST((2 * part * 10000 + total) // (2 * total) AS DECIMAL(38,0)) * 0.01::DECIMAL(3,2)
            AS DECIMAL(5,2)) AS pct_of_revenue
FROM t
