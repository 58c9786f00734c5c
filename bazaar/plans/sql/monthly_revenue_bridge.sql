-- Revenue moves per month: every person met with every month of the axis, then compared with the month before.
WITH p AS (SELECT order_id, sum(payment_value) AS revenue FROM raw_payments WHERE payment_value > 0 GROUP BY 1),
s AS (SELECT c.customer_unique_id AS person, CAST(date_trunc('month', o.order_purchase_timestamp) AS TIMESTAMP) AS m, sum(p.revenue) AS spend
      FROM p JOIN raw_orders o ON o.order_id = p.order_id LEFT JOIN raw_customers c ON c.customer_id = o.customer_id GROUP BY 1, 2),
axis AS (SELECT unnest(generate_series((SELECT min(m) FROM s), (SELECT max(m) FROM s), INTERVAL 1 MONTH)) AS m),
persons AS (SELECT person, min(m) AS first_month FROM s GROUP BY 1),
g AS (SELECT a.m, q.person, q.first_month, coalesce(n.spend, 0) AS now, coalesce(b.spend, 0) AS before
      FROM axis a CROSS JOIN persons q
      LEFT JOIN s n ON n.person IS NOT DISTINCT FROM q.person AND n.m = a.m
      LEFT JOIN s b ON b.person IS NOT DISTINCT FROM q.person AND b.m = a.m - INTERVAL 1 MONTH)
SELECT m AS order_month,
       CAST(sum(before) AS DECIMAL(22,2)) AS opening_revenue,
       CAST(coalesce(sum(now) FILTER (WHERE person IS NOT NULL AND m = first_month), 0) AS DECIMAL(22,2)) AS new_revenue,
       CAST(coalesce(sum(now) FILTER (WHERE person IS NOT NULL AND m > first_month AND before = 0), 0) AS DECIMAL(22,2)) AS returning_revenue,
       CAST(coalesce(sum(now - before) FILTER (WHERE person IS NOT NULL AND before > 0 AND now > before), 0) AS DECIMAL(22,2)) AS increased_revenue,
       CAST(coalesce(sum(before - now) FILTER (WHERE person IS NOT NULL AND now > 0 AND now < before), 0) AS DECIMAL(22,2)) AS decreased_revenue,
       CAST(coalesce(sum(before) FILTER (WHERE person IS NOT NULL AND now = 0), 0) AS DECIMAL(22,2)) AS lost_revenue,
       CAST(coalesce(sum(now - before) FILTER (WHERE person IS NULL), 0) AS DECIMAL(22,2)) AS unidentified_change,
       CAST(sum(now) AS DECIMAL(22,2)) AS closing_revenue
FROM g GROUP BY m
