-- Promised versus actual delivery days per purchase month and cleaned customer state, with orders
-- delivered before, on and after the promised calendar day; means and shares rounded half away from zero.
WITH o AS (
  SELECT customer_id,
         CAST(date_trunc('month', order_purchase_timestamp) AS TIMESTAMP) AS order_month,
         date_diff('day', CAST(order_purchase_timestamp AS DATE), CAST(order_estimated_delivery_date AS DATE)) AS promised,
         date_diff('day', CAST(order_purchase_timestamp AS DATE), CAST(order_delivered_customer_date AS DATE)) AS actual,
         date_diff('day', CAST(order_estimated_delivery_date AS DATE), CAST(order_delivered_customer_date AS DATE)) AS slip
  FROM raw_orders
  WHERE order_delivered_customer_date IS NOT NULL AND order_estimated_delivery_date IS NOT NULL),
g AS (
  SELECT o.order_month, upper(trim(c.customer_state, ' ')) AS customer_state, count(*) AS n,
         sum(promised) AS sp, count(promised) AS np, sum(actual) AS sa, count(actual) AS na,
         count(*) FILTER (WHERE slip < 0) AS early,
         count(*) FILTER (WHERE slip = 0) AS on_time,
         count(*) FILTER (WHERE slip > 0) AS late
  FROM o LEFT JOIN raw_customers c ON c.customer_id = o.customer_id
  GROUP BY 1, 2)
SELECT order_month, customer_state, n AS n_delivered,
       CASE WHEN np > 0 THEN CAST(CAST(sign(sp) * ((2 * abs(sp) * 100 + np) // (2 * np)) AS DECIMAL(38,0))
                                  * 0.01::DECIMAL(3,2) AS DECIMAL(12,2)) END AS avg_promised_days,
       CASE WHEN na > 0 THEN CAST(CAST(sign(sa) * ((2 * abs(sa) * 100 + na) // (2 * na)) AS DECIMAL(38,0))
                                  * 0.01::DECIMAL(3,2) AS DECIMAL(12,2)) END AS avg_actual_days,
       early AS n_early, on_time AS n_on_time, late AS n_late,
       CAST(CAST((2 * early * 10000 + n) // (2 * n) AS DECIMAL(38,0)) * 0.01::DECIMAL(3,2) AS DECIMAL(5,2)) AS pct_early,
       CAST(CAST((2 * on_time * 10000 + n) // (2 * n) AS DECIMAL(38,0)) * 0.01::DECIMAL(3,2) AS DECIMAL(5,2)) AS pct_on_time,
       CAST(CAST((2 * late * 10000 + n) // (2 * n) AS DECIMAL(38,0)) * 0.01::DECIMAL(3,2) AS DECIMAL(5,2)) AS pct_late
FROM g
