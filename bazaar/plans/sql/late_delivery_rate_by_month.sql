-- Share of delivered orders delivered after the promised calendar date, per purchase month.
WITH g AS (
  SELECT CAST(date_trunc('month', order_purchase_timestamp) AS TIMESTAMP) AS order_month, count(*) AS n,
         count(*) FILTER (WHERE CAST(order_delivered_customer_date AS DATE) > CAST(order_estimated_delivery_date AS DATE)) AS late
  FROM raw_orders WHERE order_delivered_customer_date IS NOT NULL GROUP BY 1)
SELECT order_month, n AS n_delivered, late AS n_late,
       CAST(CAST((2 * late * 10000 + n) // (2 * n) AS DECIMAL(38,0)) * 0.01::DECIMAL(3,2) AS DECIMAL(5,2)) AS pct_late
FROM g
