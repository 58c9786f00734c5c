-- Persons per first-purchase month with an order k months later.
WITH a AS (
  SELECT DISTINCT c.customer_unique_id, CAST(date_trunc('month', o.order_purchase_timestamp) AS TIMESTAMP) AS m
  FROM raw_orders o JOIN raw_customers c ON c.customer_id = o.customer_id),
f AS (SELECT customer_unique_id, min(m) AS cohort_month FROM a GROUP BY 1)
SELECT f.cohort_month,
       CAST((year(a.m) * 12 + month(a.m)) - (year(f.cohort_month) * 12 + month(f.cohort_month)) AS INTEGER) AS month_offset,
       count(*) AS n_persons
FROM a JOIN f USING (customer_unique_id) GROUP BY 1, 2
