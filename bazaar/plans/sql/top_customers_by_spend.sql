-- The 100 persons who paid most over orders without invalid payments.
WITH roll AS (
  SELECT order_id, sum(payment_value) AS amount,
         bool_or(payment_value < 0 OR (payment_value = 0 AND payment_type IS NOT NULL AND payment_type <> 'voucher')) AS invalid
  FROM raw_payments GROUP BY 1),
f AS (
  SELECT c.customer_unique_id, coalesce(r.amount, 0) AS amount
  FROM raw_orders o LEFT JOIN roll r ON r.order_id = o.order_id
  LEFT JOIN raw_customers c ON c.customer_id = o.customer_id
  WHERE NOT coalesce(r.invalid, false) AND c.customer_unique_id IS NOT NULL),
s AS (SELECT customer_unique_id, CAST(sum(amount) AS DECIMAL(22,2)) AS total_spend, count(*) AS n_orders FROM f GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY total_spend DESC, customer_unique_id) AS INTEGER) AS position,
       customer_unique_id, total_spend, n_orders
FROM s ORDER BY total_spend DESC, customer_unique_id LIMIT 100
