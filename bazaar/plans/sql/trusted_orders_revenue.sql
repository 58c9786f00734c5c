-- Orders with no invalid payment, orders without payments included.
WITH roll AS (
  SELECT order_id, sum(payment_value) AS amount,
         bool_or(payment_value < 0 OR (payment_value = 0 AND payment_type IS NOT NULL AND payment_type <> 'voucher')) AS invalid
  FROM raw_payments GROUP BY 1),
ranked AS (
  SELECT order_id, CASE WHEN payment_type = 'not_defined' THEN 'unknown' ELSE payment_type END AS t,
         row_number() OVER (PARTITION BY order_id ORDER BY payment_value DESC, payment_sequential,
                            CASE WHEN payment_type = 'not_defined' THEN 'unknown' ELSE payment_type END ASC NULLS FIRST) AS rn
  FROM raw_payments WHERE payment_value IS NOT NULL)
SELECT o.order_id, c.customer_unique_id, lower(o.order_status) AS order_status, o.order_purchase_timestamp,
       CAST(coalesce(r.amount, 0) AS DECIMAL(22,2)) AS total_payment_amount, k.t AS payment_type_primary,
       upper(trim(c.customer_state, ' ')) AS customer_state
FROM raw_orders o LEFT JOIN roll r ON r.order_id = o.order_id
LEFT JOIN ranked k ON k.order_id = o.order_id AND k.rn = 1
LEFT JOIN raw_customers c ON c.customer_id = o.customer_id
WHERE NOT coalesce(r.invalid, false)
