-- Orders, paid amount and orders with an invalid payment per largest installment count.
WITH roll AS (
  SELECT order_id, sum(payment_value) AS amount, max(payment_installments) AS max_inst,
         bool_or(payment_value < 0 OR (payment_value = 0 AND payment_type IS NOT NULL AND payment_type <> 'voucher')) AS invalid
  FROM raw_payments GROUP BY 1)
SELECT r.max_inst AS max_installments, count(*) AS n_orders,
       CAST(sum(coalesce(r.amount, 0)) AS DECIMAL(22,2)) AS total_amount,
       count(*) FILTER (WHERE coalesce(r.invalid, false)) AS n_invalid
FROM raw_orders o LEFT JOIN roll r ON r.order_id = o.order_id
GROUP BY 1
