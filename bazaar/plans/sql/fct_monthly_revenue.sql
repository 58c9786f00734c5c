-- Monthly revenue from valid positive payments of existing orders; exact half-up rounding in integer cents.
WITH p AS (
  SELECT order_id, payment_value,
         CASE WHEN payment_type = 'not_defined' THEN 'unknown' ELSE payment_type END AS payment_type
  FROM raw_payments
  WHERE payment_value > 0),
j AS (
  SELECT CAST(date_trunc('month', o.order_purchase_timestamp) AS TIMESTAMP) AS order_month,
         o.order_id, p.payment_type, CAST(p.payment_value * 100 AS HUGEINT) AS cents
  FROM p JOIN raw_orders o ON o.order_id = p.order_id),
m AS (
  SELECT order_month, count(DISTINCT order_id) AS n_orders, count(*) AS n_rows, sum(cents) AS total,
         coalesce(sum(cents) FILTER (WHERE payment_type = 'credit_card'), 0) AS cc,
         coalesce(sum(cents) FILTER (WHERE payment_type = 'boleto'), 0) AS bo,
         coalesce(sum(cents) FILTER (WHERE payment_type = 'voucher'), 0) AS vo,
         coalesce(sum(cents) FILTER (WHERE payment_type = 'debit_card'), 0) AS dc
  FROM j GROUP BY order_month)
SELECT order_month,
       CAST(n_orders AS BIGINT) AS total_orders,
       CAST(CAST(total AS DECIMAL(38,0)) * 0.01::DECIMAL(3,2) AS DECIMAL(22,2)) AS total_revenue,
       CAST(CAST((2 * total * 10000 + n_rows) // (2 * n_rows) AS DECIMAL(38,0)) * 0.000001::DECIMAL(7,6) AS DECIMAL(18,6)) AS avg_payment_value,
       CAST(CAST((2 * total * 10000 + n_orders) // (2 * n_orders) AS DECIMAL(38,0)) * 0.000001::DECIMAL(7,6) AS DECIMAL(18,6)) AS avg_order_value,
       CAST(CAST(cc AS DECIMAL(38,0)) * 0.01::DECIMAL(3,2) AS DECIMAL(22,2)) AS revenue_credit_card,
       CAST(CAST(bo AS DECIMAL(38,0)) * 0.01::DECIMAL(3,2) AS DECIMAL(22,2)) AS revenue_boleto,
       CAST(CAST(vo AS DECIMAL(38,0)) * 0.01::DECIMAL(3,2) AS DECIMAL(22,2)) AS revenue_voucher,
       CAST(CAST(dc AS DECIMAL(38,0)) * 0.01::DECIMAL(3,2) AS DECIMAL(22,2)) AS revenue_debit_card,
       CAST(CAST((2 * cc * 10000 + total) // (2 * total) AS DECIMAL(38,0)) * 0.01::DECIMAL(3,2) AS DECIMAL(5,2)) AS pct_credit_card,
       CAST(CAST((2 * bo * 10000 + total) // (2 * total) AS DECIMAL(38,0)) * 0.01::DECIMAL(3,2) AS DECIMAL(5,2)) AS pct_boleto,
       CAST(CAST((2 * vo * 10000 + total) // (2 * total) AS DECIMAL(38,0)) * 0.01::DECIMAL(3,2) AS DECIMAL(5,2)) AS pct_voucher,
       CAST(CAST((2 * dc * 10000 + total) // (2 * total) AS DECIMAL(38,0)) * 0.01::DECIMAL(3,2) AS DECIMAL(5,2)) AS pct_debit_card
FROM m
ORDER BY order_month
