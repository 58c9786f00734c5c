WITH months AS (
    SELECT order_id, CAST(date_trunc('month', order_purchase_timestamp) AS TIMESTAMP) AS order_month FROM raw_orders
), paid AS (
    SELECT m.order_month, count(*) AS n_payments, coalesce(sum(p.payment_value), 0) AS paid,
           coalesce(sum(p.payment_value) FILTER (p.payment_value > 0), 0) AS revenue
    FROM raw_payments p LEFT JOIN months m USING (order_id) GROUP BY m.order_month
), rows_wanted AS (
    SELECT DISTINCT order_month FROM months UNION SELECT order_month FROM paid
)
SELECT w.order_month, coalesce(p.n_payments, 0) AS n_payments,
       CAST(coalesce(p.paid, 0) AS DECIMAL(22, 2)) AS paid_amount, CAST(coalesce(p.revenue, 0) AS DECIMAL(22, 2)) AS revenue_amount,
       CAST(CASE WHEN w.order_month IS NULL THEN 0 ELSE coalesce(p.paid, 0) END AS DECIMAL(22, 2)) AS order_mart_amount,
       CAST(CASE WHEN w.order_month IS NULL THEN 0 ELSE coalesce(p.revenue, 0) END AS DECIMAL(22, 2)) AS revenue_mart_amount,
       w.order_month IS NOT NULL OR (coalesce(p.paid, 0) = 0 AND coalesce(p.revenue, 0) = 0) AS balanced
FROM rows_wanted w LEFT JOIN paid p ON p.order_month IS NOT DISTINCT FROM w.order_month
