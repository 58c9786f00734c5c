-- Qualifying revenue per purchase month and cleaned state of the order's own customer row.
WITH p AS (SELECT order_id, sum(payment_value) AS revenue FROM raw_payments WHERE payment_value > 0 GROUP BY 1)
SELECT CAST(date_trunc('month', o.order_purchase_timestamp) AS TIMESTAMP) AS order_month,
       upper(trim(c.customer_state, ' ')) AS customer_state,
       count(*) AS total_orders, CAST(sum(p.revenue) AS DECIMAL(22,2)) AS total_revenue
FROM p JOIN raw_orders o ON o.order_id = p.order_id
LEFT JOIN raw_customers c ON c.customer_id = o.customer_id
GROUP BY 1, 2
