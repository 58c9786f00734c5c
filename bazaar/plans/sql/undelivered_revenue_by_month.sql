WITH revenue AS (
    SELECT order_id, sum(payment_value) AS amount FROM raw_payments WHERE payment_value > 0 GROUP BY order_id
), months AS (
    SELECT unnest(generate_series(date_trunc('month', min(order_purchase_timestamp)), date_trunc('month', max(order_purchase_timestamp)), INTERVAL 1 MONTH)) AS position_month
    FROM raw_orders
)
SELECT CAST(m.position_month AS TIMESTAMP) AS position_month, count(o.order_id) AS n_open,
       count(*) FILTER (o.order_estimated_delivery_date < m.position_month + INTERVAL 1 MONTH) AS n_overdue,
       CAST(coalesce(sum(r.amount), 0) AS DECIMAL(22, 2)) AS open_revenue
FROM months m
LEFT JOIN raw_orders o ON o.order_purchase_timestamp < m.position_month + INTERVAL 1 MONTH
    AND (o.order_delivered_customer_date IS NULL OR o.order_delivered_customer_date >= m.position_month + INTERVAL 1 MONTH)
    AND lower(o.order_status) IS DISTINCT FROM 'canceled'
LEFT JOIN revenue r USING (order_id)
GROUP BY m.position_month
