WITH paid AS (
    SELECT order_id, coalesce(sum(payment_value), 0) AS amount,
           bool_or(coalesce(payment_value < 0 OR (payment_value = 0 AND payment_type <> 'voucher'), false)) AS invalid
    FROM raw_payments GROUP BY order_id
), persons AS (
    SELECT c.customer_unique_id, max(o.order_purchase_timestamp) AS last_order_date,
           count(*) AS n_orders, CAST(sum(coalesce(p.amount, 0)) AS DECIMAL(22, 2)) AS total_spend
    FROM raw_orders o JOIN raw_customers c USING (customer_id) LEFT JOIN paid p USING (order_id)
    WHERE NOT coalesce(p.invalid, false)
    GROUP BY c.customer_unique_id
), dated AS (
    SELECT *, CAST(date_diff('day', CAST(last_order_date AS DATE), max(CAST(last_order_date AS DATE)) OVER ()) AS INTEGER) AS recency_days
    FROM persons
)
SELECT customer_unique_id, last_order_date, recency_days, n_orders, total_spend,
       CAST(1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER () AS INTEGER) AS recency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY n_orders) - 1) // count(*) OVER () AS INTEGER) AS frequency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY total_spend) - 1) // count(*) OVER () AS INTEGER) AS spend_score
FROM dated
