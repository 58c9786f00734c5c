WITH paid AS (
    SELECT date_trunc('month', o.order_purchase_timestamp) AS order_month, CAST(p.payment_value * 100 AS BIGINT) AS cents,
           CASE WHEN p.payment_installments BETWEEN 1 AND 24 THEN p.payment_installments ELSE 1 END AS k
    FROM raw_payments p JOIN raw_orders o USING (order_id)
    WHERE p.payment_value > 0
), due AS (
    SELECT order_month, i, cents // k + CASE WHEN i = 0 THEN cents % k ELSE 0 END AS cents
    FROM (SELECT *, unnest(range(k)) AS i FROM paid)
)
SELECT CAST(order_month + to_months(CAST(i AS INTEGER)) AS TIMESTAMP) AS due_month, count(*) AS n_installments,
       CAST(sum(cents) / CAST(100 AS DECIMAL(5, 0)) AS DECIMAL(22, 2)) AS due_amount,
       CAST(coalesce(sum(cents) FILTER (i > 0), 0) / CAST(100 AS DECIMAL(5, 0)) AS DECIMAL(22, 2)) AS carried_amount
FROM due GROUP BY due_month
