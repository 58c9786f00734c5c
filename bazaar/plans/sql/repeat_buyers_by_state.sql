-- Persons with orders and repeat buyers per state of the latest address (a NULL state is a group).
WITH j AS (
  SELECT c.customer_unique_id, upper(trim(c.customer_state, ' ')) AS state,
         count(*) OVER (PARTITION BY c.customer_unique_id) AS n_orders,
         row_number() OVER (PARTITION BY c.customer_unique_id
                            ORDER BY o.order_purchase_timestamp DESC, o.order_id DESC) AS rn
  FROM raw_customers c JOIN raw_orders o ON o.customer_id = c.customer_id),
g AS (SELECT state AS customer_state, count(*) AS n, count(*) FILTER (WHERE n_orders > 1) AS r
      FROM j WHERE rn = 1 GROUP BY 1)
SELECT customer_state, n AS n_persons, r AS n_repeat,
       CAST(CAST((2 * r * 10000 + n) // (2 * n) AS DECIMAL(38,0)) * 0.01::DECIMAL(3,2) AS DECIMAL(5,2)) AS pct_repeat
FROM g
