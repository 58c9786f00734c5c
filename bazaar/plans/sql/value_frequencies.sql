-- Customer rows per stored state, largest first.
SELECT customer_state, count(*) AS n_rows FROM raw_customers GROUP BY customer_state ORDER BY n_rows DESC
