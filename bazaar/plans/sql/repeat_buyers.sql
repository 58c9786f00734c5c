-- Persons with more than one customer row, most first.
SELECT customer_unique_id, count(*) AS n_rows FROM raw_customers
GROUP BY customer_unique_id HAVING count(*) > 1 ORDER BY n_rows DESC
