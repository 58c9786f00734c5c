-- Customer rows against distinct customer and person ids.
SELECT count(*) AS n_rows, count(DISTINCT customer_id) AS n_customer_id,
       count(DISTINCT customer_unique_id) AS n_customer_unique_id
FROM raw_customers
