-- Person keys on more than one customer row.
SELECT customer_unique_id AS unique_field, count(*) AS n_records FROM raw_customers
WHERE customer_unique_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1
