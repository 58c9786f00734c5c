-- Customer rows whose city is NULL, a placeholder or padded with spaces.
SELECT customer_id, customer_city FROM raw_customers
WHERE customer_city IS NULL OR customer_city IN ('', 'none') OR customer_city <> trim(customer_city, ' ')
