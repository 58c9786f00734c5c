-- Silver customers: ZIP as five characters, city trimmed and lower-cased, state trimmed and upper-cased.
SELECT customer_id,
       customer_unique_id,
       lpad(CAST(customer_zip_code_prefix AS VARCHAR), 5, '0') AS customer_zip_code_prefix,
       lower(trim(customer_city, ' ')) AS customer_city,
       upper(trim(customer_state, ' ')) AS customer_state
FROM raw_customers
