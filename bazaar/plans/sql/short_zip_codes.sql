-- Customer rows whose postal prefix has fewer than five digits.
SELECT customer_id, customer_zip_code_prefix,
       CAST(length(CAST(customer_zip_code_prefix AS VARCHAR)) AS INTEGER) AS current_len
FROM raw_customers WHERE length(CAST(customer_zip_code_prefix AS VARCHAR)) < 5
