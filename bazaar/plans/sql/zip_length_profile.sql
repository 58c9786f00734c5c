-- Distinct digit counts of the stored postal prefix.
SELECT CAST(length(CAST(customer_zip_code_prefix AS VARCHAR)) AS INTEGER) AS zip_length, count(*) AS n_rows
FROM raw_customers GROUP BY 1
