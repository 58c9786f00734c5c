-- Persons whose rows carry two or more distinct cleaned addresses.
WITH a AS (
  SELECT customer_unique_id, lpad(CAST(customer_zip_code_prefix AS VARCHAR), 5, '0') AS z,
         lower(trim(customer_city, ' ')) AS ci, upper(trim(customer_state, ' ')) AS st, count(*) AS n
  FROM raw_customers GROUP BY 1, 2, 3, 4)
SELECT customer_unique_id, count(*) AS n_addresses, CAST(sum(n) AS BIGINT) AS n_rows
FROM a GROUP BY 1 HAVING count(*) >= 2
