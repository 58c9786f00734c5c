-- The ten orders with the most payment rows.
SELECT CAST(row_number() OVER (ORDER BY n_rows DESC, order_id) AS INTEGER) AS position, order_id, n_rows
FROM (SELECT order_id, count(*) AS n_rows FROM raw_payments GROUP BY 1)
ORDER BY n_rows DESC, order_id LIMIT 10
