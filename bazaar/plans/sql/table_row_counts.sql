-- Size of each raw table.
SELECT 'raw_orders' AS table_name, count(*) AS n_rows FROM raw_orders
UNION ALL SELECT 'raw_payments', count(*) FROM raw_payments
UNION ALL SELECT 'raw_customers', count(*) FROM raw_customers
UNION ALL SELECT 'order_csv_lines', count(*) FROM order_csv_lines
