-- Known issues with the raw rows they affect, with fixed severity and action labels.
SELECT 'orders' AS table_name, 'approved_after_carrier' AS issue, 'high' AS severity,
       count(*) FILTER (WHERE order_approved_at > order_delivered_carrier_date) AS rows_affected, 'flag' AS action FROM raw_orders
UNION ALL SELECT 'orders', 'approved_after_delivered', 'high', count(*) FILTER (WHERE order_approved_at > order_delivered_customer_date), 'flag' FROM raw_orders
UNION ALL SELECT 'orders', 'carrier_after_delivered', 'medium', count(*) FILTER (WHERE order_delivered_carrier_date > order_delivered_customer_date), 'flag' FROM raw_orders
UNION ALL SELECT 'orders', 'purchase_after_carrier', 'medium', count(*) FILTER (WHERE order_purchase_timestamp > order_delivered_carrier_date), 'document' FROM raw_orders
UNION ALL SELECT 'orders', 'null_approved', 'low', count(*) FILTER (WHERE order_approved_at IS NULL), 'keep' FROM raw_orders
UNION ALL SELECT 'orders', 'null_carrier', 'low', count(*) FILTER (WHERE order_delivered_carrier_date IS NULL), 'keep' FROM raw_orders
UNION ALL SELECT 'orders', 'null_delivered', 'low', count(*) FILTER (WHERE order_delivered_customer_date IS NULL), 'keep' FROM raw_orders
UNION ALL SELECT 'payments', 'not_defined_type', 'high', count(*) FILTER (WHERE payment_type = 'not_defined'), 'recode' FROM raw_payments
UNION ALL SELECT 'payments', 'zero_value', 'medium', count(*) FILTER (WHERE payment_value = 0), 'keep' FROM raw_payments
UNION ALL SELECT 'customers', 'short_zip', 'high', count(*) FILTER (WHERE length(CAST(customer_zip_code_prefix AS VARCHAR)) < 5), 'pad' FROM raw_customers
