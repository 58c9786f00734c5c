-- Orders whose non-NULL customer id has no customer row.
SELECT o.order_id, o.customer_id, o.order_purchase_timestamp FROM raw_orders o
WHERE o.customer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM raw_customers c WHERE c.customer_id = o.customer_id)
