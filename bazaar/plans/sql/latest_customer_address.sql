-- Newest cleaned address per person, by latest purchase then greatest order id.
SELECT customer_unique_id, order_id, order_purchase_timestamp,
       customer_zip_code_prefix, customer_city, customer_state
FROM (
  SELECT c.customer_unique_id, o.order_id, o.order_purchase_timestamp,
         lpad(CAST(c.customer_zip_code_prefix AS VARCHAR), 5, '0') AS customer_zip_code_prefix,
         lower(trim(c.customer_city, ' ')) AS customer_city,
         upper(trim(c.customer_state, ' ')) AS customer_state,
         row_number() OVER (PARTITION BY c.customer_unique_id
                            ORDER BY o.order_purchase_timestamp DESC, o.order_id DESC) AS rn
  FROM raw_customers c JOIN raw_orders o ON o.customer_id = c.customer_id)
WHERE rn = 1
