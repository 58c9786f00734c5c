-- Person dimension: order history over all customer rows of a person, address of the latest purchase.
WITH c AS (
  SELECT customer_id, customer_unique_id,
         lpad(CAST(customer_zip_code_prefix AS VARCHAR), 5, '0') AS zip,
         lower(trim(customer_city, ' ')) AS city,
         upper(trim(customer_state, ' ')) AS state
  FROM raw_customers),
j AS (
  SELECT c.*, o.order_id, o.order_purchase_timestamp AS ts
  FROM c LEFT JOIN raw_orders o ON o.customer_id = c.customer_id),
hist AS (
  SELECT customer_unique_id, count(order_id) AS total_orders,
         min(ts) AS first_order_date, max(ts) AS last_order_date
  FROM j GROUP BY customer_unique_id),
latest AS (
  SELECT customer_unique_id, zip, city, state FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_unique_id ORDER BY ts DESC, order_id DESC) AS rn
    FROM j WHERE order_id IS NOT NULL) WHERE rn = 1)
SELECT h.customer_unique_id, l.zip AS customer_zip_code_prefix, l.city AS customer_city,
       l.state AS customer_state, h.total_orders, h.first_order_date, h.last_order_date,
       h.total_orders > 1 AS is_repeat_customer
FROM hist h LEFT JOIN latest l ON l.customer_unique_id = h.customer_unique_id
