SELECT order_id, customer_id, order_estimated_delivery_date, order_delivered_customer_date
FROM raw_orders
WHERE CAST(order_estimated_delivery_date AS DATE) < (SELECT CAST(max(order_purchase_timestamp) AS DATE) FROM raw_orders)
  AND coalesce(CAST(order_delivered_customer_date AS DATE) > CAST(order_estimated_delivery_date AS DATE), true)
  AND lower(order_status) IS DISTINCT FROM 'canceled'
