-- Per (promised, actual) pair, orders delivered more than 30 calendar days late.
SELECT order_estimated_delivery_date, order_delivered_customer_date,
       count(*) FILTER (WHERE date_diff('day', CAST(order_estimated_delivery_date AS DATE),
                                        CAST(order_delivered_customer_date AS DATE)) > 30) AS very_late_deliveries
FROM raw_orders GROUP BY 1, 2
