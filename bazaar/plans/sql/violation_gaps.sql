-- Carrier pickup after delivery: minute, hour and day boundaries crossed.
SELECT order_id,
       date_diff('minute', order_delivered_customer_date, order_delivered_carrier_date) AS diff_minutes,
       date_diff('hour', order_delivered_customer_date, order_delivered_carrier_date) AS diff_hours,
       CAST(date_diff('day', CAST(order_delivered_customer_date AS DATE),
                      CAST(order_delivered_carrier_date AS DATE)) AS INTEGER) AS diff_days,
       order_status, order_delivered_carrier_date, order_delivered_customer_date
FROM raw_orders WHERE order_delivered_carrier_date > order_delivered_customer_date
ORDER BY diff_days DESC
