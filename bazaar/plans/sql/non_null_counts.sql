-- Populated values per payment column.
SELECT count(*) AS n_rows, count(order_id) AS nn_order_id, count(payment_sequential) AS nn_payment_sequential,
       count(payment_type) AS nn_payment_type, count(payment_installments) AS nn_payment_installments,
       count(payment_value) AS nn_payment_value
FROM raw_payments
