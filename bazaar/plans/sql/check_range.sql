-- Payments with installments outside 0 to 24.
SELECT order_id, payment_sequential, payment_installments FROM raw_payments
WHERE payment_installments < 0 OR payment_installments > 24
