-- Payment rows with installments outside 1 to 24.
SELECT * FROM raw_payments WHERE payment_installments NOT BETWEEN 1 AND 24
