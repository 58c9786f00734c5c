-- Payment rows with a zero amount.
SELECT * FROM raw_payments WHERE payment_value = 0
