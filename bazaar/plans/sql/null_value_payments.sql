-- Payment rows without a value.
SELECT * FROM raw_payments WHERE payment_value IS NULL
