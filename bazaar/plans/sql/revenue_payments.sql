-- Silver payment rows that are valid and strictly positive.
SELECT * FROM (
  SELECT order_id, payment_sequential,
         CASE WHEN payment_type = 'not_defined' THEN 'unknown' ELSE payment_type END AS payment_type,
         payment_installments, payment_value,
         CASE WHEN payment_value < 0 THEN false
              WHEN payment_value = 0 AND payment_type IS NOT NULL AND payment_type <> 'voucher' THEN false
              ELSE true END AS is_payment_value_valid
  FROM raw_payments)
WHERE is_payment_value_valid AND payment_value > 0
