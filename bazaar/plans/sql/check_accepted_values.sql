-- Recoded payment types outside the five accepted ones.
WITH p AS (SELECT CASE WHEN payment_type = 'not_defined' THEN 'unknown' ELSE payment_type END AS t FROM raw_payments)
SELECT t AS value_field, count(*) AS n_records FROM p
WHERE t IS NOT NULL AND t NOT IN ('credit_card', 'boleto', 'voucher', 'debit_card', 'unknown')
GROUP BY t
