-- Non-positive, zero and undefined-type payment rows.
SELECT count(*) FILTER (WHERE payment_value <= 0) AS n_non_positive,
       count(*) FILTER (WHERE payment_value = 0) AS n_zero,
       count(*) FILTER (WHERE payment_type = 'not_defined') AS n_not_defined
FROM raw_payments
