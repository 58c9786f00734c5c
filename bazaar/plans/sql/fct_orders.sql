-- Order fact: every order, payment roll-up (defaults when unpaid), flags, person key, this order's address.
WITH o AS (SELECT *, lower(order_status) AS status FROM raw_orders),
p AS (
  SELECT order_id, payment_sequential, payment_installments, payment_value,
         CASE WHEN payment_type = 'not_defined' THEN 'unknown' ELSE payment_type END AS payment_type,
         CASE WHEN payment_value < 0 THEN false
              WHEN payment_value = 0 AND payment_type IS NOT NULL AND payment_type <> 'voucher' THEN false
              ELSE true END AS valid
  FROM raw_payments),
ranked AS (
  SELECT order_id, payment_type,
         row_number() OVER (PARTITION BY order_id
                            ORDER BY payment_value DESC, payment_sequential ASC, payment_type ASC NULLS FIRST) AS rn
  FROM p WHERE payment_value IS NOT NULL),
roll AS (
  SELECT order_id, sum(payment_value) AS amount, count(payment_sequential) AS methods,
         bool_or(payment_installments > 1) AS inst, max(payment_installments) AS max_inst,
         bool_or(NOT valid) AS invalid
  FROM p GROUP BY order_id)
SELECT o.order_id, o.customer_id, c.customer_unique_id, o.status AS order_status,
       o.order_purchase_timestamp, o.order_approved_at, o.order_delivered_carrier_date,
       o.order_delivered_customer_date, o.order_estimated_delivery_date,
       CAST(date_diff('day', CAST(o.order_purchase_timestamp AS DATE),
                      CAST(o.order_delivered_customer_date AS DATE)) AS INTEGER) AS days_to_deliver,
       CAST(coalesce(roll.amount, 0) AS DECIMAL(22,2)) AS total_payment_amount,
       roll.methods AS total_payment_methods,
       r.payment_type AS payment_type_primary,
       coalesce(roll.inst, false) AS has_installments,
       roll.max_inst AS max_installments,
       CASE WHEN o.order_approved_at > o.order_delivered_carrier_date
              OR o.order_approved_at > o.order_delivered_customer_date
              OR o.order_delivered_carrier_date > o.order_delivered_customer_date THEN false
            ELSE true END AS is_date_sequence_valid,
       CASE WHEN o.order_approved_at IS NULL
                 AND o.status NOT IN ('canceled', 'created', 'processing', 'unavailable') THEN false
            WHEN o.order_delivered_carrier_date IS NULL
                 AND o.status NOT IN ('canceled', 'created', 'processing', 'unavailable',
                                      'invoiced', 'approved') THEN false
            WHEN o.order_delivered_customer_date IS NULL AND o.status = 'delivered' THEN false
            ELSE true END AS is_null_delivery_consistent,
       coalesce(roll.invalid, false) AS has_invalid_payment,
       lower(trim(c.customer_city, ' ')) AS customer_city,
       upper(trim(c.customer_state, ' ')) AS customer_state
FROM o
LEFT JOIN roll ON roll.order_id = o.order_id
LEFT JOIN ranked r ON r.order_id = o.order_id AND r.rn = 1
LEFT JOIN raw_customers c ON c.customer_id = o.customer_id
