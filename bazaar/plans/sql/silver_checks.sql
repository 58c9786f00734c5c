-- The 18 silver contract checks evaluated on the raw tables, one row per check.
WITH o AS (SELECT *, lower(order_status) AS status FROM raw_orders),
p AS (SELECT *, CASE WHEN payment_type = 'not_defined' THEN 'unknown' ELSE payment_type END AS ptype FROM raw_payments),
r AS (
  SELECT 1 AS pos, 'stg_customers' AS model, 'not_null' AS check_name, 'customer_id' AS column_name,
         (SELECT count(*) FROM raw_customers WHERE customer_id IS NULL) AS failures
  UNION ALL SELECT 2, 'stg_customers', 'not_null', 'customer_unique_id',
         (SELECT count(*) FROM raw_customers WHERE customer_unique_id IS NULL)
  UNION ALL SELECT 3, 'stg_customers', 'unique', 'customer_id',
         (SELECT count(*) FROM (SELECT customer_id FROM raw_customers WHERE customer_id IS NOT NULL
                                GROUP BY 1 HAVING count(*) > 1))
  UNION ALL SELECT 4, 'stg_orders', 'not_null', 'order_id', (SELECT count(*) FROM o WHERE order_id IS NULL)
  UNION ALL SELECT 5, 'stg_orders', 'not_null', 'customer_id', (SELECT count(*) FROM o WHERE customer_id IS NULL)
  UNION ALL SELECT 6, 'stg_orders', 'not_null', 'order_purchase_timestamp',
         (SELECT count(*) FROM o WHERE order_purchase_timestamp IS NULL)
  UNION ALL SELECT 7, 'stg_orders', 'unique', 'order_id',
         (SELECT count(*) FROM (SELECT order_id FROM o WHERE order_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
  UNION ALL SELECT 8, 'stg_orders', 'accepted_values', 'order_status',
         (SELECT count(DISTINCT status) FROM o WHERE status NOT IN
            ('delivered', 'shipped', 'canceled', 'invoiced', 'processing', 'created', 'approved', 'unavailable'))
  UNION ALL SELECT 9, 'stg_orders', 'relationships', 'customer_id',
         (SELECT count(*) FROM o WHERE customer_id IS NOT NULL
            AND NOT EXISTS (SELECT 1 FROM raw_customers c WHERE c.customer_id = o.customer_id))
  UNION ALL SELECT 10, 'stg_payments', 'not_null', 'order_id', (SELECT count(*) FROM p WHERE order_id IS NULL)
  UNION ALL SELECT 11, 'stg_payments', 'not_null', 'payment_sequential',
         (SELECT count(*) FROM p WHERE payment_sequential IS NULL)
  UNION ALL SELECT 12, 'stg_payments', 'not_null', 'payment_type', (SELECT count(*) FROM p WHERE ptype IS NULL)
  UNION ALL SELECT 13, 'stg_payments', 'not_null', 'payment_installments',
         (SELECT count(*) FROM p WHERE payment_installments IS NULL)
  UNION ALL SELECT 14, 'stg_payments', 'not_null', 'payment_value', (SELECT count(*) FROM p WHERE payment_value IS NULL)
  UNION ALL SELECT 15, 'stg_payments', 'unique_combination', 'order_id,payment_sequential',
         (SELECT count(*) FROM (SELECT order_id, payment_sequential FROM p GROUP BY 1, 2 HAVING count(*) > 1))
  UNION ALL SELECT 16, 'stg_payments', 'accepted_values', 'payment_type',
         (SELECT count(DISTINCT ptype) FROM p WHERE ptype NOT IN ('credit_card', 'boleto', 'voucher', 'debit_card', 'unknown'))
  UNION ALL SELECT 17, 'stg_payments', 'relationships', 'order_id',
         (SELECT count(*) FROM p WHERE order_id IS NOT NULL
            AND NOT EXISTS (SELECT 1 FROM raw_orders x WHERE x.order_id = p.order_id))
  UNION ALL SELECT 18, 'stg_payments', 'accepted_range', 'payment_installments',
         (SELECT count(*) FROM p WHERE payment_installments < 0 OR payment_installments > 24))
SELECT model, check_name, column_name, CAST(failures AS BIGINT) AS failures, failures = 0 AS passed
FROM r ORDER BY pos
