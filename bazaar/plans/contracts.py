"""The declared contracts of the silver and gold tables: 18 silver and 35 gold checks."""

from bazaar.operators.checks import Check
from bazaar.schemas import ORDER_STATUSES, PAYMENT_TYPES, STATES

BOOLEANS = (True, False)


def _not_null(model, *cols):
    return [Check(model, "not_null", (c,)) for c in cols]


SILVER_CHECKS = [
    *_not_null("stg_customers", "customer_id", "customer_unique_id"),
    Check("stg_customers", "unique", ("customer_id",)),
    *_not_null("stg_orders", "order_id", "customer_id", "order_purchase_timestamp"),
    Check("stg_orders", "unique", ("order_id",)),
    Check("stg_orders", "accepted_values", ("order_status",), values=tuple(ORDER_STATUSES)),
    Check("stg_orders", "relationships", ("customer_id",), parent="stg_customers",
          parent_field="customer_id"),
    *_not_null("stg_payments", "order_id", "payment_sequential", "payment_type",
               "payment_installments", "payment_value"),
    Check("stg_payments", "unique_combination", ("order_id", "payment_sequential")),
    Check("stg_payments", "accepted_values", ("payment_type",), values=tuple(PAYMENT_TYPES)),
    Check("stg_payments", "relationships", ("order_id",), parent="stg_orders", parent_field="order_id"),
    Check("stg_payments", "accepted_range", ("payment_installments",), lo=0, hi=24),
]

GOLD_CHECKS = [
    *_not_null("dim_customers", "customer_unique_id", "customer_zip_code_prefix", "customer_city",
               "customer_state", "total_orders", "first_order_date", "last_order_date",
               "is_repeat_customer"),
    Check("dim_customers", "unique", ("customer_unique_id",)),
    Check("dim_customers", "accepted_values", ("customer_state",), values=tuple(STATES)),
    Check("dim_customers", "accepted_values", ("is_repeat_customer",), values=BOOLEANS),
    *_not_null("fct_orders", "order_id", "customer_id", "customer_unique_id", "order_status",
               "order_purchase_timestamp", "total_payment_amount", "has_installments",
               "is_date_sequence_valid", "is_null_delivery_consistent", "has_invalid_payment"),
    Check("fct_orders", "unique", ("order_id",)),
    Check("fct_orders", "accepted_values", ("order_status",), values=tuple(ORDER_STATUSES)),
    *[Check("fct_orders", "accepted_values", (c,), values=BOOLEANS)
      for c in ("has_installments", "is_date_sequence_valid", "is_null_delivery_consistent",
                "has_invalid_payment")],
    Check("fct_orders", "relationships", ("customer_unique_id",), parent="dim_customers",
          parent_field="customer_unique_id"),
    Check("fct_orders", "accepted_range", ("total_payment_amount",), lo=0),
    *_not_null("fct_monthly_revenue", "order_month", "total_orders", "total_revenue", "avg_order_value"),
    Check("fct_monthly_revenue", "unique", ("order_month",)),
    Check("fct_monthly_revenue", "accepted_range", ("total_revenue",), lo=0, inclusive=False),
]

assert len(SILVER_CHECKS) == 18 and len(GOLD_CHECKS) == 35
