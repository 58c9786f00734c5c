"""Silver layer: one cleaned, flagged row per raw row.

Nothing is filtered out here ("flag, never delete"); the marts decide what to
exclude. Each function is a narrow projection, so it adds no shuffle.
"""

from pyspark.sql import DataFrame, functions as F

from bazaar.functions import (
    clean_city, clean_state, date_sequence_valid, days_between,
    null_delivery_consistent, pad_zip, payment_value_valid, recode,
)
from bazaar.schemas import RAW_ORDERS


def stg_customers(raw_customers: DataFrame) -> DataFrame:
    """ZIP back to five characters of text, city trimmed and lower-cased, state trimmed and upper-cased."""
    return raw_customers.select(
        "customer_id",
        "customer_unique_id",
        pad_zip("customer_zip_code_prefix").alias("customer_zip_code_prefix"),
        clean_city("customer_city").alias("customer_city"),
        clean_state("customer_state").alias("customer_state"),
    )


def stg_orders(raw_orders: DataFrame) -> DataFrame:
    """Status lower-cased (not trimmed), days to delivery, and two never-NULL quality flags.

    The flags read the lower-cased status, so the status is cleaned in a first
    projection. The purchase time is deliberately not part of the sequence check.
    """
    cleaned = raw_orders.select(
        *[F.lower(f.name).alias(f.name) if f.name == "order_status" else F.col(f.name)
          for f in RAW_ORDERS.fields]
    )
    return cleaned.withColumns({
        "days_to_deliver": days_between("order_purchase_timestamp", "order_delivered_customer_date"),
        "is_date_sequence_valid": date_sequence_valid(
            "order_approved_at", "order_delivered_carrier_date", "order_delivered_customer_date"),
        "is_null_delivery_consistent": null_delivery_consistent(
            "order_status", "order_approved_at", "order_delivered_carrier_date",
            "order_delivered_customer_date"),
    })


# The export's placeholder for a missing payment type, and its cleaned name.
PAYMENT_TYPE_RECODING = {"not_defined": "unknown"}


def stg_payments(raw_payments: DataFrame) -> DataFrame:
    """Recode 'not_defined' to 'unknown' and flag invalid values; copies and repeats all stay."""
    return raw_payments.select(
        "order_id",
        "payment_sequential",
        recode("payment_type", PAYMENT_TYPE_RECODING).alias("payment_type"),
        "payment_installments",
        "payment_value",
        payment_value_valid("payment_value", "payment_type").alias("is_payment_value_valid"),
    )
