"""Address history of each person as a slowly changing dimension (type 2).

A customer row is dated by its order's purchase time. Per person, rows in
(purchase time, order id) order whose cleaned address (zip, city, state,
NULL equal to NULL) equals the previous row's belong to the same version; a
change starts a new version. Each version is valid from its first purchase
until the next version's first purchase (open for the current one).
Customer rows without an order carry no date and are not part of the history.

The per-person ordering uses the two-level previous-row operator, so a person
holding a large share of rows is never sorted in one task.
"""

from pyspark.sql import DataFrame, functions as F

from bazaar.operators.reports import previous_in_group

ADDRESS = ["customer_zip_code_prefix", "customer_city", "customer_state"]


def dated_addresses(stg_customers: DataFrame, stg_orders: DataFrame) -> DataFrame:
    """Cleaned customer rows with the order id and purchase time that date them."""
    return stg_customers.join(
        stg_orders.select("customer_id", "order_id", "order_purchase_timestamp"), "customer_id", "inner"
    ).select("customer_unique_id", "order_id", "order_purchase_timestamp", *ADDRESS)


def address_history(stg_customers: DataFrame, stg_orders: DataFrame) -> DataFrame:
    """One row per person and address version with its validity period."""
    return address_periods(dated_addresses(stg_customers, stg_orders))


def address_periods(rows: DataFrame) -> DataFrame:
    """The history that dated addresses add up to."""
    flagged = previous_in_group(rows, "customer_unique_id", "order_purchase_timestamp", "order_id", ADDRESS)
    same = F.lit(True)
    for c in ADDRESS:
        same = same & F.col(c).eqNullSafe(F.col(f"prev_{c}"))
    starts = flagged.where(F.col("prev_order_id").isNull() | ~same).select(
        "customer_unique_id", "order_id", "order_purchase_timestamp", *ADDRESS)
    chained = previous_in_group(starts, "customer_unique_id", "order_purchase_timestamp", "order_id")
    ends = chained.where(F.col("prev_order_id").isNotNull()).select(
        F.col("prev_order_id").alias("order_id"), F.col("order_purchase_timestamp").alias("valid_to"))
    return (chained.join(ends, "order_id", "left")
            .select("customer_unique_id", *ADDRESS,
                    F.col("order_purchase_timestamp").alias("valid_from"), "valid_to",
                    F.col("valid_to").isNull().alias("is_current"),
                    F.col("order_id").alias("first_order_id")))
