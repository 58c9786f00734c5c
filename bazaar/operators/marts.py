"""Gold layer: the three marts and the relations they are assembled from.

Scale notes that shape every function here:

* Payments are collapsed to order grain *before* any join ("aggregate before
  joining"). The aggregation runs partially on the map side, so an order that
  holds a large share of all payment rows is reduced to one row per input
  partition before the shuffle instead of landing whole in one task.
* Arg-max selections (primary payment type, latest address) are ``max``/``min``
  over a struct whose leading fields are the ordering, which is also partial
  and skew-safe. A ``row_number`` window would put a hot key into one task.
* Ids are most of what joins and groupings move between machines, so they travel
  packed (``functions.pack_id``) and come out as the same text.
* Customer rows are one per order, so they are never broadcast; Catalyst and
  AQE pick the join strategy from statistics.
"""

from pyspark.sql import Column, DataFrame, functions as F

from bazaar.functions import exact_mean, month_start, pack_id, share_pct, unpack_id
from bazaar.schemas import REVENUE_TYPES


def primary_payment() -> Column:
    """Aggregate of a key's payments: the row with the largest non-NULL value, then the lowest sequence, then the smallest type."""
    v = F.col("payment_value")
    return F.min(F.when(v.isNotNull(), F.struct(
        (-v).cast("decimal(12,2)").alias("neg_value"), F.col("payment_sequential").alias("seq"),
        F.col("payment_type").alias("payment_type"))))


def order_payment_rollup(stg_payments: DataFrame) -> DataFrame:
    """One row per order id seen in payments (orphans included); every row counts, copies too.

    ``payment_type_primary`` is the type of the row with the largest non-NULL
    value; ties go to the lowest ``payment_sequential``, then the smallest type.
    """
    v = F.col("payment_value")
    return stg_payments.groupBy("order_id").agg(
        F.sum(v).alias("total_payment_amount"),
        F.count("payment_sequential").alias("total_payment_methods"),
        primary_payment().getField("payment_type").alias("payment_type_primary"),
        F.bool_or(F.col("payment_installments") > 1).alias("has_installments"),
        F.max("payment_installments").alias("max_installments"),
        F.bool_or(~F.col("is_payment_value_valid")).alias("has_invalid_payment"),
    )


def fct_orders(stg_orders: DataFrame, stg_customers: DataFrame, stg_payments: DataFrame) -> DataFrame:
    """One row per order: payment roll-up, quality flags, person key and this order's address.

    Orders are never filtered; payments without an order vanish in the left join.
    """
    rollup = order_payment_rollup(stg_payments.withColumn("order_id", pack_id("order_id")))
    customers = stg_customers.select(pack_id("customer_id"), pack_id("customer_unique_id"), "customer_city", "customer_state")
    joined = (stg_orders.withColumns({c: pack_id(c) for c in ("order_id", "customer_id")})
              .join(rollup, "order_id", "left")
              .join(customers, "customer_id", "left"))
    return joined.select(
        unpack_id("order_id"), unpack_id("customer_id"), unpack_id("customer_unique_id"), "order_status",
        "order_purchase_timestamp", "order_approved_at", "order_delivered_carrier_date",
        "order_delivered_customer_date", "order_estimated_delivery_date", "days_to_deliver",
        F.coalesce("total_payment_amount", F.lit(0)).cast("decimal(22,2)").alias("total_payment_amount"),
        "total_payment_methods",
        "payment_type_primary",
        F.coalesce("has_installments", F.lit(False)).alias("has_installments"),
        "max_installments",
        "is_date_sequence_valid",
        "is_null_delivery_consistent",
        F.coalesce("has_invalid_payment", F.lit(False)).alias("has_invalid_payment"),
        "customer_city",
        "customer_state",
    )


def _latest_address() -> Column:
    """Per person, the address on the row with the latest purchase; ties to the greatest order_id.

    Rows without an order must carry a NULL ``order_id``; they never win.
    """
    return F.max(F.when(F.col("order_id").isNotNull(), F.struct(
        "order_purchase_timestamp", "order_id", "customer_zip_code_prefix",
        "customer_city", "customer_state")))


def latest_customer_address(stg_customers: DataFrame, stg_orders: DataFrame) -> DataFrame:
    """Newest address per person: the customer row behind the person's latest purchase."""
    rows = stg_customers.join(
        stg_orders.select("customer_id", "order_id", "order_purchase_timestamp"), "customer_id", "inner")
    agg = rows.groupBy("customer_unique_id").agg(_latest_address().alias("a"))
    return agg.select(
        "customer_unique_id",
        F.col("a.order_id").alias("order_id"),
        F.col("a.order_purchase_timestamp").alias("order_purchase_timestamp"),
        F.col("a.customer_zip_code_prefix").alias("customer_zip_code_prefix"),
        F.col("a.customer_city").alias("customer_city"),
        F.col("a.customer_state").alias("customer_state"),
    )


def dim_customers(stg_customers: DataFrame, stg_orders: DataFrame) -> DataFrame:
    """One row per person, with or without orders.

    A single left join of customer rows to orders feeds one aggregate that
    yields the order history and the latest address together, instead of
    joining twice and joining the results.
    """
    customers = stg_customers.withColumns({c: pack_id(c) for c in ("customer_id", "customer_unique_id")})
    orders = stg_orders.select(pack_id("customer_id"), pack_id("order_id"), "order_purchase_timestamp")
    # Ties between purchases go by the text of the order id.
    rows = customers.join(orders, "customer_id", "left").withColumn("order_id", unpack_id("order_id"))
    agg = rows.groupBy("customer_unique_id").agg(
        F.count("order_id").alias("total_orders"),
        F.min("order_purchase_timestamp").alias("first_order_date"),
        F.max("order_purchase_timestamp").alias("last_order_date"),
        _latest_address().alias("a"),
    )
    return agg.select(
        unpack_id("customer_unique_id"),
        F.col("a.customer_zip_code_prefix").alias("customer_zip_code_prefix"),
        F.col("a.customer_city").alias("customer_city"),
        F.col("a.customer_state").alias("customer_state"),
        "total_orders",
        "first_order_date",
        "last_order_date",
        (F.col("total_orders") > 1).alias("is_repeat_customer"),
    )


def revenue_payments(stg_payments: DataFrame) -> DataFrame:
    """Payment rows that count as revenue: valid and strictly positive (NULL values left out)."""
    return stg_payments.where(F.col("is_payment_value_valid") & (F.col("payment_value") > 0))


def monthly_revenue_sums(stg_orders: DataFrame, stg_payments: DataFrame) -> DataFrame:
    """Additive monthly sums behind the revenue mart, one row per month with revenue.

    Qualifying payments are first summed per order (map-side partial
    aggregation absorbs hot orders), then joined 1:1 to the order's month.
    Because ``order_id`` is unique in orders, counting joined order rows gives
    the distinct order count without a distinct aggregate.
    """
    v = F.col("payment_value")
    per_order = revenue_payments(stg_payments).groupBy(pack_id("order_id")).agg(
        F.sum(v).alias("revenue"),
        F.count(F.lit(1)).alias("n_payments"),
        *[F.sum(F.when(F.col("payment_type") == t, v)).alias(f"rev_{t}") for t in REVENUE_TYPES],
    )
    months = stg_orders.select(pack_id("order_id"), month_start("order_purchase_timestamp").alias("order_month"))
    joined = per_order.join(months, "order_id", "inner")
    return joined.groupBy("order_month").agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.sum("revenue").cast("decimal(22,2)").alias("total_revenue"),
        F.sum("n_payments").alias("n_payments"),
        *[F.coalesce(F.sum(f"rev_{t}"), F.lit(0)).cast("decimal(22,2)").alias(f"revenue_{t}")
          for t in REVENUE_TYPES],
    )


def monthly_revenue_from_sums(sums: DataFrame) -> DataFrame:
    """Final monthly columns (averages and shares) from the additive sums, sorted by month.

    There is one row per calendar month, a number bounded by the time span and
    not by the data volume, so the rows are sorted inside a single partition.
    """
    return sums.select(
        "order_month",
        "total_orders",
        "total_revenue",
        exact_mean("total_revenue", "n_payments", 6).alias("avg_payment_value"),
        exact_mean("total_revenue", "total_orders", 6).alias("avg_order_value"),
        *[F.col(f"revenue_{t}") for t in REVENUE_TYPES],
        *[share_pct(f"revenue_{t}", "total_revenue").alias(f"pct_{t}") for t in REVENUE_TYPES],
    ).coalesce(1).sortWithinPartitions("order_month")


def fct_monthly_revenue(stg_orders: DataFrame, stg_payments: DataFrame) -> DataFrame:
    """One row per purchase month with qualifying revenue; canceled orders count too.

    Shares are of the total over all types, so with 'unknown' or other
    spellings present they need not add up to 100.
    """
    return monthly_revenue_from_sums(monthly_revenue_sums(stg_orders, stg_payments))


def trusted_orders_revenue(fct_orders_df: DataFrame) -> DataFrame:
    """Orders fit for revenue analysis: no invalid payment (orders without payments kept)."""
    return fct_orders_df.where(~F.col("has_invalid_payment")).select(
        "order_id", "customer_unique_id", "order_status", "order_purchase_timestamp",
        "total_payment_amount", "payment_type_primary", "customer_state")


def trusted_orders_delivery(fct_orders_df: DataFrame) -> DataFrame:
    """Orders fit for delivery-time analysis: milestones in a valid sequence."""
    return fct_orders_df.where(F.col("is_date_sequence_valid")).select(
        "order_id", "order_status", "order_purchase_timestamp", "order_delivered_customer_date",
        "days_to_deliver", "customer_state")
