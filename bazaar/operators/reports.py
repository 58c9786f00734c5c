"""Business reports built on the silver tables.

Skew notes: one person can hold a large share of all customer rows and one
order a large share of payment rows. Reports therefore aggregate before they
join (partial aggregation collapses a hot key on the map side), and the one
per-person ordering (previous order) is computed in two levels over range
partitions for persons with very many rows, so that no task receives all of them.
"""

from pyspark.sql import DataFrame, Window, functions as F

from bazaar.functions import days_between, hours_between, minutes_between, month_start
from bazaar.functions.numeric import integer_mean, share_pct
from bazaar.operators.joins import FEW, HOT_KEYS
from bazaar.operators.marts import revenue_payments


def revenue_by_state_month(stg_orders: DataFrame, stg_customers: DataFrame,
                           stg_payments: DataFrame) -> DataFrame:
    """Revenue per purchase month and cleaned state of the order's own customer row.

    Same qualifying payments as the monthly mart, summed per order before the
    joins; a missing customer row or state is one NULL group.
    """
    per_order = revenue_payments(stg_payments).groupBy("order_id").agg(F.sum("payment_value").alias("revenue"))
    orders = stg_orders.select("order_id", "customer_id",
                               month_start("order_purchase_timestamp").alias("order_month"))
    states = stg_customers.select("customer_id", "customer_state")
    joined = per_order.join(orders, "order_id").join(states, "customer_id", "left")
    return joined.groupBy("order_month", "customer_state").agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.sum("revenue").cast("decimal(22,2)").alias("total_revenue"))


def payment_type_mix_by_state(stg_orders: DataFrame, stg_customers: DataFrame,
                              stg_payments: DataFrame) -> DataFrame:
    """Revenue by payment type per purchase month and state, with each type's share of the pair's revenue.

    Same qualifying payments as the monthly mart; every payment type found is
    kept (NULL too), not only the listed ones. Payments are summed per (order,
    type) before the joins, so a hot order is collapsed on the map side.
    ``n_orders`` counts orders with a qualifying payment of the type, and
    ``pct_of_revenue`` is the type's share of the (month, state) revenue,
    rounded half-up to 2 places. The share is a window over the aggregated
    rows, a handful per (month, state).
    """
    per_order = (revenue_payments(stg_payments).groupBy("order_id", "payment_type")
                 .agg(F.sum("payment_value").alias("revenue")))
    orders = stg_orders.select("order_id", "customer_id",
                               month_start("order_purchase_timestamp").alias("order_month"))
    states = stg_customers.select("customer_id", "customer_state")
    joined = per_order.join(orders, "order_id").join(states, "customer_id", "left")
    mix = joined.groupBy("order_month", "customer_state", "payment_type").agg(
        F.count(F.lit(1)).alias("n_orders"),
        F.sum("revenue").cast("decimal(22,2)").alias("revenue"))
    pair_total = F.sum("revenue").over(Window.partitionBy("order_month", "customer_state"))
    return mix.withColumn("pct_of_revenue", share_pct("revenue", pair_total))


def delivery_days_by_state(stg_orders: DataFrame, stg_customers: DataFrame) -> DataFrame:
    """Delivery days per customer state over orders with a valid milestone sequence."""
    orders = stg_orders.where(F.col("is_date_sequence_valid") & F.col("days_to_deliver").isNotNull())
    joined = orders.select("customer_id", "days_to_deliver").join(
        stg_customers.select("customer_id", "customer_state"), "customer_id", "left")
    return (joined.groupBy("customer_state")
            .agg(F.count(F.lit(1)).alias("n_orders"), F.sum("days_to_deliver").alias("__sum"),
                 F.max("days_to_deliver").alias("max_days"))
            .select("customer_state", "n_orders", integer_mean("__sum", "n_orders", 2).alias("avg_days"),
                    "max_days"))


def late_delivery_rate_by_month(orders: DataFrame) -> DataFrame:
    """Share of delivered orders (any status) whose delivery date is after the promised date."""
    delivered = orders.where(F.col("order_delivered_customer_date").isNotNull())
    late = days_between("order_estimated_delivery_date", "order_delivered_customer_date") > 0
    return (delivered.groupBy(month_start("order_purchase_timestamp").alias("order_month"))
            .agg(F.count(F.lit(1)).alias("n_delivered"), F.count_if(late).alias("n_late"))
            .withColumn("pct_late", share_pct("n_late", "n_delivered")))


def delivery_promise_accuracy(stg_orders: DataFrame, stg_customers: DataFrame) -> DataFrame:
    """Promised versus actual delivery days per purchase month and state, and how many were early, on time or late.

    Over orders (any status) with both a delivery date and a promised date.
    Days are calendar-day boundaries from the purchase; an order is late when
    delivered on a later calendar day than promised (as in the monthly late
    rate), early when on an earlier one. Averages are over orders with a
    purchase time, exact and rounded half-up to 2 places; the three shares are
    of ``n_delivered``.
    """
    delivered = stg_orders.where(F.col("order_delivered_customer_date").isNotNull()
                                 & F.col("order_estimated_delivery_date").isNotNull())
    slip = days_between("order_estimated_delivery_date", "order_delivered_customer_date")
    rows = delivered.select(
        "customer_id",
        month_start("order_purchase_timestamp").alias("order_month"),
        days_between("order_purchase_timestamp", "order_estimated_delivery_date").alias("promised"),
        days_between("order_purchase_timestamp", "order_delivered_customer_date").alias("actual"),
        slip.alias("slip"))
    joined = rows.join(stg_customers.select("customer_id", "customer_state"), "customer_id", "left")
    g = joined.groupBy("order_month", "customer_state").agg(
        F.count(F.lit(1)).alias("n_delivered"),
        F.sum("promised").alias("__promised"), F.count("promised").alias("__n_promised"),
        F.sum("actual").alias("__actual"), F.count("actual").alias("__n_actual"),
        F.count_if(F.col("slip") < 0).alias("n_early"),
        F.count_if(F.col("slip") == 0).alias("n_on_time"),
        F.count_if(F.col("slip") > 0).alias("n_late"))
    return g.select(
        "order_month", "customer_state", "n_delivered",
        integer_mean("__promised", "__n_promised", 2).alias("avg_promised_days"),
        integer_mean("__actual", "__n_actual", 2).alias("avg_actual_days"),
        "n_early", "n_on_time", "n_late",
        share_pct("n_early", "n_delivered").alias("pct_early"),
        share_pct("n_on_time", "n_delivered").alias("pct_on_time"),
        share_pct("n_late", "n_delivered").alias("pct_late"))


def repeat_buyers_by_state(dim_customers: DataFrame) -> DataFrame:
    """Persons with orders and repeat buyers per state of the latest address."""
    return (dim_customers.where(F.col("total_orders") > 0)
            .groupBy("customer_state")
            .agg(F.count(F.lit(1)).alias("n_persons"), F.count_if("is_repeat_customer").alias("n_repeat"))
            .withColumn("pct_repeat", share_pct("n_repeat", "n_persons")))


def _ranked_top(df: DataFrame, n: int, order) -> DataFrame:
    """The first ``n`` rows in ``order`` with their 1-based position.

    ``orderBy().limit()`` plans as a per-partition top-n merged on one task, so
    only ``n`` rows per partition move; numbering the ``n`` survivors is then trivial.
    """
    top = df.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("position"), "*")


def top_customers_by_spend(fct_orders: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` persons who paid most over orders without invalid payments."""
    spend = (fct_orders.where(~F.col("has_invalid_payment") & F.col("customer_unique_id").isNotNull())
             .groupBy("customer_unique_id")
             .agg(F.sum("total_payment_amount").cast("decimal(22,2)").alias("total_spend"),
                  F.count(F.lit(1)).alias("n_orders")))
    return _ranked_top(spend, n, [F.desc("total_spend"), F.asc("customer_unique_id")])


def installment_profile(fct_orders: DataFrame) -> DataFrame:
    """Orders, paid amount and orders with invalid payments per largest installment count."""
    return fct_orders.groupBy("max_installments").agg(
        F.count(F.lit(1)).alias("n_orders"),
        F.sum("total_payment_amount").cast("decimal(22,2)").alias("total_amount"),
        F.count_if("has_invalid_payment").alias("n_invalid"))


def order_milestone_durations(orders: DataFrame) -> DataFrame:
    """Per order: minutes to approval, hours to carrier, days to delivery (boundaries crossed)."""
    return orders.select(
        "order_id",
        minutes_between("order_purchase_timestamp", "order_approved_at").alias("approve_minutes"),
        hours_between("order_approved_at", "order_delivered_carrier_date").alias("carrier_hours"),
        days_between("order_delivered_carrier_date", "order_delivered_customer_date").alias("deliver_days"))


def previous_in_group(df: DataFrame, group: str, ts: str, key: str, carry=()) -> DataFrame:
    """Adds ``prev_<column>`` for key, ts and the ``carry`` columns: the previous row of the group in (ts, key) order.

    A group holding a large share of rows is never sorted in one task: ``_previous_in_hot_group`` takes
    such groups, while all others are shuffled once and sorted whole.
    """
    df = df.checkpoint(eager=True)
    border = max(FEW, df.count() // HOT_KEYS)
    hot = [r[0] for r in df.groupBy(group).count().where(F.col("count") > border).select(group).collect()]
    row = F.struct(ts, key, *carry)
    is_hot = F.coalesce(F.col(group).isin([g for g in hot if g is not None]), F.lit(None in hot))
    rows = (df.where(~is_hot) if hot else df).withColumn("__prev", F.lag(row).over(Window.partitionBy(group).orderBy(ts, key)))
    if hot:
        rows = rows.unionByName(_previous_in_hot_group(df.where(is_hot), group, ts, key, row))
    return rows.select(*df.columns, *[F.col(f"__prev.{c}").alias(f"prev_{c}") for c in (key, ts, *carry)])


def _previous_in_hot_group(df: DataFrame, group: str, ts: str, key: str, row: F.Column) -> DataFrame:
    """Adds the previous row of the group as ``__prev``, in two levels.

    Rows are range-partitioned on (group, ts, key),
    which cuts a large group into consecutive pieces of bounded size, one per
    partition it spans; each (group, piece) is windowed on its own. The first
    row of a piece takes the last row of the group's previous piece, found by
    a window over one summary row per (group, piece): at most one per
    partition for any group. ``key`` must be unique within a group.

    Piece numbers are fixed once: the range-partitioned rows and their piece
    are checkpointed to the shared checkpoint folder, and both levels read
    that copy. Recomputing the range exchange could sample other range bounds
    (row order after a shuffle varies) and number the pieces differently in
    each level. The partition count is given explicitly (the session's initial
    shuffle partition count), which adaptive execution never coalesces.
    """
    conf = df.sparkSession.conf
    n = int(conf.get("spark.sql.adaptive.coalescePartitions.initialPartitionNum", None)
            or conf.get("spark.sql.shuffle.partitions"))
    ranged = (df.repartitionByRange(n, group, ts, key).withColumn("__piece", F.spark_partition_id())
              .checkpoint(eager=True))
    w_piece = Window.partitionBy(group, "__piece").orderBy(ts, key)
    rows = ranged.withColumn("__prev", F.lag(row).over(w_piece))
    last = ranged.groupBy(group, "__piece").agg(F.max(row).alias("__last"))
    carried = last.select(group, "__piece", F.lag("__last").over(
        Window.partitionBy(group).orderBy("__piece")).alias("__carry"))
    rows = rows.join(carried, [group, "__piece"], "left")
    return rows.select(*df.columns, F.coalesce("__prev", "__carry").alias("__prev"))


def repurchase_intervals(stg_orders: DataFrame, stg_customers: DataFrame) -> DataFrame:
    """For each order of a person after the first: the previous order and the days since it."""
    rows = stg_orders.select("customer_id", "order_id", "order_purchase_timestamp").join(
        stg_customers.select("customer_id", "customer_unique_id"), "customer_id", "inner")
    prev = previous_in_group(rows.drop("customer_id"), "customer_unique_id", "order_purchase_timestamp",
                             "order_id")
    return prev.where(F.col("prev_order_id").isNotNull()).select(
        "customer_unique_id", "order_id", "prev_order_id",
        days_between("prev_order_purchase_timestamp", "order_purchase_timestamp").alias("gap_days"))


def _month_index(ts) -> F.Column:
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.year(c) * 12 + F.month(c)


def monthly_cohort_retention(stg_orders: DataFrame, stg_customers: DataFrame) -> DataFrame:
    """Persons per first-purchase month (cohort) with an order k months later.

    Orders are first reduced to distinct (person, month) pairs, so a person with
    many orders becomes at most one row per month before anything is joined.
    """
    rows = stg_orders.select("customer_id", "order_purchase_timestamp").join(
        stg_customers.select("customer_id", "customer_unique_id"), "customer_id", "inner")
    active = rows.select("customer_unique_id",
                         month_start("order_purchase_timestamp").alias("order_month")).distinct()
    cohorts = active.groupBy("customer_unique_id").agg(F.min("order_month").alias("cohort_month"))
    joined = active.join(cohorts, "customer_unique_id")
    offset = (_month_index("order_month") - _month_index("cohort_month")).cast("int")
    return joined.groupBy("cohort_month", offset.alias("month_offset")).agg(
        F.count(F.lit(1)).alias("n_persons"))


def status_counts_by_month(orders: DataFrame) -> DataFrame:
    """Orders per purchase month and trimmed, lower-cased status (NULL one group)."""
    return orders.groupBy(month_start("order_purchase_timestamp").alias("order_month"),
                          F.lower(F.trim("order_status")).alias("order_status")).agg(
        F.count(F.lit(1)).alias("n_orders"))


def customer_moves(stg_customers: DataFrame) -> DataFrame:
    """Persons whose rows carry two or more distinct cleaned (zip, city, state) addresses."""
    addresses = stg_customers.groupBy("customer_unique_id", "customer_zip_code_prefix", "customer_city",
                                      "customer_state").agg(F.count(F.lit(1)).alias("__n"))
    return (addresses.groupBy("customer_unique_id")
            .agg(F.count(F.lit(1)).alias("n_addresses"), F.sum("__n").alias("n_rows"))
            .where(F.col("n_addresses") >= 2))

