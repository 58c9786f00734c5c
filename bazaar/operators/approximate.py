"""Approximate metrics for dashboards where exact distinct counts or sorts cost too much.

Both are single aggregations with mergeable sketches (HyperLogLog++ and the
Greenwald-Khanna quantile summary), so they run with partial aggregation and
no per-group sort or distinct shuffle.
"""

from pyspark.sql import DataFrame, functions as F

from bazaar.functions import month_start


# Most small groups whose keys are broadcast to the exact pass; more are joined by a shuffle.
BROADCAST_GROUPS = 100_000


def approx_distinct_by(df: DataFrame, group, value: str, rsd: float = 0.01, exact_below: int = 200,
                       name: str = "approx_distinct") -> DataFrame:
    """Estimated distinct ``value`` per group, exact for small groups.

    HyperLogLog++ with relative standard deviation ``rsd`` (1% keeps the
    estimate well within 5%). Groups whose estimate is under ``exact_below``
    (twice the size below which counts must be exact, a margin for the estimate's error)
    are recounted exactly: their rows are picked by a semi join with the small
    list of such groups and reduced to distinct (group, value) pairs by a
    partial aggregation, so the exact pass only touches small groups' keys.

    The estimates (one row per group) are checkpointed to the shared
    checkpoint folder, so the first pass over ``df`` runs once and a lost
    executor does not re-run it. The small groups are counted on that
    checkpoint: with none, there is no second pass; with up to
    ``BROADCAST_GROUPS``, their keys are broadcast, so ``df`` is filtered
    where it is read instead of being shuffled by group.
    """
    group = [group] if isinstance(group, str) else list(group)
    est = df.groupBy(*group).agg(F.approx_count_distinct(value, rsd).alias("__est")).checkpoint(eager=True)
    small = est.where(F.col("__est") < exact_below).select(*group)
    n_small = small.count()
    if n_small == 0:
        return est.select(*group, F.col("__est").cast("long").alias(name))
    picked = F.broadcast(small) if n_small <= BROADCAST_GROUPS else small
    exact = (df.join(picked, group, "left_semi").where(F.col(value).isNotNull())
             .select(*group, value).distinct()
             .groupBy(*group).agg(F.count(F.lit(1)).alias("__exact")))
    return (est.join(exact, group, "left")
            .select(*group, F.coalesce("__exact", F.when(F.col("__est") < exact_below, F.lit(0)),
                                       "__est").cast("long").alias(name)))


def approx_monthly_buyers(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Estimated distinct persons with an order, per purchase month (unmatched orders left out)."""
    rows = (orders.select("customer_id", month_start("order_purchase_timestamp").alias("order_month"))
            .join(customers.select("customer_id", "customer_unique_id"), "customer_id", "inner"))
    return approx_distinct_by(rows, "order_month", "customer_unique_id", name="approx_buyers")


def approx_quantiles_by(df: DataFrame, group, value: str, probs=(0.5, 0.9), names=("p50", "p90"),
                        accuracy: int = 10000) -> DataFrame:
    """Row count and approximate quantiles of ``value`` per group.

    ``percentile_approx`` returns actual values whose rank is within
    ``n / accuracy`` of the exact rank.
    """
    group = [group] if isinstance(group, str) else list(group)
    q = F.percentile_approx(value, list(probs), accuracy)
    out = df.groupBy(*group).agg(F.count(F.lit(1)).alias("n_orders"), q.alias("__q"))
    return out.select(*group, "n_orders", *[F.col("__q")[i].alias(n) for i, n in enumerate(names)])


def approx_delivery_quantiles(stg_orders: DataFrame, stg_customers: DataFrame) -> DataFrame:
    """Approximate median and 90th percentile of delivery days per state of the order's customer row."""
    orders = stg_orders.where(F.col("is_date_sequence_valid") & F.col("days_to_deliver").isNotNull())
    joined = orders.select("customer_id", "days_to_deliver").join(
        stg_customers.select("customer_id", "customer_state"), "customer_id", "left")
    return approx_quantiles_by(joined, "customer_state", "days_to_deliver",
                               names=("p50_days", "p90_days"))
