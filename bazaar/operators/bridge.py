"""How revenue moves from month to month: buyers won, regained and lost, and those who spent more or less."""

from pyspark.sql import DataFrame, Window, functions as F

from bazaar.functions import month_start
from bazaar.operators.marts import revenue_payments

MOVES = ("opening_revenue", "new_revenue", "returning_revenue", "increased_revenue", "decreased_revenue", "lost_revenue",
         "unidentified_change", "closing_revenue")


def monthly_revenue_bridge(stg_orders: DataFrame, stg_customers: DataFrame, stg_payments: DataFrame) -> DataFrame:
    """One row per calendar month from the first to the last with revenue, gaps included.

    opening + new + returning + increased - decreased - lost + unidentified change = closing. Revenue of orders
    whose person isn't known only counts in the totals and in ``unidentified_change``.

    Spend is summed per person and month first, so the window over a person holds a row per month at
    most. Each of these rows adds to its own month, and to the next one as that month's past.
    """
    per_order = revenue_payments(stg_payments).groupBy("order_id").agg(F.sum("payment_value").alias("revenue"))
    orders = stg_orders.select("order_id", "customer_id", month_start("order_purchase_timestamp").alias("month"))
    spend = (per_order.join(orders, "order_id").join(stg_customers.select("customer_id", "customer_unique_id"), "customer_id", "left")
             .groupBy("customer_unique_id", "month").agg(F.sum("revenue").cast("decimal(22,2)").alias("now")))

    by_month = Window.partitionBy("customer_unique_id").orderBy("month")
    following = lambda month: month + F.expr("interval 1 month")
    history = spend.select(
        "month", "now", F.col("customer_unique_id").isNotNull().alias("known"), F.lag("now").over(by_month).alias("before"),
        (F.lag(following(F.col("month"))).over(by_month) == F.col("month")).alias("stayed"),
        F.coalesce(F.lead("month").over(by_month) == following(F.col("month")), F.lit(False)).alias("stays"))
    now, before = F.col("now"), F.col("before")

    def entry(month, **moves):
        return F.struct(month.alias("order_month"), *[moves.get(m, F.lit(None)).cast("decimal(22,2)").alias(m) for m in MOVES])

    entries = history.select(F.explode(F.array(
        entry(F.col("month"), closing_revenue=now, unidentified_change=F.when(~F.col("known"), now),
              new_revenue=F.when(F.col("known") & before.isNull(), now),
              returning_revenue=F.when(F.col("known") & ~F.col("stayed"), now),
              increased_revenue=F.when(F.col("known") & F.col("stayed") & (now > before), now - before),
              decreased_revenue=F.when(F.col("known") & F.col("stayed") & (now < before), before - now)),
        entry(following(F.col("month")), opening_revenue=now, unidentified_change=F.when(~F.col("known"), -now),
              lost_revenue=F.when(F.col("known") & ~F.col("stays"), now)))).alias("e")).select("e.*")
    monthly = entries.groupBy("order_month").agg(*[F.sum(m).alias(m) for m in MOVES])

    # One row per calendar month is left, so these windows need no key.
    last = F.max(F.when(F.col("closing_revenue").isNotNull(), F.col("order_month"))).over(Window.partitionBy())
    upcoming = F.lead("order_month").over(Window.orderBy("order_month"))
    gap_free = (monthly.withColumn("last", last).where("order_month <= last")
                .withColumn("until", F.coalesce(upcoming - F.expr("interval 1 month"), "order_month"))
                .select(F.col("order_month").alias("from"), F.explode(F.sequence("order_month", "until", F.expr("interval 1 month"))).alias("order_month"), *MOVES))
    return gap_free.select("order_month", *[
        F.coalesce(F.when(F.col("from") == F.col("order_month"), F.col(m)), F.lit(0)).cast("decimal(22,2)").alias(m) for m in MOVES])
