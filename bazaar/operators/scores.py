"""Person scores from 1 to 5 on recency, frequency and spend.

A score says in which fifth of all persons a value stands. Only its cut values are needed to give
it, so persons are never sorted: they are counted per distinct value, running totals over range
partitions turn the counts into ranks, and at most four cut values a score come back. Every person
is then scored by comparing with literals, without a join, however many persons share a value.
"""

from pyspark.sql import Column, DataFrame, Window, functions as F

from bazaar.functions import days_between

LEVELS = 5


def rows_below(rows: DataFrame, column: str) -> DataFrame:
    """Each distinct value of a column with its ``n_rows``, and ``n_below``: the rows with a smaller value (NULL is the smallest).

    Values are range-partitioned and the partition number is stored with them, as computing the
    ranges again could draw other borders. No task holds more than one partition of distinct values.
    """
    counts = rows.groupBy(column).agg(F.count(F.lit(1)).alias("n_rows"))
    ranged = counts.repartitionByRange(column).withColumn("piece", F.spark_partition_id()).checkpoint(eager=True)
    total = lambda window: F.coalesce(F.sum("n_rows").over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    # One row per partition, so this window needs no key.
    before = ranged.groupBy("piece").agg(F.sum("n_rows").alias("n_rows")).select("piece", total(Window.orderBy("piece")).alias("before"))
    within = ranged.withColumn("within", total(Window.partitionBy("piece").orderBy(column)))
    return within.join(before, "piece").select(column, "n_rows", (F.col("before") + F.col("within")).alias("n_below"))


def score_of(rows: DataFrame, column: str, n_rows: int, levels: int = LEVELS) -> Column:
    """The expression ``1 + floor(levels * n_below / n_rows)`` for a column whose larger values are better; NULL scores 1."""
    level = F.call_function("div", F.col("n_below") * levels, F.lit(n_rows))
    lowest = rows_below(rows, column).groupBy(level.alias("level")).agg(F.min(column).alias("value")).collect()
    score = F.lit(1)
    for k in range(1, levels):
        reached = [r.value for r in lowest if r.level >= k and r.value is not None]
        if reached:
            score = score + F.when(F.col(column) >= F.lit(min(reached)), 1).otherwise(0)
    return score.cast("int")


def customer_value_scores(fct_orders: DataFrame) -> DataFrame:
    """One row per person with orders free of invalid payments: last purchase, orders, spend and a score for each.

    Persons with equal values share a score, and a better value never scores lower.
    """
    persons = (fct_orders.where(~F.col("has_invalid_payment") & F.col("customer_unique_id").isNotNull())
               .groupBy("customer_unique_id").agg(
                   F.max("order_purchase_timestamp").alias("last_order_date"),
                   F.count(F.lit(1)).alias("n_orders"),
                   F.sum("total_payment_amount").cast("decimal(22,2)").alias("total_spend"))
               .withColumn("last_day", F.col("last_order_date").cast("date")).checkpoint(eager=True))
    n, latest = persons.agg(F.count(F.lit(1)), F.max("last_day")).first()
    scores = {name: score_of(persons, column, n) for name, column in (
        ("recency_score", "last_day"), ("frequency_score", "n_orders"), ("spend_score", "total_spend"))}
    return persons.select(
        "customer_unique_id", "last_order_date", days_between("last_day", F.lit(latest)).alias("recency_days"),
        "n_orders", "total_spend", *[score.alias(name) for name, score in scores.items()])
