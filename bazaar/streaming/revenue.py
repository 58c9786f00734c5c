"""Continuously maintained monthly revenue.

Orders and payments arrive on one stream (a union of both sources), in any
relative order. Per micro-batch ``N``:

1. the batch's orders (order id, purchase month) and its qualifying payments,
   summed per order, are stored as version ``N`` of the stream's state;
2. for the orders the batch touches, their contribution to the monthly sums
   is computed from all batches before ``N`` and from all batches up to ``N``;
3. the difference is added to the previous version of the monthly sums,
   written as version ``N``.

Every step reads only batches before ``N`` plus the batch itself and every
write is keyed by ``N``, so replaying a batch after a failure rewrites the
same files. An order contributes once it has both its order row and a
qualifying payment, however late either arrives; no row is ever dropped.
Every ``COMPACT_EVERY`` batches, the state of all earlier batches is first compacted to one row
per order, so a batch reads a bounded number of versions however long the stream runs. A
compacted version is written once: a batch that runs again finds it and leaves it alone, so older
versions may be deleted as soon as one exists.
"""

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import StructType

from bazaar.functions import month_start
from bazaar.operators import marts, staging
from bazaar.schemas import REVENUE_TYPES
from bazaar.sources import versions
from bazaar.streaming.sources import read_raw_stream

SUMS = ["revenue", "n_payments"] + [f"rev_{t}" for t in REVENUE_TYPES]
MONEY = [c for c in SUMS if c != "n_payments"]


def _schema(**types: str) -> StructType:
    schema = StructType()
    for name, kind in types.items():
        schema.add(name, kind)
    return schema


ORDERS = _schema(order_id="string", order_month="timestamp_ntz")
PAYMENTS = _schema(order_id="string", n_payments="long", **dict.fromkeys(MONEY, "decimal(22,2)"))
MONTHLY = _schema(order_month="timestamp_ntz", total_orders="long", n_payments="long", **dict.fromkeys(MONEY, "decimal(38,2)"))
#: Batches after which the state is compacted.
COMPACT_EVERY = 32


def _contribution(months: DataFrame, pays: DataFrame) -> DataFrame:
    """Monthly sums of orders that have both a month and at least one qualifying payment."""
    joined = pays.where(F.col("n_payments") > 0).join(months, "order_id")
    return joined.groupBy("order_month").agg(
        F.count(F.lit(1)).alias("total_orders"), *[F.sum(c).alias(c) for c in SUMS])


def _per_order(pays: DataFrame) -> DataFrame:
    return pays.groupBy("order_id").agg(*[F.sum(c).cast(PAYMENTS[c].dataType).alias(c) for c in SUMS])


def _stored(spark: SparkSession, state: str, name: str, schema: StructType, before: int) -> DataFrame:
    """What the batches before one have stored."""
    return versions.read(spark, f"{state}/{name}", schema, before).drop("version")


def _compact(spark: SparkSession, state: str, before: int) -> None:
    """Store the orders and payments of all batches before one as one version each, unless that was done."""
    orders, payments = (_stored(spark, state, name, schema, before) for name, schema in (("orders", ORDERS), ("payments", PAYMENTS)))
    for name, rows in (("orders", orders), ("payments", _per_order(payments))):
        if not versions.is_whole(spark, f"{state}/{name}", before - 1):
            versions.append(rows, f"{state}/{name}", before - 1, whole=True)


def apply_revenue_batch(batch: DataFrame, batch_id: int, state: str) -> None:
    """Fold one micro-batch of the union stream into the monthly sums (see module docstring)."""
    spark = batch.sparkSession
    if batch_id and batch_id % COMPACT_EVERY == 0:
        _compact(spark, state, batch_id)
    batch = batch.persist()
    orders = batch.where(F.col("kind") == "order").select("order_id", "order_month")
    payments = marts.revenue_payments(batch.where(F.col("kind") == "payment").select(
        "order_id", "payment_sequential", "payment_type", "payment_installments", "payment_value",
        "is_payment_value_valid"))
    v = F.col("payment_value")
    pay_sums = payments.groupBy("order_id").agg(
        F.sum(v).cast("decimal(22,2)").alias("revenue"), F.count(F.lit(1)).alias("n_payments"),
        *[F.coalesce(F.sum(F.when(F.col("payment_type") == t, v)), F.lit(0)).cast("decimal(22,2)").alias(f"rev_{t}")
          for t in REVENUE_TYPES])
    versions.append(orders, f"{state}/orders", batch_id)
    versions.append(pay_sums, f"{state}/payments", batch_id)
    touched = orders.select("order_id").unionByName(pay_sums.select("order_id")).distinct()
    before_o, before_p, upto_o, upto_p = (
        _stored(spark, state, name, schema, before).join(touched, "order_id", "left_semi")
        for before in (batch_id, batch_id + 1) for name, schema in (("orders", ORDERS), ("payments", PAYMENTS)))
    new = _contribution(upto_o, _per_order(upto_p))
    old = _contribution(before_o, _per_order(before_p))
    delta = new.unionByName(old.select("order_month", *[(-F.col(c)).alias(c) for c in ["total_orders"] + SUMS]))

    earlier = _stored(spark, state, "monthly", MONTHLY, batch_id)
    summed = (delta.unionByName(earlier).groupBy("order_month")
              .agg(*[F.sum(c).cast("decimal(38,2)" if c in MONEY else "bigint").alias(c) for c in ["total_orders"] + SUMS])
              .where(F.col("total_orders") > 0))
    versions.append(summed.coalesce(1), f"{state}/monthly", batch_id, whole=True)
    batch.unpersist()


def monthly_revenue_table(spark: SparkSession, state: str) -> DataFrame:
    """The monthly revenue mart from the latest version of the maintained sums."""
    sums = versions.read(spark, f"{state}/monthly", MONTHLY)
    shaped = sums.select(
        "order_month", F.col("total_orders").cast("long").alias("total_orders"),
        F.col("revenue").cast("decimal(22,2)").alias("total_revenue"),
        F.col("n_payments").alias("n_payments"),
        *[F.col(f"rev_{t}").cast("decimal(22,2)").alias(f"revenue_{t}") for t in REVENUE_TYPES])
    return marts.monthly_revenue_from_sums(shaped)


def revenue_rows(raw_orders: DataFrame, raw_payments: DataFrame) -> DataFrame:
    """Orders and cleaned payments as rows of one table (or stream) with a ``kind`` column."""
    orders = staging.stg_orders(raw_orders).select(
        F.lit("order").alias("kind"), "order_id",
        month_start("order_purchase_timestamp").alias("order_month"),
        F.lit(None).cast("int").alias("payment_sequential"), F.lit(None).cast("string").alias("payment_type"),
        F.lit(None).cast("int").alias("payment_installments"),
        F.lit(None).cast("decimal(12,2)").alias("payment_value"),
        F.lit(None).cast("boolean").alias("is_payment_value_valid"))
    payments = staging.stg_payments(raw_payments).select(
        F.lit("payment").alias("kind"), "order_id", F.lit(None).cast("timestamp_ntz").alias("order_month"),
        "payment_sequential", "payment_type", "payment_installments", "payment_value",
        "is_payment_value_valid")
    return orders.unionByName(payments)


def stream_monthly_revenue(spark: SparkSession, source: str, state: str, checkpoint: str,
                           max_files_per_trigger: int = None) -> DataFrame:
    """Drain the order and payment streams into the maintained monthly sums; return the mart."""
    streams = [read_raw_stream(spark, source, name, max_files_per_trigger) for name in ("raw_orders", "raw_payments")]
    query = (revenue_rows(*streams).writeStream
             .foreachBatch(lambda df, i: apply_revenue_batch(df, i, state))
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    return monthly_revenue_table(spark, state)
