"""Continuous report of orders that missed their promised delivery day, each written once.

Time is the latest purchase received so far, so it moves with the data. Per micro-batch ``N``, orders that may
still become overdue are kept as version ``N`` of ``waiting``, and those that did are written as version ``N`` of
``overdue``. A batch reads only what earlier batches kept: orders whose promised day lies ahead, a
number that follows the usual delivery time and not the length of the stream. Running a batch again
replaces what it wrote.
"""

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import StructType

from bazaar.operators.staging import stg_orders
from bazaar.schemas import RAW_ORDERS
from bazaar.sources import versions
from bazaar.streaming.sources import read_raw_stream

OVERDUE = StructType([RAW_ORDERS[c] for c in ("order_id", "customer_id", "order_estimated_delivery_date", "order_delivered_customer_date")])
CLOCK = StructType().add("latest", "timestamp_ntz")


def apply_overdue_batch(raw_orders: DataFrame, batch_id: int, state: str) -> None:
    """Take in one micro-batch of orders; an order id is received once in a stream."""
    spark = raw_orders.sparkSession
    raw_orders = raw_orders.persist()
    promised, delivered = (F.col(c).cast("date") for c in OVERDUE.names[2:])
    missed = (~F.coalesce(F.col("order_status") == "canceled", F.lit(False))) & (delivered.isNull() | (delivered > promised))
    may_be = stg_orders(raw_orders).where(missed).select(OVERDUE.names)
    rows = versions.read(spark, f"{state}/waiting", OVERDUE, batch_id).drop("version").unionByName(may_be)

    clock = (versions.read(spark, f"{state}/clock", CLOCK, batch_id).select("latest")
             .union(raw_orders.select("order_purchase_timestamp")).agg(F.max("latest")).first()[0])
    overdue = F.coalesce(promised < F.lit(clock).cast("date"), F.lit(False))
    versions.append(rows.where(overdue), f"{state}/overdue", batch_id)
    versions.append(rows.where(~overdue), f"{state}/waiting", batch_id, whole=True)
    versions.append(spark.createDataFrame([(clock,)], CLOCK), f"{state}/clock", batch_id, whole=True)
    raw_orders.unpersist()


def overdue_orders(spark: SparkSession, state: str) -> DataFrame:
    """Every order reported so far."""
    return versions.read(spark, f"{state}/overdue", OVERDUE).drop("version")


def stream_overdue_orders(spark: SparkSession, source: str, state: str, checkpoint: str, max_files_per_trigger: int = None) -> DataFrame:
    """Drain the order stream into the report; return all orders reported so far."""
    query = (read_raw_stream(spark, source, "raw_orders", max_files_per_trigger).writeStream
             .foreachBatch(lambda df, i: apply_overdue_batch(df, i, state))
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    return overdue_orders(spark, state)
