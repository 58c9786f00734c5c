"""Continuous silver orders and payments.

Both transformations are row-by-row (no state), so each micro-batch is cleaned
and flagged independently and appended to a Parquet file sink. The file sink
commits each batch in its own log together with the checkpoint, which makes
the output exactly-once across stops and restarts.
"""

from pyspark.sql import DataFrame, SparkSession

from bazaar.operators import staging
from bazaar.streaming.sources import read_raw_stream


def _drain(df: DataFrame, target: str, checkpoint: str) -> None:
    query = (df.writeStream.format("parquet").outputMode("append")
             .option("path", target).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def stream_stg_orders(spark: SparkSession, source: str, target: str, checkpoint: str,
                      max_files_per_trigger: int = None) -> DataFrame:
    """Clean and flag raw order rows as they land; returns the silver table written so far."""
    stream = read_raw_stream(spark, source, "raw_orders", max_files_per_trigger)
    _drain(staging.stg_orders(stream), target, checkpoint)
    return spark.read.parquet(target)


def stream_stg_payments(spark: SparkSession, source: str, target: str, checkpoint: str,
                        max_files_per_trigger: int = None) -> DataFrame:
    """Recode and flag raw payment rows as they land; copies stay copies."""
    stream = read_raw_stream(spark, source, "raw_payments", max_files_per_trigger)
    _drain(staging.stg_payments(stream), target, checkpoint)
    return spark.read.parquet(target)
