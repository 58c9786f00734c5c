"""Continuous landing of order CSV lines.

Two queries follow the same lines, each with its own progress. One appends rejected lines to the quarantine. The
other groups good lines by order id, so Spark's state store remembers each order's first line and a batch reads only
its own lines, however many orders are loaded. Orders that a batch changes are stored as its version,
and reading takes each order's newest row; a batch that runs again replaces its version.
"""

from pyspark.sql import DataFrame, SparkSession

from bazaar.schemas import ORDER_CSV_LINES
from bazaar.sources import order_csv, versions
from bazaar.sources.tables import read_stored
from bazaar.streaming.sources import read_raw_stream


def stream_order_csv(spark: SparkSession, source: str, target: str, checkpoint: str,
                     max_files_per_trigger: int = None) -> DataFrame:
    """Land order CSV lines as they arrive; returns the loaded orders (quarantine in ``target``).

    For very many orders, start the session with Spark's RocksDB state store, which keeps its state on disk.
    """
    lines = lambda: read_raw_stream(spark, source, "order_csv_lines", max_files_per_trigger)
    queries = [
        order_csv.rejected_order_lines(lines()).writeStream.option("checkpointLocation", f"{checkpoint}/quarantine")
        .trigger(availableNow=True).start(f"{target}/quarantine"),
        order_csv.good_order_rows(lines()).writeStream.option("checkpointLocation", f"{checkpoint}/orders").outputMode("update")
        .foreachBatch(lambda rows, i: versions.append(rows, f"{target}/orders", i)).trigger(availableNow=True).start(),
    ]
    for query in queries:
        query.awaitTermination()
    return loaded_orders(spark, target)


def load_csv_batch(lines: DataFrame, number: int, target: str) -> None:
    """Load lines that no stream follows as version ``number`` of the orders; loading them again replaces it."""
    versions.append(order_csv.good_order_rows(lines), f"{target}/orders", number)


def _columns(spark: SparkSession, parse):
    """The schema of what ``parse`` makes of lines."""
    return parse(spark.createDataFrame([], ORDER_CSV_LINES)).schema


def loaded_orders(spark: SparkSession, target: str) -> DataFrame:
    return versions.read_newest(spark, f"{target}/orders", _columns(spark, order_csv.good_order_rows), ["order_id"])


def quarantined_lines(spark: SparkSession, target: str) -> DataFrame:
    return read_stored(spark, f"{target}/quarantine", _columns(spark, order_csv.rejected_order_lines))
