"""Raw tables of a folder, loaded by name."""

from pyspark.sql import SparkSession

from bazaar.sources.tables import scan_source

RAW = ("raw_orders", "raw_payments", "raw_customers")


def load_raw(spark: SparkSession, folder: str, names=RAW) -> dict:
    """Name -> DataFrame for the raw tables stored in ``folder``."""
    return {name: scan_source(spark, folder, name) for name in names}
