"""Jobs that land the order CSV lines of ``folder`` into typed bronze rows and a quarantine."""

from pyspark.sql import DataFrame, SparkSession

from bazaar.sources import order_csv
from bazaar.sources.sinks import run_folder
from bazaar.sources.tables import scan_source


def ingest_order_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Good lines appended once per order id to a bronze orders table in a fresh run folder."""
    lines = scan_source(spark, folder, "order_csv_lines")
    target = run_folder(spark, "bronze-orders")
    order_csv.rejected_order_lines(lines).write.mode("overwrite").parquet(f"{target}/quarantine")
    return order_csv.append_new_orders(order_csv.good_order_rows(lines), f"{target}/orders")


def csv_rejected_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines that cannot be loaded, with the reason."""
    return order_csv.rejected_order_lines(scan_source(spark, folder, "order_csv_lines"))
