"""The daily load: landed order lines into bronze, then silver, gold and their checks.

Every step writes under a fixed name or the load's number and reads only what earlier steps have finished. A
load that stops anywhere is therefore repaired by running it again, and a rerun leaves the same tables.
"""

from pyspark.sql import DataFrame, SparkSession

from bazaar.plans import refresh
from bazaar.plans.load import load_raw
from bazaar.schemas import RAW_ORDERS
from bazaar.sources import order_csv, versions
from bazaar.sources.sinks import run_folder
from bazaar.sources.tables import scan_source


def bronze_orders(spark: SparkSession, target: str) -> DataFrame:
    """All orders received so far; one that landed again has its newest row."""
    return versions.read_newest(spark, f"{target}/bronze/orders", RAW_ORDERS, ["order_id"])


def load_landed_orders(spark: SparkSession, lines: DataFrame, raw: dict, target: str, number: int) -> DataFrame:
    """Run load ``number`` (1 or more, rising with time) over landed order lines; return the order mart as written.

    ``raw`` holds the raw tables. Its orders start the bronze table, with the first load; later loads only add what
    landed. Rejected lines go to ``target/quarantine`` with their reason. Silver and the three marts are
    rebuilt and published by name, whatever the silver checks say, and all check results are stored.
    """
    if versions.last_number(spark, f"{target}/bronze/orders") < 0:
        versions.append(raw["raw_orders"].select(RAW_ORDERS.names), f"{target}/bronze/orders", 0)
    versions.append(order_csv.rejected_order_lines(lines), f"{target}/quarantine", number)
    versions.append(order_csv.good_order_rows(lines).select(RAW_ORDERS.names), f"{target}/bronze/orders", number)
    refresh.refresh_silver(spark, {**raw, "raw_orders": bronze_orders(spark, target)}, target)
    refresh.refresh_gold(spark, raw, target, silver={name: spark.table(name) for name in refresh.SILVER})
    return spark.table("fct_orders")


def landed_orders_to_gold(spark: SparkSession, folder: str) -> DataFrame:
    """The order mart after the landed lines of ``folder`` were added to its raw orders."""
    return load_landed_orders(spark, scan_source(spark, folder, "order_csv_lines"), load_raw(spark, folder), run_folder(spark, "daily-load"), 1)
