"""Batch refresh: publish silver, check it, write gold, check the written gold.

Straight-line calls, no scheduler. Tables of both layers are written once as
Parquet and published under their names; the checks and the marts read those files,
so the raw tables are scanned once per refresh and lineage is cut between
layers. The only data brought to the driver is the check summary.
"""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, functions as F

from bazaar.operators import marts, staging
from bazaar.operators.checks import check_results
from bazaar.plans.contracts import GOLD_CHECKS, SILVER_CHECKS
from bazaar.sources.sinks import publish_table, publish_view

SILVER = ("stg_customers", "stg_orders", "stg_payments")
GOLD = ("dim_customers", "fct_orders", "fct_monthly_revenue")


def build_silver(raw: dict) -> dict:
    """The three silver DataFrames from the raw ones (lazy)."""
    return {
        "stg_customers": staging.stg_customers(raw["raw_customers"]),
        "stg_orders": staging.stg_orders(raw["raw_orders"]),
        "stg_payments": staging.stg_payments(raw["raw_payments"]),
    }


def build_gold(silver: dict) -> dict:
    """The three marts from the silver DataFrames (lazy)."""
    return {
        "dim_customers": marts.dim_customers(silver["stg_customers"], silver["stg_orders"]),
        "fct_orders": marts.fct_orders(silver["stg_orders"], silver["stg_customers"],
                                       silver["stg_payments"]),
        "fct_monthly_revenue": marts.fct_monthly_revenue(silver["stg_orders"], silver["stg_payments"]),
    }


def _store_results(results: DataFrame, path: str) -> DataFrame:
    spark = results.sparkSession
    results.coalesce(1).write.mode("overwrite").parquet(path)
    return spark.read.schema(results.schema).parquet(path)


def publish_silver(raw: dict, target: str) -> dict:
    """Write the silver tables under ``target/silver`` and publish them by name."""
    published = {}
    for name, df in build_silver(raw).items():
        stored = publish_table(df, f"{target}/silver/{name}")
        published[name] = publish_view(stored, name)
    return published


def write_gold(silver: dict, target: str) -> dict:
    """Overwrite the three marts under ``target/gold`` and return them as read back."""
    return {name: publish_table(df, f"{target}/gold/{name}") for name, df in build_gold(silver).items()}


def refresh_silver(spark: SparkSession, raw: dict, target: str) -> DataFrame:
    """Publish silver and return its 18 check results, stored under ``target/checks/silver``."""
    silver = publish_silver(raw, target)
    return _store_results(check_results(silver, SILVER_CHECKS), f"{target}/checks/silver")


def refresh_gold(spark: SparkSession, raw: dict, target: str, silver: dict = None) -> DataFrame:
    """Rebuild and overwrite the marts whatever silver checks say, and publish them by name.

    Returns the 35 gold check results, stored under ``target/checks/gold``.
    """
    if silver is None:
        silver = build_silver(raw)
    gold = {name: publish_view(mart, name) for name, mart in write_gold(silver, target).items()}
    return _store_results(check_results(gold, GOLD_CHECKS), f"{target}/checks/gold")


def refresh_all(spark: SparkSession, raw: dict, target: str) -> DataFrame:
    """Silver, its checks, and only when all 18 pass, gold and its checks.

    When a silver check fails the marts under ``target/gold`` are left as
    they were. Returns the check rows of the run with a ``layer`` column.
    """
    silver_results = refresh_silver(spark, raw, target)
    parts = [silver_results.select(F.lit("silver").alias("layer"), "*")]
    failed = silver_results.where(~F.col("passed")).limit(1).count()
    if failed == 0:
        silver = {name: spark.table(name) for name in SILVER}
        gold_results = refresh_gold(spark, raw, target, silver=silver)
        parts.append(gold_results.select(F.lit("gold").alias("layer"), "*"))
    combined = reduce(DataFrame.unionByName, parts)
    return _store_results(combined, f"{target}/checks/run")
