"""Data retention: take the persons who stopped buying out of every published table."""

from pyspark.sql import DataFrame, SparkSession, functions as F

from bazaar.plans.load import load_raw
from bazaar.plans.refresh import publish_silver, write_gold
from bazaar.sources.sinks import publish_table, publish_view, run_folder

#: Days without a purchase after which a person's data goes.
INACTIVE_DAYS = 365


def active_customers(raw_customers: DataFrame, raw_orders: DataFrame, days: int = INACTIVE_DAYS) -> DataFrame:
    """All customer rows, old ones too, of persons who bought within ``days`` before the latest purchase of all.

    Persons without any order go too. Ids are compared as stored.
    """
    since = raw_orders.select(F.max("order_purchase_timestamp") - F.make_dt_interval(F.lit(days))).scalar()
    recent = raw_orders.where(F.col("order_purchase_timestamp") >= since).select("customer_id")
    persons = raw_customers.join(recent, "customer_id", "left_semi").select("customer_unique_id").distinct()
    return raw_customers.join(persons, "customer_unique_id", "left_semi").select(raw_customers.columns)


def publish_without_inactive(spark: SparkSession, raw: dict, target: str, days: int = INACTIVE_DAYS) -> DataFrame:
    """Write bronze customers, silver and the marts below ``target`` without inactive persons; return the order mart.

    Orders and payments stay whole, so revenue doesn't change; orders of persons who went lose their person and
    address. Tables of an earlier run below ``target`` are overwritten, so ``raw`` must not be read from there.
    """
    customers = publish_table(active_customers(raw["raw_customers"], raw["raw_orders"], days), f"{target}/bronze/raw_customers")
    silver = publish_silver({**raw, "raw_customers": customers}, target)
    for name, mart in write_gold(silver, target).items():
        publish_view(mart, name)
    return spark.table("fct_orders")


def retire_inactive_persons(spark: SparkSession, folder: str) -> DataFrame:
    """The order mart after persons without a purchase in the last year were removed from all tables."""
    return publish_without_inactive(spark, load_raw(spark, folder), run_folder(spark, "retention"))
