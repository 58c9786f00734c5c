"""Contract-check jobs, refreshes and referential findings over the raw tables of ``folder``."""

from pyspark.sql import DataFrame, SparkSession, functions as F

from bazaar.operators import checks, profiling
from bazaar.plans import refresh
from bazaar.plans.contracts import GOLD_CHECKS, SILVER_CHECKS
from bazaar.plans.load import load_raw
from bazaar.schemas import PAYMENT_TYPES
from bazaar.sources.sinks import run_folder
from bazaar.sources.tables import scan_source


def _silver(spark, folder):
    return refresh.build_silver(load_raw(spark, folder))


def check_not_null(spark: SparkSession, folder: str) -> DataFrame:
    """Silver orders without an approval time."""
    return checks.check_not_null(_silver(spark, folder)["stg_orders"], "order_approved_at",
                                 keep=("order_id", "order_status"))


def check_unique(spark: SparkSession, folder: str) -> DataFrame:
    """Person keys found on more than one silver customer row."""
    return checks.check_unique(_silver(spark, folder)["stg_customers"], "customer_unique_id")


def check_accepted_values(spark: SparkSession, folder: str) -> DataFrame:
    """Silver payment types outside the cleaned domain."""
    return checks.check_accepted_values(_silver(spark, folder)["stg_payments"], "payment_type", PAYMENT_TYPES)


def check_relationship(spark: SparkSession, folder: str) -> DataFrame:
    """Silver payments whose order does not exist."""
    s = _silver(spark, folder)
    return checks.check_relationship(s["stg_payments"], "order_id", s["stg_orders"], "order_id",
                                     keep=("order_id", "payment_sequential", "payment_value"))


def check_range(spark: SparkSession, folder: str) -> DataFrame:
    """Silver payments with installments outside 0 to 24."""
    return checks.check_range(_silver(spark, folder)["stg_payments"], "payment_installments", 0, 24,
                              keep=("order_id", "payment_sequential"))


def check_unique_combination(spark: SparkSession, folder: str) -> DataFrame:
    """Payment keys (order, sequence) found more than once."""
    return checks.check_unique_combination(_silver(spark, folder)["stg_payments"],
                                           ["order_id", "payment_sequential"])


def silver_checks(spark: SparkSession, folder: str) -> DataFrame:
    """The 18 silver contract checks, one result row each."""
    return checks.check_results(_silver(spark, folder), SILVER_CHECKS)


def gold_checks(spark: SparkSession, folder: str) -> DataFrame:
    """The 35 gold contract checks on freshly written marts."""
    target = run_folder(spark, "gold-checks")
    gold = refresh.write_gold(_silver(spark, folder), target)
    return checks.check_results(gold, GOLD_CHECKS)


def refresh_all(spark: SparkSession, folder: str) -> DataFrame:
    """Nightly refresh into a fresh run folder; returns the run's check rows."""
    return refresh.refresh_all(spark, load_raw(spark, folder), run_folder(spark, "refresh-all"))


def refresh_silver(spark: SparkSession, folder: str) -> DataFrame:
    """Silver-only refresh into a fresh run folder; returns the silver check rows."""
    return refresh.refresh_silver(spark, load_raw(spark, folder), run_folder(spark, "refresh-silver"))


def refresh_gold(spark: SparkSession, folder: str) -> DataFrame:
    """Gold-only refresh into a fresh run folder; returns the gold check rows."""
    return refresh.refresh_gold(spark, load_raw(spark, folder), run_folder(spark, "refresh-gold"))


def orphan_payments_anti(spark: SparkSession, folder: str) -> DataFrame:
    """Raw payments whose order id is NULL or unknown, all columns."""
    return profiling.orphan_rows(scan_source(spark, folder, "raw_payments"),
                                 scan_source(spark, folder, "raw_orders"), "order_id")


def orders_without_customer(spark: SparkSession, folder: str) -> DataFrame:
    """Orders whose customer id has no customer row."""
    orders = scan_source(spark, folder, "raw_orders")
    customers = scan_source(spark, folder, "raw_customers")
    return checks.check_relationship(orders, "customer_id", customers, "customer_id",
                                     keep=("order_id", "customer_id", "order_purchase_timestamp"))
