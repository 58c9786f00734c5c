"""Report, duplicate, hot-key and approximate jobs over the raw tables of ``folder``."""

from pyspark.sql import DataFrame, SparkSession

from bazaar.operators import approximate, keys, reports
from bazaar.plans import gold
from bazaar.plans.load import load_raw
from bazaar.plans.refresh import build_silver
from bazaar.sources.tables import scan_source


def _silver(spark, folder):
    return build_silver(load_raw(spark, folder))


def revenue_by_state_month(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue per purchase month and customer state."""
    s = _silver(spark, folder)
    return reports.revenue_by_state_month(s["stg_orders"], s["stg_customers"], s["stg_payments"])


def payment_type_mix_by_state(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue and its share by payment type per purchase month and customer state."""
    s = _silver(spark, folder)
    return reports.payment_type_mix_by_state(s["stg_orders"], s["stg_customers"], s["stg_payments"])


def delivery_days_by_state(spark: SparkSession, folder: str) -> DataFrame:
    """Delivery speed per customer state."""
    s = _silver(spark, folder)
    return reports.delivery_days_by_state(s["stg_orders"], s["stg_customers"])


def late_delivery_rate_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Share of late deliveries per purchase month."""
    return reports.late_delivery_rate_by_month(scan_source(spark, folder, "raw_orders"))


def delivery_promise_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Promised versus actual delivery days and early, on-time and late shares per month and state."""
    s = _silver(spark, folder)
    return reports.delivery_promise_accuracy(s["stg_orders"], s["stg_customers"])


def repeat_buyers_by_state(spark: SparkSession, folder: str) -> DataFrame:
    """Persons and repeat buyers per state of the latest address."""
    return reports.repeat_buyers_by_state(gold.dim_customers(spark, folder))


def top_customers_by_spend(spark: SparkSession, folder: str) -> DataFrame:
    """The 100 persons who paid most."""
    return reports.top_customers_by_spend(gold.fct_orders(spark, folder))


def installment_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Orders and amount per largest installment count."""
    return reports.installment_profile(gold.fct_orders(spark, folder))


def order_milestone_durations(spark: SparkSession, folder: str) -> DataFrame:
    """Time between consecutive milestones per order."""
    return reports.order_milestone_durations(scan_source(spark, folder, "raw_orders"))


def repurchase_intervals(spark: SparkSession, folder: str) -> DataFrame:
    """Days since the person's previous order, per order after the first."""
    s = _silver(spark, folder)
    return reports.repurchase_intervals(s["stg_orders"], s["stg_customers"])


def monthly_cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Persons per first-purchase month ordering again k months later."""
    s = _silver(spark, folder)
    return reports.monthly_cohort_retention(s["stg_orders"], s["stg_customers"])


def status_counts_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Orders per purchase month and normalised status."""
    return reports.status_counts_by_month(scan_source(spark, folder, "raw_orders"))


def customer_moves(spark: SparkSession, folder: str) -> DataFrame:
    """Persons with more than one cleaned address."""
    return reports.customer_moves(_silver(spark, folder)["stg_customers"])


def payment_exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Payment rows received more than once with identical content."""
    return keys.exact_copies(scan_source(spark, folder, "raw_payments"))


def conflicting_payment_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Payment keys received with different content."""
    return keys.conflicting_keys(scan_source(spark, folder, "raw_payments"),
                                 ["order_id", "payment_sequential"], "payment_value")


def top_orders_by_payment_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The ten orders with the most payment rows."""
    return keys.top_keys(scan_source(spark, folder, "raw_payments"), "order_id", 10)


def frequent_payment_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Orders holding an outsized share of payment rows."""
    return keys.heavy_keys(scan_source(spark, folder, "raw_payments"), "order_id")


def approx_monthly_buyers(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct buyers per purchase month."""
    return approximate.approx_monthly_buyers(scan_source(spark, folder, "raw_orders"),
                                             scan_source(spark, folder, "raw_customers"))


def approx_delivery_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median and 90th percentile of delivery days per state."""
    s = _silver(spark, folder)
    return approximate.approx_delivery_quantiles(s["stg_orders"], s["stg_customers"])


def address_history_scd(spark: SparkSession, folder: str) -> DataFrame:
    """Each person's address versions with validity periods."""
    from bazaar.operators import history
    s = _silver(spark, folder)
    return history.address_history(s["stg_customers"], s["stg_orders"])


def delivery_delay_model(spark: SparkSession, folder: str) -> DataFrame:
    """Held-out orders scored for late delivery by a model trained on the rest."""
    from bazaar.operators import learning
    s = _silver(spark, folder)
    return learning.delivery_delay_model(s["stg_orders"], s["stg_customers"], s["stg_payments"])
