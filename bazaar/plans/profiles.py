"""Profiling jobs over the raw tables of ``folder``: the first look at a new export."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, functions as F

from bazaar.operators import dependencies, profiling as prof, spellings, staging
from bazaar.plans.load import load_raw
from bazaar.schemas import MILESTONES, ORDER_TIMESTAMPS, RAW_ORDERS, RAW_PAYMENTS
from bazaar.sources.tables import scan_source

PAYMENT_COLUMNS = [f.name for f in RAW_PAYMENTS.fields]
ORDER_COLUMNS = [f.name for f in RAW_ORDERS.fields]


def _t(spark, folder, name):
    return scan_source(spark, folder, name)


def table_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Size of each raw table."""
    names = ("raw_orders", "raw_payments", "raw_customers", "order_csv_lines")
    return prof.table_row_counts({n: _t(spark, folder, n) for n in names})


def preview_rows(spark: SparkSession, folder: str, n: int = 5) -> DataFrame:
    """The first orders by order id."""
    return prof.preview(_t(spark, folder, "raw_orders"), n, "order_id")


def key_cardinality(spark: SparkSession, folder: str) -> DataFrame:
    """Customer rows against distinct customer ids and person ids."""
    return prof.key_cardinality(_t(spark, folder, "raw_customers"), ["customer_id", "customer_unique_id"])


def non_null_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Populated values per payment column."""
    return prof.non_null_counts(_t(spark, folder, "raw_payments"), PAYMENT_COLUMNS)


def null_profile(spark: SparkSession, folder: str) -> DataFrame:
    """NULLs per order column."""
    return prof.null_profile(_t(spark, folder, "raw_orders"), ORDER_COLUMNS)


def null_value_payments(spark: SparkSession, folder: str) -> DataFrame:
    """Payment rows without a value."""
    return prof.null_rows(_t(spark, folder, "raw_payments"), "payment_value")


def distinct_values(spark: SparkSession, folder: str) -> DataFrame:
    """Stored spellings of the order status."""
    return prof.distinct_values(_t(spark, folder, "raw_orders"), "order_status")


def value_frequencies(spark: SparkSession, folder: str) -> DataFrame:
    """Customer rows per stored state code."""
    return prof.value_frequencies(_t(spark, folder, "raw_customers"), "customer_state")


def dirty_strings(spark: SparkSession, folder: str) -> DataFrame:
    """Customer rows whose city is missing, a placeholder or padded."""
    return prof.dirty_strings(_t(spark, folder, "raw_customers"), "customer_city", ("", "none"),
                              keep=("customer_id",))


def zip_length_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Digit counts of the stored postal prefix."""
    return prof.length_profile(_t(spark, folder, "raw_customers"), "customer_zip_code_prefix", "zip_length")


def short_zip_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Customer rows whose postal prefix lost leading zeros."""
    return prof.short_codes(_t(spark, folder, "raw_customers"), "customer_zip_code_prefix", 5,
                            keep=("customer_id",))


def value_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """Extremes of every order milestone."""
    return prof.value_ranges(_t(spark, folder, "raw_orders"), ORDER_TIMESTAMPS)


def installments_out_of_range(spark: SparkSession, folder: str) -> DataFrame:
    """Payment rows with an implausible installment count."""
    return prof.out_of_range(_t(spark, folder, "raw_payments"), "payment_installments", 1, 24)


def payment_anomaly_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Non-positive, zero and undefined-type payment rows."""
    v, t = F.col("payment_value"), F.col("payment_type")
    return prof.count_where(_t(spark, folder, "raw_payments"),
                            n_non_positive=v <= 0, n_zero=v == 0, n_not_defined=t == "not_defined")


def zero_value_payments(spark: SparkSession, folder: str) -> DataFrame:
    """Payment rows with a zero amount."""
    return prof.rows_with_value(_t(spark, folder, "raw_payments"), "payment_value", 0)


def repeat_buyers(spark: SparkSession, folder: str) -> DataFrame:
    """Persons with more than one customer row, most first."""
    return prof.repeated_keys(_t(spark, folder, "raw_customers"), "customer_unique_id")


def orphan_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Payment rows pointing at no order, NULL keys included."""
    return prof.orphan_rows(_t(spark, folder, "raw_payments"), _t(spark, folder, "raw_orders"),
                            "order_id").select("order_id", "payment_sequential", "payment_value")


def late_deliveries(spark: SparkSession, folder: str, days: int = 30) -> DataFrame:
    """Orders delivered more than ``days`` after the promise, per (promised, actual) pair."""
    return prof.late_deliveries(_t(spark, folder, "raw_orders"), "order_estimated_delivery_date",
                                "order_delivered_customer_date", days)


def future_orders(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    """Orders dated after ``as_of`` (default: now), per purchase time."""
    return prof.future_rows(_t(spark, folder, "raw_orders"), "order_purchase_timestamp", as_of,
                            "future_orders")


def sequence_violations(spark: SparkSession, folder: str, earlier: str = "approved",
                        later: str = "carrier") -> DataFrame:
    """Orders whose ``earlier`` milestone comes after ``later``."""
    return prof.sequence_violations(_t(spark, folder, "raw_orders"), MILESTONES[earlier], MILESTONES[later])


def violation_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """How far carrier pickup lies after delivery, per such order."""
    return prof.violation_gaps(_t(spark, folder, "raw_orders"), MILESTONES["carrier"], MILESTONES["delivered"])


def sequence_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Reversals and largest day gap for every pair of milestones."""
    return prof.sequence_summary(_t(spark, folder, "raw_orders"), MILESTONES)


def issue_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Known data-quality issues with the raw rows they affect."""
    o = {k: F.col(v) for k, v in MILESTONES.items()}
    orders = prof.issue_counts(_t(spark, folder, "raw_orders"), "orders", [
        ("approved_after_carrier", "high", "flag", o["approved"] > o["carrier"]),
        ("approved_after_delivered", "high", "flag", o["approved"] > o["delivered"]),
        ("carrier_after_delivered", "medium", "flag", o["carrier"] > o["delivered"]),
        ("purchase_after_carrier", "medium", "document", o["purchase"] > o["carrier"]),
        ("null_approved", "low", "keep", o["approved"].isNull()),
        ("null_carrier", "low", "keep", o["carrier"].isNull()),
        ("null_delivered", "low", "keep", o["delivered"].isNull()),
    ])
    payments = prof.issue_counts(_t(spark, folder, "raw_payments"), "payments", [
        ("not_defined_type", "high", "recode", F.col("payment_type") == "not_defined"),
        ("zero_value", "medium", "keep", F.col("payment_value") == 0),
    ])
    customers = prof.issue_counts(_t(spark, folder, "raw_customers"), "customers", [
        ("short_zip", "high", "pad", F.length(F.col("customer_zip_code_prefix").cast("string")) < 5),
    ])
    return orders.unionByName(payments).unionByName(customers)


def key_and_dependency_finder(spark: SparkSession, folder: str) -> DataFrame:
    """Smallest keys and dependencies of the three raw tables."""
    return reduce(DataFrame.unionByName, [dependencies.keys_and_dependencies(rows, name) for name, rows in load_raw(spark, folder).items()])


def city_spelling_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Spellings of each city with the name that stands for them."""
    return spellings.city_spelling_groups(staging.stg_customers(scan_source(spark, folder, "raw_customers")))
