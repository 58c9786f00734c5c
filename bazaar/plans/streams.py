"""Streaming jobs that drain the raw files of ``folder`` into tables in a fresh run folder."""

from pyspark.sql import DataFrame, SparkSession

from bazaar.sources.sinks import run_folder
from bazaar.streaming import landing, overdue, revenue, silver


def stream_stg_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Continuous silver orders."""
    run = run_folder(spark, "stream-stg-orders")
    return silver.stream_stg_orders(spark, folder, f"{run}/stg_orders", f"{run}/checkpoint")


def stream_stg_payments(spark: SparkSession, folder: str) -> DataFrame:
    """Continuous silver payments."""
    run = run_folder(spark, "stream-stg-payments")
    return silver.stream_stg_payments(spark, folder, f"{run}/stg_payments", f"{run}/checkpoint")


def stream_order_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Continuous landing of order CSV lines."""
    run = run_folder(spark, "stream-order-csv")
    return landing.stream_order_csv(spark, folder, f"{run}/landed", f"{run}/checkpoint")


def stream_monthly_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Continuously maintained monthly revenue."""
    run = run_folder(spark, "stream-monthly-revenue")
    return revenue.stream_monthly_revenue(spark, folder, f"{run}/state", f"{run}/checkpoint")


def stream_overdue_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Orders that missed their promised day, each reported once."""
    run = run_folder(spark, "stream-overdue-orders")
    return overdue.stream_overdue_orders(spark, folder, f"{run}/state", f"{run}/checkpoint")
