"""Stateful jobs end at the batch result whatever arrives first. All rows are made up for the tests."""

import datetime as dt
from decimal import Decimal
from pathlib import Path

import pytest

from bazaar.operators import marts, profiling, staging
from bazaar.schemas import ORDER_CSV_HEADER, ORDER_CSV_LINES, RAW_CUSTOMERS, RAW_ORDERS, RAW_PAYMENTS
from bazaar.sources import order_csv
from bazaar.sources.sinks import run_folder
from bazaar.streaming import landing, revenue, silver
from conftest import assert_same_rows, rows_of

DAY = dt.datetime(2018, 1, 5, 10)


@pytest.fixture(scope="module")
def tables(spark):
    orders = [(f"o{i}", f"c{i}", "delivered", DAY + dt.timedelta(days=20 * i), None, None, None, DAY) for i in range(4)]
    payments = [(f"o{i}", 1, "credit_card", 1, Decimal("10.50") * (i + 1)) for i in range(4)]
    customers = [(f"c{i}", f"p{i % 2}", 1000 + i, "city", "SP") for i in range(4)]
    return {"orders": spark.createDataFrame(orders, RAW_ORDERS), "payments": spark.createDataFrame(payments, RAW_PAYMENTS),
            "customers": spark.createDataFrame(customers, RAW_CUSTOMERS)}


def only(tables, *names):
    return {k: v if k in names else v.limit(0) for k, v in tables.items()}


def test_revenue_stream_accepts_payments_first_and_tables_of_part_files(spark, tables, monkeypatch):
    monkeypatch.setattr(revenue, "COMPACT_EVERY", 1)
    root = run_folder(spark, "arrival")
    tables["payments"].repartition(3).write.parquet(f"{root}/in/raw_payments.parquet")
    early = revenue.stream_monthly_revenue(spark, f"{root}/in", f"{root}/state", f"{root}/checkpoint")
    assert early.count() == 0
    tables["orders"].repartition(2).write.parquet(f"{root}/in/raw_orders.parquet")
    late = revenue.stream_monthly_revenue(spark, f"{root}/in", f"{root}/state", f"{root}/checkpoint")
    expected = marts.fct_monthly_revenue(staging.stg_orders(tables["orders"]), staging.stg_payments(tables["payments"]))
    assert_same_rows(rows_of(late), rows_of(expected))
    cleaned = silver.stream_stg_payments(spark, f"{root}/in", f"{root}/silver", f"{root}/checkpoint2")
    assert_same_rows(rows_of(cleaned), rows_of(staging.stg_payments(tables["payments"])))


def test_landing_accepts_a_file_with_only_a_header_first(spark):
    run = run_folder(spark, "arrival")
    line = '"o1","c1","delivered",2018-01-05 10:00:00,,,,2018-01-20 00:00:00'
    # The file that arrives last has the smallest name, so its line is the one that counts.
    for name, text in (("f2", ORDER_CSV_HEADER), ("f3", line), ("f3", line.replace("c1", "c2")), ("f1", line.replace("c1", "c3")), ("f4", "odd")):
        spark.createDataFrame([(name, 1, text)], ORDER_CSV_LINES).coalesce(1).write.mode("append").parquet(f"{run}/in/order_csv_lines.parquet")
        found = landing.stream_order_csv(spark, f"{run}/in", f"{run}/landed", f"{run}/checkpoint")
        assert found.count() == (text != ORDER_CSV_HEADER)
    assert [(r.order_id, r.customer_id, r.file_name) for r in found.collect()] == [("o1", "c3", "f1")]
    assert [r.reason for r in landing.quarantined_lines(spark, f"{run}/landed").collect()] == ["field_count"]


@pytest.mark.parametrize("fields", [3_000, 100_000])
def test_lines_with_many_quoted_fields_are_set_aside(spark, fields):
    lines = spark.createDataFrame([("f", 1, ",".join(['"a,b"'] * fields))], ORDER_CSV_LINES)
    assert [r.reason for r in order_csv.rejected_order_lines(lines).collect()] == ["field_count"]


def test_equal_counts_of_repeated_keys_spread_over_partitions(spark):
    keys = spark.range(20_000).selectExpr("id div 2 as key")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        parts = profiling.repeated_keys(keys, "key").selectExpr("spark_partition_id() as p").groupBy("p").count().collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len(parts) > 4 and max(r["count"] for r in parts) < 5_000
