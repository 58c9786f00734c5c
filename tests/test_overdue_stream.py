"""Overdue orders of a stream, whatever the batches. The few orders are made up for the tests."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from bazaar.plans import streams
from bazaar.schemas import RAW_ORDERS
from bazaar.sources.sinks import run_folder
from bazaar.streaming import overdue
from conftest import DATA_DIR, assert_same_rows, oracle_rows, rows_of


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_overdue_orders_match_oracle(spark, folder):
    path = f"{DATA_DIR}/{folder}"
    assert_same_rows(rows_of(streams.stream_overdue_orders(spark, path)), oracle_rows(path, "stream_overdue_orders"))


def test_overdue_orders_after_a_restart_in_other_batches(spark, sf0001):
    run = run_folder(spark, "overdue")
    orders = spark.read.schema(RAW_ORDERS).parquet(f"{sf0001}/raw_orders.parquet").withColumn("part", F.pmod(F.xxhash64("order_id"), F.lit(4)))
    for parts in ((3, 1), (0, 2)):
        for i in parts:
            orders.where(F.col("part") == i).drop("part").coalesce(1).write.parquet(f"{run}/in/raw_orders-{i}.parquet")
        found = overdue.stream_overdue_orders(spark, f"{run}/in", f"{run}/state", f"{run}/checkpoint", max_files_per_trigger=1)
    assert_same_rows(rows_of(found), oracle_rows(sf0001, "stream_overdue_orders"))


def test_a_batch_may_run_again_and_late_clocks_count(spark):
    day, state = lambda n: dt.datetime(2018, 1, 1) + dt.timedelta(days=n), run_folder(spark, "overdue")
    order = lambda name, bought, promised, delivered=None, status="shipped": (name, "c", status, day(bought), None, None, delivered and day(delivered), day(promised))
    batches = [[order("waits", 0, 9), order("in time", 1, 9, 9), order("gone", 1, 2, None, "Canceled")], [], [order("clock", 10, 30)], [order("old", 2, 3, 4), order("blank", 2, 5, None, None)]]
    reported = [set(), set(), {"waits"}, {"waits", "old", "blank"}]
    for i, rows in enumerate(batches):
        for _ in range(2):
            overdue.apply_overdue_batch(spark.createDataFrame(rows, RAW_ORDERS), i, state)
            found = [r.order_id for r in overdue.overdue_orders(spark, state).collect()]
            assert len(found) == len(reported[i]) and set(found) == reported[i]
