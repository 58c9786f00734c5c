"""Change feeds, retention and the revenue forecast: by their laws, and on small made-up rows."""

import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from bazaar.operators import bridge, changes, staging
from bazaar.plans import  retention
from bazaar.plans.load import load_raw
from bazaar.schemas import RAW_CUSTOMERS, RAW_ORDERS, RAW_PAYMENTS


def test_feed_names_what_changed_and_leads_to_the_newer_version(spark):
    schema = "id string, name string, n int"
    older = spark.createDataFrame([("a", "x", 1), ("b", None, 2), ("c", "x", None), ("d", "x", 4), ("e", None, None)], schema)
    newer = spark.createDataFrame([("a", "x", 1), ("b", "", 2), ("c", "X", 3), ("e", None, None), ("f", None, None)], schema)
    feed = changes.table_changes(older, newer, "id")
    assert sorted(tuple(r) for r in feed.select("id", "change", "changed_columns").collect()) == [
        ("b", "changed", "name"), ("c", "changed", "name,n"), ("d", "removed", None), ("f", "added", None)]
    assert sorted(map(str, changes.apply_changes(older, feed, "id").collect())) == sorted(map(str, newer.collect()))
    assert changes.table_changes(newer, newer, "id").count() == 0


def test_bridge_has_no_gap_and_adds_up(spark):
    at = lambda month: dt.datetime(2018, month, 3)
    bought = [("o1", "c1", 1, 10), ("o2", "c2", 1, 5), ("o3", "c1", 2, 4), ("o4", "c3", 2, 7), ("o5", "c2", 5, 6), ("o6", "nobody", 5, 1)]
    orders = spark.createDataFrame([(o, c, "delivered", at(m), None, None, None, at(m)) for o, c, m, _ in bought], RAW_ORDERS)
    customers = spark.createDataFrame([(c, f"person of {c}", None, None, None) for c in ("c1", "c2", "c3")], RAW_CUSTOMERS)
    payments = spark.createDataFrame([(o, 1, "boleto", 1, D(v)) for o, _, _, v in bought], RAW_PAYMENTS)
    found = bridge.monthly_revenue_bridge(staging.stg_orders(orders), staging.stg_customers(customers), staging.stg_payments(payments))
    assert [(r[0].month, *map(int, r[1:])) for r in found.orderBy("order_month").collect()] == [
        (1, 0, 15, 0, 0, 0, 0, 0, 15), (2, 15, 7, 0, 0, 6, 5, 0, 11), (3, 11, 0, 0, 0, 0, 11, 0, 0),
        (4, 0, 0, 0, 0, 0, 0, 0, 0), (5, 0, 0, 6, 0, 0, 0, 1, 7)]
