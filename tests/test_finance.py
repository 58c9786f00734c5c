"""Person scores, cash positions and the month close against reference SQL; made-up rows for the edges."""

import datetime as dt
from decimal import Decimal as D

import pytest

from bazaar.operators import cash, scores, staging
from bazaar.schemas import RAW_ORDERS, RAW_PAYMENTS


def test_rows_below_counts_ties_and_nulls_over_partitions(spark):
    values = [None, None] + [i % 97 for i in range(1000)] + [5] * 500
    rows = spark.createDataFrame([(v,) for v in values], "v int").repartition(6)
    key = lambda v: -1 if v is None else v
    expected = {v: (values.count(v), sum(key(x) < key(v) for x in values)) for v in set(values)}
    assert {r.v: (r.n_rows, r.n_below) for r in scores.rows_below(rows, "v").collect()} == expected


def at(text):
    return dt.datetime.fromisoformat(text)


@pytest.fixture(scope="module")
def few(spark):
    """Made-up orders: bought in January and March, none in February."""
    orders = [("open", "c1", "shipped", at("2018-01-05"), None, None, None, at("2018-02-10")),
              ("late", "c2", "delivered", at("2018-01-31 23:59:59"), None, None, at("2018-03-01"), at("2018-02-28")),
              ("same", "c3", "delivered", at("2018-01-07"), None, None, at("2018-01-09"), at("2018-01-08")),
              ("gone", "c4", "CANCELED", at("2018-01-08"), None, None, None, at("2018-01-20")),
              ("new", "c5", None, at("2018-03-08"), None, None, at("2018-02-01"), at("2018-03-20"))]
    payments = [("open", 1, "credit_card", 3, D("10.00")), ("late", 1, "boleto", 1, D("5.50")), ("late", 1, "boleto", 1, D("5.50")),
                ("new", 1, "voucher", 99, D("0.05")), ("none", 1, "voucher", None, D("7.00"))]
    return spark.createDataFrame(orders, RAW_ORDERS), spark.createDataFrame(payments, RAW_PAYMENTS)


def test_positions_have_no_gap_and_cents_are_kept(few):
    orders, payments = staging.stg_orders(few[0]), staging.stg_payments(few[1])
    found = [tuple(r)[1:] for r in cash.undelivered_revenue_by_month(orders, payments).orderBy("position_month").collect()]
    assert found == [(2, 0, D("21.00")), (2, 2, D("21.00")), (1, 1, D("10.00"))]
    due = [tuple(r) for r in cash.installment_cash_schedule(orders, payments).orderBy("due_month").collect()]
    assert due == [(at("2018-01-01"), 3, D("14.34"), D("0.00")), (at("2018-02-01"), 1, D("3.33"), D("3.33")), (at("2018-03-01"), 2, D("3.38"), D("3.33"))]


def test_a_doctored_mart_does_not_balance(spark, few):
    orders, payments = few
    fact = spark.createDataFrame([(at("2018-01-05"), D("21.00")), (at("2018-03-08"), D("0.05"))], "order_purchase_timestamp timestamp_ntz, total_payment_amount decimal(22,2)")
    revenue = spark.createDataFrame([(at("2018-01-01"), D("21.00")), (at("2018-03-01"), D("0.06")), (at("2019-01-01"), D("1.00"))], "order_month timestamp_ntz, total_revenue decimal(22,2)")
    found = cash.month_close_reconciliation(orders, staging.stg_payments(payments), fact, revenue).orderBy("order_month").collect()
    assert [(r.order_month and r.order_month.month, r.n_payments, r.balanced) for r in found] == [(None, 1, False), (1, 3, True), (3, 1, False), (1, 0, False)]
