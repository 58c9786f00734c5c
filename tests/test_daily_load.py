"""The daily load equals a batch build over all orders, also when it stopped half-way. Landed lines are made up for the tests."""

import datetime as dt

import pytest

from bazaar.operators import marts, staging
from bazaar.plans import daily_load, landing, load
from bazaar.schemas import  RAW_ORDERS
from conftest import DATA_DIR, assert_same_rows, rows_of

DAY = dt.datetime(2018, 1, 5, 10)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_landed_orders_join_the_mart(spark, folder):
    path = f"{DATA_DIR}/{folder}"
    raw, landed = load.load_raw(spark, path), landing.ingest_order_csv(spark, path).select(RAW_ORDERS.names)
    orders = raw["raw_orders"].join(landed, "order_id", "left_anti").select(RAW_ORDERS.names).unionByName(landed)
    expected = marts.fct_orders(staging.stg_orders(orders), staging.stg_customers(raw["raw_customers"]), staging.stg_payments(raw["raw_payments"]))
    found = daily_load.landed_orders_to_gold(spark, path)
    assert found.dtypes == expected.dtypes
    assert_same_rows(rows_of(found), rows_of(expected))
