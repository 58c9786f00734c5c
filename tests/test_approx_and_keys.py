"""Approximate and hot-key jobs against exact brute-force counts."""

import collections

import pytest

from bazaar.plans import reports
from conftest import DATA_DIR, rows_of


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_monthly_buyers_bounds(spark, folder):
    path = f"{DATA_DIR}/{folder}"
    orders = rows_of(spark.read.parquet(f"{path}/raw_orders.parquet"))
    persons = {r["customer_id"]: r["customer_unique_id"] for r in rows_of(spark.read.parquet(f"{path}/raw_customers.parquet"))}
    exact = collections.defaultdict(set)
    for o in orders:
        if o["customer_id"] in persons:
            ts = o["order_purchase_timestamp"]
            exact[ts.replace(day=1, hour=0, minute=0, second=0, microsecond=0)].add(persons[o["customer_id"]])
    got = {r["order_month"]: r["approx_buyers"] for r in rows_of(reports.approx_monthly_buyers(spark, path))}
    assert set(got) == set(exact)
    for m, ids in exact.items():
        n = len(ids)
        if n < 100:
            assert got[m] == n
        else:
            assert abs(got[m] - n) <= 0.05 * n


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_frequent_payment_orders(spark, folder):
    path = f"{DATA_DIR}/{folder}"
    counts = collections.Counter(r["order_id"] for r in rows_of(spark.read.parquet(f"{path}/raw_payments.parquet")))
    total = sum(counts.values())
    got = {r["order_id"]: r["n_rows"] for r in rows_of(reports.frequent_payment_orders(spark, path))}
    for key, n in counts.items():
        if n > 0.01 * total:
            assert key in got
        if n < 0.005 * total:
            assert key not in got
    for key, n in got.items():
        assert abs(n - counts[key]) <= 0.005 * total


def test_top_orders_ties_by_key(spark, sf001):
    counts = collections.Counter(r["order_id"] for r in rows_of(spark.read.parquet(f"{sf001}/raw_payments.parquet")))
    expected = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[:10]
    got = [(r["order_id"], r["n_rows"]) for r in sorted(rows_of(reports.top_orders_by_payment_rows(spark, sf001)),
                                                         key=lambda r: r["position"])]
    assert got == expected


def test_approx_distinct_by_small_and_large_groups(spark):
    from bazaar.operators.approximate import approx_distinct_by
    # Group "big" holds most rows and 5000 distinct values; "few" and "dup" are small,
    # "dup" repeats one value, "nul" has only NULL values.
    big = spark.range(40000).selectExpr("'big' AS g", "CAST(id % 5000 AS STRING) AS v")
    small = spark.createDataFrame(
        [("few", "a"), ("few", "b"), ("few", "c"), ("dup", "x"), ("dup", "x"), ("dup", "x"), ("nul", None)],
        "g string, v string")
    got = {r["g"]: r["n"] for r in approx_distinct_by(big.unionByName(small), "g", "v", name="n").collect()}
    assert got["few"] == 3 and got["dup"] == 1 and got["nul"] == 0
    assert abs(got["big"] - 5000) <= 0.05 * 5000
    only_big = {r["g"]: r["n"] for r in approx_distinct_by(big, "g", "v", name="n").collect()}
    assert set(only_big) == {"big"} and abs(only_big["big"] - 5000) <= 0.05 * 5000
