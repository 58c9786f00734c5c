"""Refresh behaviour and physical-plan properties."""

import pytest
from pyspark.sql import functions as F

from bazaar.plans import quality, reports
from bazaar.plans import refresh
from bazaar.plans.load import load_raw
from bazaar.sources.sinks import run_folder
from conftest import assert_same_rows, rows_of


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_refresh_all_stops_before_gold_when_silver_fails(spark, sf001):
    raw = load_raw(spark, sf001)
    target = run_folder(spark, "refresh-test")
    gold_before = refresh.refresh_gold(spark, raw, target)
    marts_before = {n: rows_of(spark.read.parquet(f"{target}/gold/{n}")) for n in refresh.GOLD}
    rows = rows_of(refresh.refresh_all(spark, raw, target))
    assert [r["layer"] for r in rows] == ["silver"] * 18
    assert not all(r["passed"] for r in rows)
    for n in refresh.GOLD:
        assert_same_rows(rows_of(spark.read.parquet(f"{target}/gold/{n}")), marts_before[n])
    assert gold_before.count() == 35


def test_refresh_all_reaches_gold_when_silver_passes(spark, sf001):
    raw = load_raw(spark, sf001)
    clean = {
        "raw_orders": raw["raw_orders"].where(F.lower("order_status").isin(
            "delivered", "shipped", "canceled", "invoiced", "processing", "created", "approved", "unavailable")),
        "raw_customers": raw["raw_customers"],
    }
    orders = clean["raw_orders"].join(raw["raw_customers"].select("customer_id"), "customer_id", "left_semi")
    clean["raw_orders"] = orders
    p = raw["raw_payments"].dropna().where(F.col("payment_installments").between(0, 24)
                                            & F.col("payment_type").isin("credit_card", "boleto", "voucher",
                                                                         "debit_card", "not_defined"))
    p = p.join(orders.select("order_id"), "order_id", "left_semi")
    p = p.groupBy("order_id", "payment_sequential").agg(
        *[F.max(c).alias(c) for c in ("payment_type", "payment_installments", "payment_value")])
    clean["raw_payments"] = p
    target = run_folder(spark, "refresh-clean")
    rows = rows_of(refresh.refresh_all(spark, clean, target))
    assert [r["layer"] for r in rows] == ["silver"] * 18 + ["gold"] * 35
    again = rows_of(refresh.refresh_all(spark, clean, target))
    assert again == rows


@pytest.mark.parametrize("job", [
                                 reports.repurchase_intervals, reports.monthly_cohort_retention,
                                 reports.approx_monthly_buyers, quality.silver_checks])
def test_no_python_udf_or_cartesian(spark, sf001, job):
    plan = _plan(job(spark, sf001))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan


def test_results_do_not_depend_on_partitioning(spark, sf001):
    from bazaar.operators import marts, staging
    raw = load_raw(spark, sf001)
    a = marts.fct_orders(staging.stg_orders(raw["raw_orders"]), staging.stg_customers(raw["raw_customers"]),
                         staging.stg_payments(raw["raw_payments"]))
    b = marts.fct_orders(staging.stg_orders(raw["raw_orders"].repartition(7)),
                         staging.stg_customers(raw["raw_customers"].repartition(5)),
                         staging.stg_payments(raw["raw_payments"].repartition(11)))
    assert_same_rows(rows_of(a), rows_of(b))


def test_small_months_are_picked_by_a_broadcast_semi_join(spark):
    from conftest import DATA_DIR
    plan = _plan(reports.approx_monthly_buyers(spark, f"{DATA_DIR}/odd"))
    semi = [line for line in plan.splitlines() if "LeftSemi" in line]
    assert semi and all("BroadcastHashJoin" in line for line in semi)
