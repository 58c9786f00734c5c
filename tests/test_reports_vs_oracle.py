"""Report, duplicate and hot-key jobs against their DuckDB reference SQL on the sf0.01 tables."""

import pytest

from bazaar.plans import reports
from conftest import assert_same_rows, oracle_rows, rows_of

REPORTS = ["revenue_by_state_month", "delivery_days_by_state", "late_delivery_rate_by_month",
           "repeat_buyers_by_state", "top_customers_by_spend", "installment_profile",
           "order_milestone_durations", "repurchase_intervals", "monthly_cohort_retention",
           "status_counts_by_month", "customer_moves", "payment_exact_copies", "conflicting_payment_keys",
           "top_orders_by_payment_rows", "payment_type_mix_by_state", "delivery_promise_accuracy"]


@pytest.mark.parametrize("name", REPORTS)
def test_report_matches_oracle(spark, sf001, name):
    df = getattr(reports, name)(spark, sf001)
    expected = oracle_rows(sf001, name)
    assert df.columns == list(expected[0].keys())
    assert_same_rows(rows_of(df), expected)


@pytest.mark.parametrize("name", ["payment_type_mix_by_state", "delivery_promise_accuracy"])
def test_mix_and_promise_on_odd_tables(spark, name):
    from conftest import DATA_DIR
    odd = f"{DATA_DIR}/odd"
    df = getattr(reports, name)(spark, odd)
    expected = oracle_rows(odd, name)
    assert df.columns == list(expected[0].keys())
    assert_same_rows(rows_of(df), expected)


def test_delivery_promise_accuracy_boundaries(spark):
    import datetime
    from decimal import Decimal as D
    from bazaar.operators import reports as ops
    from bazaar.operators.staging import stg_customers, stg_orders
    from bazaar.schemas import RAW_CUSTOMERS, RAW_ORDERS

    def t(s):
        return datetime.datetime.fromisoformat(s)
    # Made-up orders: on the promised day late in the evening (on time), one day late,
    # two days early, one with no state, and one never delivered (left out).
    orders = [
        ("o1", "c1", "delivered", t("2018-01-05 10:00:00"), None, None, t("2018-01-15 23:59:00"), t("2018-01-15 00:00:00")),
        ("o2", "c2", "delivered", t("2018-01-06 10:00:00"), None, None, t("2018-01-16 00:00:01"), t("2018-01-15 00:00:00")),
        ("o3", "c3", "delivered", t("2018-01-07 10:00:00"), None, None, t("2018-01-13 08:00:00"), t("2018-01-15 00:00:00")),
        ("o4", "c4", "delivered", t("2018-01-08 10:00:00"), None, None, t("2018-01-20 08:00:00"), t("2018-01-18 00:00:00")),
        ("o5", "c1", "shipped", t("2018-01-09 10:00:00"), None, None, None, t("2018-01-19 00:00:00")),
    ]
    customers = [("c1", "u1", 1000, "x", " sp "), ("c2", "u2", 1000, "x", "SP"), ("c3", "u3", 1000, "x", "sp"),
                 ("c4", "u4", 1000, "x", None)]
    got = {r["customer_state"]: r.asDict() for r in ops.delivery_promise_accuracy(
        stg_orders(spark.createDataFrame(orders, RAW_ORDERS)),
        stg_customers(spark.createDataFrame(customers, RAW_CUSTOMERS))).collect()}
    assert set(got) == {"SP", None}
    sp = got["SP"]
    assert (sp["n_delivered"], sp["n_early"], sp["n_on_time"], sp["n_late"]) == (3, 1, 1, 1)
    assert sp["avg_promised_days"] == D("9.00") and sp["avg_actual_days"] == D("8.67")
    assert (sp["pct_early"], sp["pct_on_time"], sp["pct_late"]) == (D("33.33"), D("33.33"), D("33.33"))
    none = got[None]
    assert (none["n_delivered"], none["n_late"], none["pct_late"]) == (1, 1, D("100.00"))


def test_payment_type_mix_by_state_hand_rows(spark):
    import datetime
    from decimal import Decimal as D
    from bazaar.operators import reports as ops
    from bazaar.operators.staging import stg_customers, stg_orders, stg_payments
    from bazaar.schemas import RAW_CUSTOMERS, RAW_ORDERS, RAW_PAYMENTS
    jan = datetime.datetime(2018, 1, 5, 10, 0, 0)
    orders = [("o1", "c1", "delivered", jan, None, None, None, jan),
              ("o2", "c2", "canceled", jan, None, None, None, jan)]
    customers = [("c1", "u1", 1000, "x", "SP"), ("c2", "u2", 1000, "x", "SP")]
    # Made-up payments: o1 holds many boleto rows, a voucher and a recoded 'not_defined';
    # o2 has a NULL type, a zero and a negative value (both left out); "o9" has no order.
    payments = ([("o1", i, "boleto", 1, D("10.00")) for i in range(1, 31)]
                + [("o1", 31, "voucher", 1, D("50.00")), ("o1", 32, "not_defined", 1, D("20.00")),
                   ("o2", 1, None, 1, D("30.00")), ("o2", 2, "credit_card", 1, D("0.00")),
                   ("o2", 3, "credit_card", 1, D("-5.00")), ("o9", 1, "boleto", 1, D("99.00"))])
    got = {r["payment_type"]: (r["n_orders"], r["revenue"], r["pct_of_revenue"])
           for r in ops.payment_type_mix_by_state(
               stg_orders(spark.createDataFrame(orders, RAW_ORDERS)),
               stg_customers(spark.createDataFrame(customers, RAW_CUSTOMERS)),
               stg_payments(spark.createDataFrame(payments, RAW_PAYMENTS))).collect()}
    assert got == {"boleto": (1, D("300.00"), D("75.00")), "voucher": (1, D("50.00"), D("12.50")),
                   "unknown": (1, D("20.00"), D("5.00")), None: (1, D("30.00"), D("7.50"))}
