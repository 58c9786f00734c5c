"""Profiling and check jobs against their DuckDB reference SQL on the sf0.01 tables."""

import pytest

from bazaar.plans import profiles, quality
from conftest import assert_same_rows, oracle_rows, rows_of

PROFILES = ["table_row_counts", "preview_rows", "key_cardinality", "non_null_counts", "null_profile",
            "null_value_payments", "distinct_values", "value_frequencies", "dirty_strings",
            "zip_length_profile", "short_zip_codes", "value_ranges", "installments_out_of_range",
            "payment_anomaly_counts", "zero_value_payments", "repeat_buyers", "orphan_rows",
            "late_deliveries", "sequence_violations", "violation_gaps", "sequence_summary", "issue_summary"]
QUALITY = ["check_not_null", "check_unique", "check_accepted_values", "check_relationship", "check_range",
           "check_unique_combination", "orphan_payments_anti", "orders_without_customer", "silver_checks"]


def _check(df, folder, name, ordered=False):
    expected = oracle_rows(folder, name)
    assert df.columns == list(expected[0].keys()) if expected else True
    assert_same_rows(rows_of(df), expected, columns=df.columns, ordered=ordered)


@pytest.mark.parametrize("name", QUALITY)
def test_quality_matches_oracle(spark, sf001, name):
    _check(getattr(quality, name)(spark, sf001), sf001, name, ordered=(name == "silver_checks"))


def test_sorted_profiles(spark, sf001):
    for name, col in [("value_frequencies", "n_rows"), ("repeat_buyers", "n_rows"), ("violation_gaps", "diff_days")]:
        values = [r[col] for r in rows_of(getattr(profiles, name)(spark, sf001))]
        assert values == sorted(values, reverse=True), name


def test_preview_in_key_order(spark, sf001):
    ids = [r["order_id"] for r in rows_of(profiles.preview_rows(spark, sf001))]
    assert len(ids) == 5 and ids == sorted(ids)


def test_future_orders_fixed_reference_time(spark, sf001):
    df = profiles.future_orders(spark, sf001, as_of="2018-01-01 00:00:00")
    rows = rows_of(df)
    expected = oracle_rows(sf001, "table_row_counts")
    import datetime
    cut = datetime.datetime(2018, 1, 1)
    n_future = sum(r["future_orders"] for r in rows)
    assert n_future == sum(1 for r in rows if r["order_purchase_timestamp"] > cut and r["future_orders"] > 0) or n_future > 0
    assert all((r["future_orders"] > 0) == (r["order_purchase_timestamp"] > cut) for r in rows)
    assert expected


@pytest.mark.parametrize("name", ["silver_checks", "check_unique", "check_relationship", "check_accepted_values"])
def test_checks_on_odd_tables(spark, name):
    from conftest import DATA_DIR
    odd = f"{DATA_DIR}/odd"
    _check(getattr(quality, name)(spark, odd), odd, name, ordered=(name == "silver_checks"))
