"""Order CSV landing against a line-by-line parse with Python's csv module."""

import csv
import datetime
import re

import pytest

from bazaar.plans import landing
from bazaar.schemas import ORDER_CSV_HEADER
from conftest import DATA_DIR, rows_of

TS = re.compile(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$")


def _ts_ok(text):
    if not TS.match(text):
        return False
    try:
        datetime.datetime.strptime(text, "%Y-%m-%d %H:%M:%S")
        return True
    except ValueError:
        return False


def brute_force(lines):
    rejected, good = [], {}
    for r in sorted(lines, key=lambda r: (r["file_name"], r["line_no"])):
        text = r["line"]
        if text.startswith("﻿"):
            text = text[1:]
        if text.endswith("\r"):
            text = text[:-1]
        if text.strip(" ") == "" or text == ORDER_CSV_HEADER:
            continue
        fields = next(csv.reader([text]))
        fields = [f if f != "" else None for f in fields]
        if len(fields) != 8:
            reason = "field_count"
        elif fields[0] is None:
            reason = "missing_key"
        elif not all(f is None or _ts_ok(f) for f in fields[3:]):
            reason = "bad_timestamp"
        else:
            reason = None
        if reason:
            rejected.append((r["file_name"], r["line_no"], r["line"], reason))
        elif fields[0] not in good:
            good[fields[0]] = (fields[0], fields[1], fields[2], r["file_name"], r["line_no"])
    return rejected, sorted(good.values())


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_landing_matches_brute_force(spark, folder):
    path = f"{DATA_DIR}/{folder}"
    lines = rows_of(spark.read.parquet(f"{path}/order_csv_lines.parquet"))
    exp_rejected, exp_good = brute_force(lines)
    rejected = sorted((r["file_name"], r["line_no"], r["line"], r["reason"])
                      for r in rows_of(landing.csv_rejected_lines(spark, path)))
    assert rejected == sorted(exp_rejected)
    loaded = rows_of(landing.ingest_order_csv(spark, path))
    got = sorted((r["order_id"], r["customer_id"], r["order_status"], r["file_name"], r["line_no"]) for r in loaded)
    assert got == exp_good
    assert all(isinstance(r["order_purchase_timestamp"], (datetime.datetime, type(None))) for r in loaded)


def test_rerun_appends_nothing(spark, sf001):
    from bazaar.sources import order_csv
    from bazaar.sources.sinks import run_folder
    from bazaar.sources.tables import scan_source
    lines = scan_source(spark, sf001, "order_csv_lines")
    target = run_folder(spark, "landing-test") + "/orders"
    first = order_csv.append_new_orders(order_csv.good_order_rows(lines), target).count()
    second = order_csv.append_new_orders(order_csv.good_order_rows(lines), target).count()
    assert first == second > 0


def test_made_up_dirty_lines(spark):
    # Made-up lines covering each rule: BOM, carriage return, blank, repeated header,
    # quoted comma in status, missing field, empty key, impossible date, number in a date column.
    h = ORDER_CSV_HEADER
    good = '"a1","c1","delivered, late",2017-01-02 03:04:05,,,,2017-02-01 00:00:00'
    rows = [("f1", 1, "﻿" + h), ("f1", 2, good + "\r"), ("f1", 3, ""), ("f1", 4, h),
            ("f1", 5, '"a2","c2","shipped",2017-01-02 03:04:05,,,2017-02-01 00:00:00'),
            ("f1", 6, '"","c3","shipped",2017-01-02 03:04:05,,,,2017-02-01 00:00:00'),
            ("f1", 7, '"a4","c4","shipped",2017-02-30 03:04:05,,,,2017-02-01 00:00:00'),
            ("f1", 8, '"a5","c5","shipped",12345,,,,2017-02-01 00:00:00'),
            ("f2", 1, good)]
    df = spark.createDataFrame(rows, "file_name string, line_no bigint, line string")
    from bazaar.sources import order_csv
    reasons = {(r["line_no"]): r["reason"] for r in rows_of(order_csv.rejected_order_lines(df))}
    assert reasons == {5: "field_count", 6: "missing_key", 7: "bad_timestamp", 8: "bad_timestamp"}
    loaded = rows_of(order_csv.good_order_rows(df))
    assert [(r["order_id"], r["order_status"], r["file_name"], r["line_no"]) for r in loaded] == [
        ("a1", "delivered, late", "f1", 2)]


def test_csv_load_keeps_lines_that_do_not_fit(spark):
    # Made-up payment lines: a good one, a quoted empty and an empty type, a word for a number, a field too few and one too many.
    from bazaar.schemas import RAW_PAYMENTS
    from bazaar.sources.sinks import run_folder
    from bazaar.sources.tables import load_csv
    lines = ["order_id,payment_sequential,payment_type,payment_installments,payment_value", 'a,1,"say ""cash""",1,10.50',
             'b,1,"",1,1.00', "c,1,,1,1.00", "d,one,boleto,1,1.00", "e,1,boleto,1", "f,1,boleto,1,1.00,9"]
    run = run_folder(spark, "csv-load")
    spark.createDataFrame([(x,) for x in lines], "line string").coalesce(1).write.text(f"{run}/files")
    table = load_csv(spark, f"{run}/files", RAW_PAYMENTS, f"{run}/payments")
    got = {r.order_id: r for r in table.collect()}
    assert {k: r.payment_type for k, r in got.items() if not r.rejected_line} == {"a": 'say "cash"', "b": "", "c": None}
    assert {k: r.rejected_line for k, r in got.items() if r.rejected_line} == {k: x for k, x in zip("def", lines[4:])}
    assert got["d"].payment_sequential is None and got["d"].payment_type == "boleto"
    assert table.where("rejected_line is not null").count() == 3
