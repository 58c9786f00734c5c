"""CSV files load once, line by line as received. All lines are made up for the tests, damaged ones included."""

from decimal import Decimal as D
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from bazaar.schemas import RAW_CUSTOMERS, RAW_PAYMENTS
from bazaar.sources import csv_files
from bazaar.sources.sinks import run_folder

HEADER = "order_id,payment_sequential,payment_type,payment_installments,payment_value"


def land(run, name, *lines, end="\n"):
    path = Path(urlparse(run).path) / "in" / name
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(end.join(lines).encode())
    return str(path)


def test_lines_load_as_received_or_are_set_aside(spark):
    run = run_folder(spark, "csv")
    good = ['"o1",1,"Boleto ",0,-0.50', '"o1",1,"Boleto ",0,-0.50', '"o2",02,"",,', '"",3,,24,1.200', 'o3,4,"a,b ""c""",1,9999999999.99']
    bad = {'"o4",1,"x",1': "field_count", '"o4",1,"x",1,1.00,': "field_count", '"o4",one,"x",1,1.00': "bad_payment_sequential", '"o4",1,"x"," 1",1.00': "bad_payment_installments",
           '"o4",1,"x","",1.00': "bad_payment_installments", '"o4",1,"x",1,1.005': "bad_payment_value", '"o4",1,"x",1,10000000000.00': "bad_payment_value",
           '"o4",1,"x",1,1e3': "bad_payment_value", '"o4",99999999999,"x",1,1.00': "bad_payment_sequential", '"o4,1,"x",1,1.00': "field_count"}
    land(run, "a.csv", "\ufeff" + HEADER, *good, "", HEADER, *bad, *bad, end="\r\n")
    rows = csv_files.load_new_files(spark, f"{run}/in", RAW_PAYMENTS, f"{run}/table")
    assert rows.schema == RAW_PAYMENTS
    assert sorted(map(tuple, rows.collect()), key=str) == sorted([
        ("o1", 1, "Boleto ", 0, D("-0.50")), ("o1", 1, "Boleto ", 0, D("-0.50")), ("o2", 2, "", None, None), ("", 3, None, 24, D("1.20")), ("o3", 4, 'a,b "c"', 1, D("9999999999.99"))], key=str)
    rejected = csv_files.rejected_lines(spark, f"{run}/table").collect()
    assert len(rejected) == 2 * len(bad) and {r.line.rstrip("\r"): r.reason for r in rejected} == bad
    assert all(r.file_name.endswith("/in/a.csv") for r in rejected)


def test_a_file_loads_once_and_new_files_are_added(spark):
    run = run_folder(spark, "csv")
    load = lambda: csv_files.load_new_files(spark, f"{run}/in", RAW_CUSTOMERS, f"{run}/table", ("customer_id",)).count()
    header = ",".join(f'"{c}"' for c in RAW_CUSTOMERS.names)
    first = land(run, "day=1/a.csv", header, '"c1","p1",01310," São Paulo","SP"', ',"p2",01310,"x","SP"')
    assert [load(), load()] == [1, 1]
    assert csv_files.loaded_rows(spark, f"{run}/table", RAW_CUSTOMERS).first() == ("c1", "p1", 1310, " São Paulo", "SP")
    land(run, "day=2/a.csv", header, '"c1","p1",01310," São Paulo","SP"')
    assert [load(), load()] == [2, 2]
    assert [r.reason for r in csv_files.rejected_lines(spark, f"{run}/table").collect()] == ["missing_customer_id"]
    Path(first).write_text(header)
    with pytest.raises(ValueError, match="have changed"):
        load()
