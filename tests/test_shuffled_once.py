"""Steps that read their input once, or only where it decides something, and still give the whole result."""

import tempfile

from pyspark.sql import Window, functions as F

from bazaar.operators import  reports
from bazaar.functions import pack_id, unpack_id
from bazaar.operators.checks import Check, check_results
from bazaar.sources.sinks import publish_table, run_folder


def test_checks_of_single_rows_share_one_pass_over_their_table(spark):
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    rows = [(1, "a", 5), (None, "A", 5), (None, "A", -1), (1, None, None), (None, "", 9), (None, None, None)]
    table = spark.createDataFrame(rows * 10, "k long, word string, n int").mapInArrow(counted, "k long, word string, n int")
    checks = [Check("t", "not_null", ("k",)), Check("t", "accepted_values", ("word",), values=("a", "b")), Check("t", "not_null", ("word",)),
              Check("t", "accepted_range", ("n",), lo=0, hi=8), Check("t", "accepted_range", ("k",), lo=0), Check("t", "accepted_values", ("k",), values=(2, 3))]
    results = lambda table: [(r.check_name, r.column_name, r.failures, r.passed) for r in check_results({"t": table}, checks).collect()]
    assert [r[2:] for r in results(table)] == [(40, False), (2, False), (20, False), (20, False), (0, True), (1, False)]
    assert read.value == len(rows) * 10
    assert results(table.limit(0)) == [(ck.kind, ck.column_name, 0, True) for ck in checks]


def test_previous_row_joins_only_in_hot_groups(spark, monkeypatch):
    rows = spark.range(300).selectExpr("IF(id < 200, 'hot', concat('p', id % 30)) AS person", "id * 37 % 11 AS day", "id AS key")
    expected = {tuple(r) for r in rows.withColumn("prev", F.lag("key").over(Window.partitionBy("person").orderBy("day", "key"))).select("key", "prev").collect()}
    found = reports.previous_in_group(rows, "person", "day", "key")
    assert "Join" not in found._jdf.queryExecution().executedPlan().toString()
    assert {tuple(r) for r in found.select("key", "prev_key").collect()} == expected
    monkeypatch.setattr(reports, "FEW", 50)
    monkeypatch.setattr(reports, "HOT_KEYS", 10)
    found = reports.previous_in_group(rows, "person", "day", "key")
    assert "Join" in found._jdf.queryExecution().executedPlan().toString()
    assert {tuple(r) for r in found.select("key", "prev_key").collect()} == expected


def test_packed_ids_take_half_the_room_and_come_back_as_they_were(spark):
    texts = [None, "", "0", "ff", "0f", "f", "FF", "Ab", "order-7", "são", "é" * 8, "a" * 15, "0123456789abcdef" * 2, "0123456789ABCDEF" * 2, "ff" * 16, " 00", "00"]
    rows = spark.createDataFrame([(t, t) for t in texts], "text string, id string").withColumn("id", pack_id("id"))
    found = rows.select("text", F.length("id").alias("n"), "id", unpack_id("id").alias("back")).collect()
    assert [r.back for r in found] == texts and len({None if r.id is None else bytes(r.id) for r in found}) == len(texts)
    assert {r.text: r.n for r in found}["0123456789abcdef" * 2] == 17


def test_a_published_table_is_read_back_without_another_job(spark):
    path, rows = run_folder(spark, "published"), [(1, None, "x"), (1, None, "x"), (None, [2.5, None], "")]
    table = spark.createDataFrame(rows, "k int, parts array<double>, word string").coalesce(1)
    spark.sparkContext.setJobGroup(path, "publish a table")
    try:
        stored = publish_table(table, f"{path}/table")
        jobs = spark.sparkContext.statusTracker().getJobIdsForGroup(path)
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert len(jobs) == 1
    assert stored.schema == spark.read.parquet(f"{path}/table").schema and sorted(map(str, map(tuple, stored.collect()))) == sorted(map(str, rows))
    assert publish_table(table.limit(0), f"{path}/empty").collect() == []
    assert publish_table(table, f"{path}/parts", ["word"]).columns == ["k", "parts", "word"]
