"""Exact copies, periodic runs and hybrid search against SQL and brute force. All texts are made up for the tests."""

import hashlib
import os
import random
import re
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import functions as F

from bazaar.llm import exact_copies, hybrid_search, periodic_runs, queries
from bazaar.sources.sinks import run_folder

DATA_DIR = os.environ["TEST_DATA_DIR"]
SQL_DIR = Path(exact_copies.__file__).parent / "sql"


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name, query", [("exact_copies", queries.exact_copy_groups), ("benchmark_matches", queries.benchmark_matches)])
def test_query_matches_its_sql(spark, name, query, folder):
    con = duckdb.connect()
    for table in ("documents", "benchmark"):
        con.execute(f"create view {table} as select * from '{DATA_DIR}/{folder}/{table}.parquet'")
    found, expected = query(spark, f"{DATA_DIR}/{folder}"), con.sql((SQL_DIR / f"{name}.sql").read_text())
    assert found.columns == expected.columns
    assert sorted(map(tuple, found.collect())) == sorted(expected.fetchall())


def index(spark, buckets=4):
    path = run_folder(spark, "digests")
    return exact_copies.DigestIndex(spark, path.rsplit("/", 1)[1].replace("-", "_"), path, buckets)


def test_new_texts_are_compared_with_the_index(spark):
    known = index(spark)
    batches = [[(1, "a b"), (2, " a b "), (3, None), (4, "\t"), (None, "x"), (5, "x"), (None, "y"), (6, "é"), (7, "é "), (7, "é ")], [(8, "  a  b  "), (9, "new"), (10, "new")], []]
    kept = [{1: 2, 2: 2, 3: 4, 4: 4, 5: 5, 6: 7, 7: 7}, {8: 2, 9: 9, 10: 9}, {}]
    for rows, expected in zip(batches, kept):
        table = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, digest int")
        for _ in range(2):  # the same documents again change nothing
            found = exact_copies.drop_exact_copies(table, known).collect()
            assert len(found) == len(rows) and {r.doc_id: r.keep_id for r in found if r.doc_id} == expected
            assert all(r.kept == (r.doc_id == r.keep_id) for r in found)
            assert known.table().count() == known.table().select("digest").distinct().count()
    assert known.table().count() == 6


def test_the_index_outlives_its_session_and_is_not_shuffled(spark):
    known = index(spark)
    known.add(spark.range(1000).select(F.sha2(F.col("id").cast("string"), 256).alias("digest"), F.col("id").alias("keep_id")))
    path = spark.sql(f"describe formatted {known.name}").where("col_name = 'Location'").first().data_type
    again = exact_copies.DigestIndex(spark, f"{known.name}_again", path, 4)
    again.add(spark.range(500, 1500).select(F.sha2(F.col("id").cast("string"), 256).alias("digest"), F.col("id").alias("keep_id")))
    assert again.table().count() == 1500 and again.table().agg(F.sum("keep_id")).first()[0] == sum(range(1500))
    fresh = spark.range(10).select(F.sha2(F.col("id").cast("string"), 256).alias("digest")).repartition(4, "digest")
    plan = fresh.join(again.table().hint("merge"), "digest", "left_anti")._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and plan.count("Exchange hashpartitioning") == 1


def runs_by_trying(words):
    """Every stretch and period, by definition."""
    found, n = {}, len(words)
    for q in range(1, n // 3 + 1):
        start = 0
        for i in range(q, n + 1):
            if i == n or words[i] != words[i - q]:
                if i - start >= max(24, 3 * q):
                    found.setdefault((start, i - start), q)
                start = i - q + 1
    return sorted((s, size, q) for (s, size), q in found.items())


def periodic_texts():
    rng = random.Random(6)
    texts = [None, "", " \n", "a", "a " * 23, "a " * 24, "a\t" * 500, "a b " * 12, "a b " * 11 + "a", "A a " * 20, "é ê é ê " * 9]
    for _ in range(250):
        words = []
        while len(words) < rng.randint(1, 220):
            unit = [rng.choice("abc") for _ in range(rng.randint(1, 14))]
            words += unit * rng.randint(1, 6) + unit[:rng.randrange(len(unit))] + [rng.choice("abcdef") for _ in range(rng.randint(0, 3))]
            if rng.random() < .2:  # an earlier part comes again, with a run across it at times
                words += words[rng.randrange(len(words)):]
        texts.append(rng.choice([" ", "  ", "\n"]).join(words))
    return texts


def test_runs_are_those_of_the_definition(spark):
    texts = periodic_texts()
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    found = {r.doc_id: r.found for r in table.select("doc_id", periodic_runs.text_runs("text").alias("found")).collect()}
    some = 0
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = runs_by_trying(words)
        assert [tuple(r) for r in found[i].runs] == runs, text
        dropped = {k for start, size, q in runs for k in range(start + q, start + size)}
        assert found[i].collapsed == " ".join(w for k, w in enumerate(words) if k not in dropped)
        some += len(runs)
    assert some > 150
    digest = {r.doc_id: r for r in periodic_runs.run_digest(table).collect()}
    for i, r in digest.items():
        runs = [tuple(x) for x in found[i].runs]
        best = min(runs, key=lambda x: (-x[1] / x[2], x[0], x[2]), default=(None,) * 3)
        assert (r.n_runs, r.start, r.length, r.period) == (len(runs), *best) and r.exponent_milli == (best[0] is not None and 1000 * best[1] // best[2] or None)
        assert r.runs_sha256 == hashlib.sha256("".join(f"{a},{b},{c}\n" for a, b, c in runs).encode()).hexdigest()
        assert r.collapsed_sha256 == hashlib.sha256(found[i].collapsed.encode()).hexdigest()


def test_very_long_periodic_text(spark):
    text = " ".join(f"w{i % 30_000}" for i in range(200_000))
    found = spark.createDataFrame([(1, text)], "id int, text string").select(periodic_runs.text_runs("text").alias("f")).first().f
    assert [tuple(r) for r in found.runs] == [(0, 200_000, 30_000)] and found.collapsed.count(" ") == 29_999


def test_search_in_small_windows_and_slices_equals_one_pass(spark, monkeypatch):
    rng = random.Random(9)
    text = lambda n: " ".join(f"w{int(rng.paretovariate(0.7)) % 300}" for _ in range(n))
    documents = spark.createDataFrame([(i, text(rng.randint(0, 60))) for i in range(1500)] + [(None, "w1 w2"), (2000, None), (2001, "W1 w1"), (2001, "W1 w1")], "doc_id long, text string").repartition(3)
    asked = spark.createDataFrame([(f"q{i}", text(rng.randint(1, 25))) for i in range(30)] + [("none", None), (None, "w3"), ("twice", "w2"), ("twice", "w1 w1"), ("unknown", "zzz")], "item_id string, text string")
    whole = sorted(map(str, hybrid_search.hybrid_search(documents, asked).collect()))
    monkeypatch.setattr(hybrid_search, "SLICE_WORDS", 60)
    # Windows are cut in the tasks, so their bounds travel with a function of this module.
    windows = hybrid_search._windows

    def small(batches, *rest):
        return windows((part.slice(k, 100) for part in batches for k in range(0, part.num_rows, 100)), *rest)

    monkeypatch.setattr(hybrid_search, "_windows", small)
    assert sorted(map(str, hybrid_search.hybrid_search(documents, asked).collect())) == whole and len(whole) > 600


def test_empty_tables(spark):
    none, items = spark.createDataFrame([], "doc_id long, text string"), spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert exact_copies.drop_exact_copies(none, index(spark)).count() == periodic_runs.run_digest(none).count() == 0
    assert hybrid_search.hybrid_search(none, items).count() == hybrid_search.hybrid_search(spark.createDataFrame([(1, "a")], none.schema), items.limit(0)).count() == 0
