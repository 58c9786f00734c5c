"""Pipeline stages and operators on rows without ids, repeated rows and clashing column names. All rows are made up for the tests."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from bazaar.llm import mixing, similarity_join, url_lists
from bazaar.sources.sinks import run_folder

DOCS = "doc_id long, text string, lang string, source string, n_chars long, mix int, mix_source string, lists string"


@pytest.fixture(scope="module")
def folder(spark):
    """Good documents are prose, bad ones are full of signs; every fifth good one comes again with one word changed."""
    rng, rows = random.Random(3), []
    for i in range(300):
        words = [f"word{rng.randrange(800)}" + ("," if rng.random() < .1 else "") for _ in range(rng.randint(40, 120))]
        text = " ".join(w + "$$$" if i % 3 == 0 else w for w in words)
        rows.append((i, text))
        if i % 5 == 0:
            rows.append((1000 + i, " ".join([*text.split()[:-1], "changed"])))
    good = rows[1][1]
    rows += [(None, good), (None, "other " + good[::-1]), (2000, good + " end"), (2001, None), (2002, "")] + [(3000, good[:150] * 3)] * 2
    path = run_folder(spark, "odd-documents")
    spark.createDataFrame([(i, t, rng.choice(["en", "de", None]), rng.choice("ab"), None, 7, "m", "l") for i, t in rows], DOCS).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(i, int(i % 3 != 0), 0) for i in range(300)], "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return path


def test_each_stage_keeps_what_it_should(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    stages = dict(corpus_pipeline.STAGES)
    accepted = stages["accept_quality"](spark, docs, folder)
    ids = {r.doc_id for r in accepted.select("doc_id").collect()}
    assert len([i for i in range(300) if (i in ids) == (i % 3 != 0)]) > 280 and accepted.columns == docs.columns

    kept = stages["drop_near_duplicates"](spark, docs, folder)
    found = Counter(r.doc_id for r in kept.collect())
    assert found == Counter({**{i: 1 for i in range(300)}, None: 2, 2001: 1, 2002: 1, 3000: 2}) and kept.columns == docs.columns

    mixed = stages["mix_sources"](spark, docs, folder)
    assert mixed.schema == docs.schema and 0.5 * docs.count() < mixed.count() <= docs.count() and mixed.exceptAll(docs).count() == 0

    packed = stages["pack_sequences"](spark, docs, folder)
    assert packed.where("start = 0").count() == docs.count()
    assert corpus_pipeline.run(spark, folder).where("start = 0").count() > 80


def test_mix_replaces_only_its_own_column(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    mixed = mixing.mix_sources(docs)
    assert mixed.columns == [c for c in docs.columns if c != "mix"] + ["mix"] and mixed.where("mix_source = 'm' and mix.tokens >= 0").count() == docs.count()


def test_captures_may_have_any_columns(spark):
    entries = spark.sql("select 'spam' as list, 'bad.org' as domain, date'2024-01-10' as day, true as listed")
    captures = spark.createDataFrame([("http://a.bad.org/x", "l", 1)] * 3 + [("http://ok.org", "l", 2)], "url string, lists string, host int").withColumn("fetched_on", F.lit("2024-02-01").cast("date"))
    found = url_lists.check_captures(captures, entries)
    assert found.columns == [*captures.columns, "verdict"] and Counter(r.verdict.blocked for r in found.collect()) == {True: 3, False: 1}
    assert url_lists.check_captures(captures.limit(0), entries).count() == 0 and url_lists.check_captures(captures, entries.limit(0)).where("verdict.blocked").count() == 0


def test_a_text_is_compared_although_its_first_copy_has_no_id(spark):
    text = " ".join(f"w{i}" for i in range(60))
    rows = [(None, text), (4, text + " x"), (5, text), (None, "alone here"), (9, None)]
    found = {(r.doc_id, r.component_id) for r in similarity_join.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == {(None, 4), (4, 4), (5, 4), (None, None), (9, 9)}
