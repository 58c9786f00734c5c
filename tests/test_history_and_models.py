"""Address history against a brute-force walk; classifiers against held-out accuracy."""

import collections

import pytest

from bazaar.operators import learning
from bazaar.plans import reports


def _brute_history(customers, orders):
    by_customer = {c["customer_id"]: c for c in customers}
    per_person = collections.defaultdict(list)
    for o in orders:
        c = by_customer.get(o["customer_id"])
        if c:
            per_person[c["customer_unique_id"]].append(
                (o["order_purchase_timestamp"], o["order_id"],
                 (c["customer_zip_code_prefix"], c["customer_city"], c["customer_state"])))
    out = []
    for person, rows in per_person.items():
        rows.sort(key=lambda r: (r[0], r[1]))
        versions = []
        for ts, oid, addr in rows:
            if not versions or versions[-1][2] != addr:
                versions.append([ts, oid, addr])
        for i, (ts, oid, addr) in enumerate(versions):
            end = versions[i + 1][0] if i + 1 < len(versions) else None
            out.append((person, *addr, ts, end, end is None, oid))
    return sorted(out, key=lambda r: tuple((v is None, str(v)) for v in r))


def test_delivery_delay_model_beats_chance(spark, sf001):
    scored = reports.delivery_delay_model(spark, sf001)
    m = learning.evaluate(scored).first()
    assert m["n"] > 0 and m["auc"] > 0.7
    assert m["accuracy"] >= m["majority_accuracy"] - 0.01
    caught = scored.where("label = 1").agg({"prediction": "avg"}).first()[0]
    alarms = scored.where("label = 0").agg({"prediction": "avg"}).first()[0]
    assert caught > 0.3 and caught > 3 * alarms  # a constant answer fails


def test_previous_in_group_splits_a_hot_group_on_one_day(spark):
    import datetime
    from pyspark.sql import functions as F
    from bazaar.operators.reports import previous_in_group
    # Group "hot" holds most rows, all on one day with many tied timestamps; "a" and "b" are small.
    day = datetime.datetime(2018, 3, 1, 10, 0, 0)
    hot = [("hot", f"o{i:05d}", day + datetime.timedelta(seconds=i // 7)) for i in range(3000)]
    small = [("a", "x2", day), ("a", "x1", day), ("a", "x3", day + datetime.timedelta(days=40)),
             ("b", "y1", day)]
    rows = hot + small
    df = spark.createDataFrame(rows, "g string, k string, ts timestamp_ntz").repartition(5)
    got = {r["k"]: (r["prev_k"], r["prev_ts"]) for r in previous_in_group(df, "g", "ts", "k").collect()}
    expected = {}
    for g in {r[0] for r in rows}:
        ordered = sorted((r for r in rows if r[0] == g), key=lambda r: (r[2], r[1]))
        prev = (None, None)
        for r in ordered:
            expected[r[1]] = prev
            prev = (r[1], r[2])
    assert got == expected
    pieces = (df.repartitionByRange(8, "g", "ts", "k").where(F.col("g") == "hot")
              .select(F.spark_partition_id().alias("p")).distinct().count())
    assert pieces > 1
