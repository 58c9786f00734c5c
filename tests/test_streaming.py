"""Streaming jobs: files land in two phases with a stop and restart in between.

The raw tables are cut into several files; payments of some orders land
before their orders and vice versa. After the second phase each job's output
must equal the batch result exactly.
"""

import tempfile

import pyarrow.parquet as pq
import pytest

from bazaar.plans import landing
from bazaar.streaming import landing as stream_landing
from conftest import DATA_DIR, assert_same_rows, rows_of

N_FILES = 4


def _land(src_folder, dst_folder, name, parts):
    table = pq.read_table(f"{src_folder}/{name}.parquet")
    size = -(-table.num_rows // N_FILES)
    for i in parts:
        pq.write_table(table.slice(i * size, size), f"{dst_folder}/{name}-{i:02d}.parquet")


@pytest.fixture(params=["sf0.01", "odd"])
def folder(request):
    return f"{DATA_DIR}/{request.param}"


def test_stream_order_csv(spark, folder):
    run = tempfile.mkdtemp(prefix="stream-", dir="/tmp")
    src = tempfile.mkdtemp(prefix="landing-", dir="/tmp")
    for phase in ([0, 1], [2, 3]):
        _land(folder, src, "order_csv_lines", phase)
        got = stream_landing.stream_order_csv(spark, src, f"{run}/t", f"{run}/c", max_files_per_trigger=1)
    expected = landing.ingest_order_csv(spark, folder)
    assert_same_rows(rows_of(got.select(*expected.columns)), rows_of(expected))
    quarantine = stream_landing.quarantined_lines(spark, f"{run}/t")
    expected = landing.csv_rejected_lines(spark, folder)
    assert_same_rows(rows_of(quarantine.select(*expected.columns)), rows_of(expected))


def test_replayed_batch_changes_nothing(spark, sf001):
    run = tempfile.mkdtemp(prefix="replay-", dir="/tmp")
    lines = spark.read.parquet(f"{sf001}/order_csv_lines.parquet")
    stream_landing.load_csv_batch(lines, 0, run)
    first = rows_of(stream_landing.loaded_orders(spark, run))
    stream_landing.load_csv_batch(lines, 0, run)
    assert_same_rows(rows_of(stream_landing.loaded_orders(spark, run)), first)
