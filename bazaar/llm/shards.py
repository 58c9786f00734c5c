"""Searches of a query set against all rows: every query visits every shard once.

Rows are dealt out over shards of a fixed size, and each shard's index is stored. Queries are stored too, in
packs, and every index meets every pack where both are read, so that neither is copied through a shuffle for
the other: what is written grows with the rows. The best answers of all shards are merged.
"""

import pickle
import uuid
import zlib
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from bazaar.llm.storage import Workspace

#: Queries that meet an index at a time: many, as the index is opened anew for them.
PACK = 4096


def search_shards(rows: DataFrame, queries: DataFrame, shard_rows: int, read: Callable[[pa.RecordBatch], object], index: Callable[[list], object],
                  answer: Callable[[object, pa.RecordBatch], pa.RecordBatch], schema: str, pack_queries: int = PACK) -> DataFrame:
    """Answer all queries on all shards.

    ``rows`` have an id first. ``read`` takes what an index needs from a batch of rows, and ``index`` makes one, which
    can be pickled, of all that was read in a shard; ``answer`` gives a batch of queries' answers from it, with ``schema``.
    A task holds an index and ``pack_queries`` queries at a time.
    """
    work = Workspace(rows.sparkSession, "shards")
    shards = -(-rows.count() // shard_rows) or 1  # each is a partition of its own

    def indexed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [read(batch) for batch in batches if batch.num_rows]
        if parts:
            yield pa.RecordBatch.from_arrays([pa.array([uuid.uuid4().hex]), pa.array([zlib.compress(pickle.dumps(index(parts)), 1)], pa.binary())], ["shard", "index"])

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packs = [pickle.dumps(pa.Table.from_batches([batch.slice(at, pack_queries)]).combine_chunks()) for at in range(0, batch.num_rows, pack_queries)]
            yield pa.RecordBatch.from_arrays([pa.array(packs, pa.binary())], ["pack"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, built = None, None
        for batch in batches:
            for name, held, pack in zip(*batch.columns):
                if name.as_py() != shard:
                    shard, built = name.as_py(), None
                    built = pickle.loads(zlib.decompress(held.as_buffer()))
                for part in pickle.loads(pack.as_buffer()).to_batches():
                    yield answer(built, part)

    shard = F.pmod(F.xxhash64(rows.columns[0]), F.lit(shards)).cast("int")
    indexes = work.store(rows.repartitionById(shards, shard).mapInArrow(indexed, "shard string, index binary"))
    queries = work.store(queries)
    packs = work.store(queries.repartition(-(-queries.count() // pack_queries) or 1).mapInArrow(packed, "pack binary"))
    return indexes.hint("shuffle_replicate_nl").crossJoin(packs).mapInArrow(search, schema)


def best_of_all(answers: DataFrame, query: str, order: list, wanted: int) -> DataFrame:
    """The first ``wanted`` answers of each query over all shards, numbered from 1 in column rank."""
    ranked = answers.withColumn("rank", F.row_number().over(Window.partitionBy(query).orderBy(*order)))
    return ranked.where(F.col("rank") <= wanted)
