"""Near duplicates: documents whose word shingles overlap by 80 % or more, joined by signature trees.

1. Texts with the same shingle set become one node, so exact copies cost nothing further.
2. Nodes meet where they share one of ``MEETINGS`` minimum hashes. Two sets with Jaccard
   similarity s miss all of them with probability (1 - s) ** MEETINGS: below 1e-11 at 0.8.
3. In each meeting place a tree is built over the nodes' token bitmaps: a tree node holds the
   OR of the bitmaps below it and their range of sizes. Two trees, or one against itself, are
   descended together, and a pair of tree nodes is dropped once the largest overlap that its
   bitmaps and sizes allow is too small. The bound never drops a pair that qualifies.
4. What remains possible is checked on the full shingle sets, and links become components.

Meeting places of any size are cut into chunks that meet in pairs, so no task holds more than
two chunks.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from bazaar.llm.storage import Workspace
from bazaar.llm.text_arrays import key_borders, mix, rows_by_key, shingle_sets, text_slices
from bazaar.operators.components import components
from bazaar.operators.joins import join_totals

MEETINGS = 16
FANOUT = 8
#: Shingles in a chunk of a meeting place, by which bitmaps and by which whole sets meet.
BITMAP_CHUNK = 4_000_000
SET_CHUNK = 500_000
#: Bytes of bitmaps compared at a time.
COMPARED_BYTES = 8 << 20
SIMILAR_PERCENT = 80

_SALTS = np.random.default_rng(7).integers(1, 1 << 63, (2, MEETINGS), dtype=np.uint64)


def digests(tokens: np.ndarray, borders: np.ndarray) -> list[bytes | None]:
    """A 128-bit name of each set of tokens; None for an empty set."""
    full = np.flatnonzero(np.diff(borders))
    names: list[bytes | None] = [None] * (len(borders) - 1)
    if len(full):
        at = borders[full]
        halves = np.stack([np.add.reduceat(mix(tokens ^ _SALTS[0, 0]), at), np.add.reduceat(mix(tokens ^ _SALTS[1, 0]), at)], 1)
        for i, name in zip(full.tolist(), mix(halves)):
            names[i] = name.tobytes()
    return names


def _bitmap(tokens: np.ndarray, level: int) -> bytes:
    bits = np.zeros(1 << max(6, level + 1), bool)
    bits[tokens >> np.uint64(64 - max(6, level + 1))] = True
    return np.packbits(bits).tobytes()


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = batch.column(0)
        for first, data, texts in text_slices(batch.column(1)):
            tokens, borders = shingle_sets(data, texts)
            sizes = np.diff(borders)
            full = np.flatnonzero(sizes)
            lows = np.zeros((len(full), MEETINGS), np.uint64)
            for k in range(MEETINGS if len(full) else 0):
                lows[:, k] = np.minimum.reduceat(mix_once(tokens, k), borders[full])
            meetings: list = [None] * len(sizes)
            levels, bitmaps, lower = np.zeros(len(sizes), np.int32), [None] * len(sizes), [None] * len(sizes)
            for row, i in enumerate(full.tolist()):
                own, n = tokens[borders[i]:borders[i + 1]], int(sizes[i])
                level = (n - 1).bit_length()
                meetings[i], levels[i], bitmaps[i] = lows[row].view(np.int64), level, _bitmap(own, level)
                if level and SIMILAR_PERCENT * n <= 100 * (1 << (level - 1)):  # a partner may be on the level below
                    lower[i] = _bitmap(own, level - 1)
            yield pa.RecordBatch.from_arrays([
                ids.slice(first, len(sizes)), pa.array(sizes), pa.array(digests(tokens, borders), pa.binary()),
                pa.array(meetings, pa.list_(pa.int64())), pa.array(levels), pa.array(bitmaps, pa.binary()), pa.array(lower, pa.binary()),
            ], ["doc_id", "n_shingles", "node", "meetings", "level", "bitmap", "lower_bitmap"])


def mix_once(tokens: np.ndarray, k: int) -> np.ndarray:
    """The k-th reordering of the tokens, for minimum hashes."""
    x = (tokens ^ _SALTS[0, k]) * (_SALTS[1, k] | np.uint64(1))
    return (x ^ (x >> np.uint64(32))) * (_SALTS[0, k] | np.uint64(1))


def needed_overlap(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Common tokens that sets of these sizes need to be similar enough."""
    return -(-SIMILAR_PERCENT * (a + b) // (100 + SIMILAR_PERCENT))


def possible_pairs(bitmaps: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of rows that may be similar, by descending a signature tree against itself.

    ``bitmaps``: a row of 64-bit words per set. A set has at most as many tokens in common with
    another as common bits plus its tokens beyond one a bit.
    """
    order = np.argsort(sizes, kind="stable")
    levels = [(bitmaps[order], sizes[order], sizes[order], sizes[order] - np.bitwise_count(bitmaps[order]).sum(1, dtype=np.int64))]
    while len(levels[-1][1]) > 1:
        bits, low, high, beyond = levels[-1]
        at = np.arange(0, len(low), FANOUT)
        levels.append((np.bitwise_or.reduceat(bits, at), np.minimum.reduceat(low, at), np.maximum.reduceat(high, at), np.maximum.reduceat(beyond, at)))
    pairs = [(len(levels) - 1, np.zeros(1, np.int64), np.zeros(1, np.int64))]
    found, most = [], max(FANOUT, COMPARED_BYTES // bitmaps[0].nbytes)
    while pairs:
        depth, a, b = pairs.pop()
        if len(a) > most:
            pairs += [(depth, a[k:k + most], b[k:k + most]) for k in range(0, len(a), most)]
            continue
        bits, low, high, beyond = levels[depth]
        small = (100 * high[a] >= SIMILAR_PERCENT * low[b]) & (100 * high[b] >= SIMILAR_PERCENT * low[a])
        a, b = a[small], b[small]
        common = np.bitwise_count(bits[a] & bits[b]).sum(1, dtype=np.int64)
        near = common + np.minimum(beyond[a], beyond[b]) >= needed_overlap(low[a], low[b])
        a, b = a[near], b[near]
        if not depth:
            found.append((a, b))
        elif len(a):
            step = np.arange(FANOUT)
            x = np.repeat(a * FANOUT, FANOUT * FANOUT) + np.tile(np.repeat(step, FANOUT), len(a))
            y = np.repeat(b * FANOUT, FANOUT * FANOUT) + np.tile(step, len(a) * FANOUT)
            below = len(levels[depth - 1][1])
            keep = (x < below) & (y < below) & ((x <= y) if depth > 1 else (x < y))
            pairs.append((depth - 1, x[keep], y[keep]))
    if not found:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    return order[np.concatenate([a for a, _ in found])], order[np.concatenate([b for _, b in found])]


def _stars(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest row that each of n rows is connected to by the pairs."""
    label = np.arange(n)
    while len(a):
        low = np.minimum(label[a], label[b])
        before = label.copy()
        np.minimum.at(label, a, low)
        np.minimum.at(label, b, low)
        label = label[label]
        if (label == before).all():
            break
    return label


def _join_bitmaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for table in rows_by_key(batches, ["place", "level"]):
        borders = key_borders(table, ["place", "level"])
        names, sizes = table.column("node"), table.column("n_shingles").to_numpy()
        bitmaps = table.column("bitmap").to_pylist()
        left, right = [], []
        for i, j in zip(borders[:-1].tolist(), borders[1:].tolist()):
            if j - i > 1:
                bits = np.frombuffer(b"".join(bitmaps[i:j]), np.uint64).reshape(j - i, -1)
                label = _stars(j - i, *possible_pairs(bits, sizes[i:j]))
                hung = np.flatnonzero(label != np.arange(j - i))
                left.append(hung + i)
                right.append(label[hung] + i)
        if left:
            yield _edges(names, np.concatenate(left), np.concatenate(right))


def _edges(names: pa.ChunkedArray, a: np.ndarray, b: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([names.take(pa.array(x)).combine_chunks() for x in (a, b)], ["a", "b"])


def _whole_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        nodes = batch.column(0).to_pylist()
        for first, data, texts in text_slices(batch.column(1)):
            tokens, borders = shingle_sets(data, texts)
            same = [i for i, name in enumerate(digests(tokens, borders)) if name == nodes[first + i]]
            rows = pa.array([first + i for i in same], pa.int64())
            sets = [tokens[borders[i]:borders[i + 1]].tobytes() for i in same]
            yield pa.RecordBatch.from_arrays([*(c.take(rows) for c in (batch.column(0), *batch.columns[2:])), pa.array(sets, pa.binary())],
                                             [batch.schema.names[0], *batch.schema.names[2:], "tokens"])


def linked_sets(sets: list[np.ndarray]) -> np.ndarray:
    """The first set that each set is connected to by links, checked on the sets themselves.

    Sets already reached are never compared with each other again, so a group of copies costs
    little more than one pass over it.
    """
    sizes = np.array([len(x) for x in sets])
    _, flat = np.unique(np.concatenate(sets), return_inverse=True)
    starts = np.concatenate(([0], np.cumsum(sizes)))
    mark = np.zeros(len(flat), bool)
    label, rest = np.full(len(sets), -1), np.arange(len(sets))
    rest_flat, rest_at = flat, starts[:-1]
    reached: list[int] = []
    while len(rest):
        if reached:
            x = reached.pop()
        else:
            x = int(rest[0])
            label[x] = x
            rest_flat, rest = rest_flat[sizes[x]:], rest[1:]
            rest_at = rest_at[1:] - sizes[x]
            if not len(rest):
                break
        own = flat[starts[x]:starts[x + 1]]
        mark[own] = True
        common = np.add.reduceat(mark[rest_flat], rest_at, dtype=np.int64)
        mark[own] = False
        near = 100 * common >= SIMILAR_PERCENT * (sizes[x] + sizes[rest] - common)
        if near.any():
            label[rest[near]] = label[x]
            reached += rest[near].tolist()
            rest_flat, rest = rest_flat[np.repeat(~near, sizes[rest])], rest[~near]
            rest_at = np.concatenate(([0], np.cumsum(sizes[rest])))[:-1]
    return label


def _join_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for table in rows_by_key(batches, ["place"]):
        borders = key_borders(table, ["place"])
        names, sets = table.column("node"), table.column("tokens").to_pylist()
        left, right = [], []
        for i, j in zip(borders[:-1].tolist(), borders[1:].tolist()):
            if j - i > 1:
                label = linked_sets([np.frombuffer(x, np.uint64) for x in sets[i:j]])
                hung = np.flatnonzero(label != np.arange(j - i))
                left.append(hung + i)
                right.append(label[hung] + i)
        if left:
            yield _edges(names, np.concatenate(left), np.concatenate(right))


def in_chunks(rows: DataFrame, totals: DataFrame, key: str, chunk: int) -> DataFrame:
    """Send each row to the places where its chunk of the key's rows meets the others.

    ``totals`` is a stored table with the key, how many rows it has in ``n``, and the sum of their sizes in
    ``total``. Keys within one chunk have one place.
    """
    chunks = F.ceil(F.col("total") / chunk).cast("int")
    mine = F.pmod(F.xxhash64("node"), chunks).cast("int")
    others = F.filter(F.sequence(F.lit(0), chunks - 1), lambda x: (x != mine) | (chunks == 1))
    return (join_totals(rows, totals, key, "n").withColumn("other", F.explode(others))
            .withColumn("place", F.xxhash64(key, F.least(mine, "other"), F.greatest(mine, "other")))
            .drop("other", "total", key))


def near_duplicates(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Shingle count and component of every document: (doc_id, n_shingles, component_id).

    Documents link when their sets of distinct five-word shingles have a Jaccard similarity of
    0.8 or more; a component's id is its smallest document id. Words stand between ASCII white
    space, with A-Z in lower case. Texts of one to four words are one shingle. NULL and empty
    texts have no shingles, link with nothing and form components of their own. Repeated rows
    come out as often as they went in; a document without an id only joins the component of a text with the same
    shingles. Other columns are ignored.
    """
    spark = documents.sparkSession
    work = Workspace(spark, "near-duplicates")
    documents = documents.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    id_type = documents.schema["doc_id"].dataType.simpleString()
    signatures = work.store(documents.mapInArrow(
        _signatures, f"doc_id {id_type}, n_shingles long, node binary, meetings array<long>, level int, bitmap binary, lower_bitmap binary"))

    nodes = work.store(signatures.where("node is not null and doc_id is not null").dropDuplicates(["node"]))
    levels = F.array(F.struct("level"), F.when(F.col("lower_bitmap").isNotNull(), F.struct((F.col("level") - 1).alias("level"))))
    keyed = (nodes.select("node", "n_shingles", "meetings", F.explode(F.filter(levels, lambda x: x.isNotNull())).alias("at"))
             .select("node", "n_shingles", "at.level", F.posexplode("meetings").alias("k", "low"))
             .select("node", "n_shingles", "level", F.xxhash64("level", "k", "low").alias("meeting")))
    shared = work.store(keyed.groupBy("meeting").agg(F.count("*").alias("n"), F.sum("n_shingles").alias("total")).where("n > 1"))
    bitmaps = nodes.select("node", "level", "bitmap").union(
        nodes.where("lower_bitmap is not null").select("node", F.col("level") - 1, "lower_bitmap"))
    possible = (in_chunks(keyed, shared, "meeting", BITMAP_CHUNK).join(bitmaps, ["node", "level"])
                .repartition("place").sortWithinPartitions("place", "level")
                .mapInArrow(_join_bitmaps, "a binary, b binary"))
    blocks = components(possible).withColumnRenamed("root", "block")

    members = work.store(blocks.join(nodes.select("node", "doc_id", "n_shingles"), "node"))
    totals = work.store(members.groupBy("block").agg(F.count("*").alias("n"), F.sum("n_shingles").alias("total")))
    placed = in_chunks(members, totals, "block", SET_CHUNK)
    # The members of groups grow with the documents: they are never broadcast, also while they are few.
    places = placed.groupBy("doc_id", "node").agg(F.collect_list("place").alias("places")).hint("merge")
    sets = (documents.join(places, "doc_id")
            .select("node", "text", "places")
            .mapInArrow(_whole_sets, "node binary, places array<long>, tokens binary")
            .select("node", "tokens", F.explode("places").alias("place")))
    links = (sets.repartition("place").sortWithinPartitions("place")
             .mapInArrow(_join_sets, "a binary, b binary"))
    groups = components(links)

    # One id for each component: the smallest of all documents whose set is one of its nodes.
    ids = work.store(signatures.where("node is not null").groupBy("node").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("n"))
                     .join(groups, "node", "left").withColumn("root", F.coalesce("root", "node")))
    named = work.store(ids.groupBy("root").agg(F.min("first_id").alias("component_id"), F.count("*").alias("nodes")))
    component = work.store(join_totals(ids, named, "root", "nodes").select("node", "component_id", "n"))
    found = join_totals(signatures, component, "node", "n").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
    return found.unionByName(signatures.where("node is null").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id")))


def first_of_each_group(documents: DataFrame) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates, with all columns.

    Rows that repeat an id are one document: they stay or go together. Documents without an id always stay, as
    none can be named to stand for them.
    """
    kept = near_duplicates(documents).where("doc_id = component_id").select("doc_id").distinct()
    return documents.join(kept, "doc_id", "left_semi").select(documents.columns).unionByName(documents.where("doc_id is null"))
