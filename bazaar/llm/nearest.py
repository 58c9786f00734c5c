"""Approximate nearest neighbours through a few stable random projections.

Projecting a difference of vectors on ``PROJECTIONS`` Gaussian directions gives its length times
a chi-square variable's root. A kd-tree over the projected points therefore hands out candidates
roughly in order of their true distance. Each is verified on the original vectors, and the
search of a shard ends once a closer vector, still unseen, would have had to project further
away than the chi-square distribution makes likely.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import ArrayType, FloatType

from bazaar.llm.shards import best_of_all, search_shards

PROJECTIONS = 8  # an even number, for which the distribution function is a finite sum
LEAF = 32
SHARD_VECTORS = 16_384
#: Leaves that give a query a distance to beat, before the others are visited by many queries at once.
FIRST_LEAVES = 8
QUERIES_AT_ONCE = 128
#: More than what rounding can change in a distance, as a part of the lengths it is made of.
ROUNDING = 1e-9
#: The search ends when a closer vector would have been seen with this probability.
CONFIDENCE = 0.97


def chi_square_probability(x: float) -> float:
    """Probability that a chi-square variable of ``PROJECTIONS`` degrees is below x."""
    half, term, total = x / 2, 1.0, 0.0
    for k in range(PROJECTIONS // 2):
        total += term
        term *= half / (k + 1)
    return 1 - np.exp(-half) * total


def _limit() -> float:
    low, high = 0.0, 1000.0
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (middle, high) if chi_square_probability(middle) < CONFIDENCE else (low, middle)
    return high


class ProjectedTree:
    """Vectors of one length, with equal ones held once, and a kd-tree over their projections.

    The vectors lie in the order of the tree's leaves. A query visits leaves by their gap, which tells how far
    outside the leaf's box it is projected.
    """

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, wanted: int):
        order = np.argsort(ids, kind="stable")
        vectors, group = np.unique(vectors[order], axis=0, return_inverse=True)
        by_group = np.argsort(group.ravel(), kind="stable")
        self.ids, self.starts = ids[order][by_group], np.searchsorted(group.ravel()[by_group], np.arange(len(vectors) + 1))
        self.wanted, self.limit = wanted, _limit()
        self.directions = np.random.default_rng(vectors.shape[1]).normal(size=(vectors.shape[1], PROJECTIONS))
        points = vectors @ self.directions
        leaves = self._split(points, np.arange(len(points)))
        self.low, self.high = (np.array([end(points[rows], axis=0) for rows in leaves]) for end in (np.min, np.max))
        self.groups, self.ends = np.concatenate(leaves), np.cumsum([0, *map(len, leaves)])
        self.leaf_of = np.repeat(np.arange(len(leaves)), np.diff(self.ends))
        self.vectors = vectors[self.groups]
        self.squares = (self.vectors ** 2).sum(1)

    def _split(self, points: np.ndarray, rows: np.ndarray) -> list[np.ndarray]:
        """The leaves that these rows are dealt to."""
        if len(rows) <= LEAF:
            return [rows]
        own = points[rows]
        halves = np.argpartition(own[:, int(np.argmax(np.ptp(own, axis=0)))], len(rows) // 2)
        return self._split(points, rows[halves[:len(rows) // 2]]) + self._split(points, rows[halves[len(rows) // 2:]])

    def _gaps(self, query: np.ndarray) -> np.ndarray:
        point = query @ self.directions
        return (np.maximum(0, np.maximum(self.low - point, point - self.high)) ** 2).sum(1)

    def _rows(self, leaves: np.ndarray) -> np.ndarray:
        return np.concatenate([np.arange(self.ends[leaf], self.ends[leaf + 1]) for leaf in leaves])

    def _distances(self, query: np.ndarray, rows: np.ndarray) -> np.ndarray:
        return np.sqrt(((self.vectors[rows] - query) ** 2).sum(1))

    def _nearest(self, own_id: int, rows: np.ndarray, distances: np.ndarray) -> list[tuple[float, int]]:
        found = []
        for k in np.argsort(distances, kind="stable"):
            if distances[k] > self._to_beat(found):
                break
            found += [(float(distances[k]), int(i)) for i in self._nearest_ids(self.groups[rows[k]], own_id)]
        return sorted(found)[:self.wanted]

    def _to_beat(self, found: list[tuple[float, int]]) -> float:
        return found[self.wanted - 1][0] if len(found) >= self.wanted else np.inf

    def _nearest_ids(self, group: int, own_id: int) -> list[int]:
        """Ids of equal vectors: the smallest ones, as many as can be wanted."""
        ids = self.ids[self.starts[group]:self.starts[group + 1]][:self.wanted + 1]
        return [i for i in ids.tolist() if i != own_id][:self.wanted]

    def search(self, own_ids: list[int], queries: np.ndarray) -> list[list[tuple[float, int]]]:
        """For each query the nearest vectors but those with its own id: (distance, id), nearest first, then by id.

        Each leaf meets all queries that may still visit it at once, and a product of matrices leaves few of its
        vectors to be verified.
        """
        gaps = np.array([self._gaps(query) for query in queries])
        first = np.argsort(gaps, axis=1, kind="stable")[:, :FIRST_LEAVES]
        met = [self._rows(leaves) for leaves in first]
        to_beat = np.array([self._to_beat(self._nearest(i, rows, self._distances(query, rows))) for i, query, rows in zip(own_ids, queries, met)])
        visits = gaps <= self.limit * to_beat[:, None] ** 2
        np.put_along_axis(visits, first, False, axis=1)
        least = (queries ** 2).sum(1) * (1 - ROUNDING) - to_beat ** 2 * (1 + ROUNDING)
        askers, near = [np.repeat(np.arange(len(met)), [len(rows) for rows in met])], met
        for leaf in np.flatnonzero(visits.any(0)):
            asking, rows = np.flatnonzero(visits[:, leaf]), slice(self.ends[leaf], self.ends[leaf + 1])
            too_far = least[asking, None] + self.squares[rows] * (1 - ROUNDING) > 2 * (queries[asking] @ self.vectors[rows].T)
            asker, row = np.nonzero(~too_far)
            askers.append(asking[asker])
            near.append(row + rows.start)
        askers, near = np.concatenate(askers), np.concatenate(near)
        near = np.split(near[np.argsort(askers, kind="stable")], np.cumsum(np.bincount(askers, minlength=len(queries)))[:-1])
        return [self._verified(*x) for x in zip(own_ids, queries, gaps, near)]

    def _verified(self, own_id: int, query: np.ndarray, gaps: np.ndarray, rows: np.ndarray) -> list[tuple[float, int]]:
        """The nearest of these rows that a visit of one leaf after the other finds before it may end."""
        distances = self._distances(query, rows)
        best = self._nearest(own_id, rows, distances)
        most = self._to_beat(best)
        if gaps[self.leaf_of[rows[distances <= most]]].max() <= self.limit * most ** 2:
            return best
        best = []
        for leaf in np.argsort(gaps, kind="stable"):
            if gaps[leaf] > self.limit * self._to_beat(best) ** 2:
                break
            rows = self._rows([leaf])
            best = sorted(best + self._nearest(own_id, rows, self._distances(query, rows)))[:self.wanted]
        return best


def _by_length(rows: pa.Table) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Ids and vectors (one per row of a matrix) for each length of vectors."""
    ids, vectors = rows.column("vec_id").to_numpy(), rows.column("vector").combine_chunks()
    lengths = pc.list_value_length(vectors).to_numpy()
    return {int(n): (ids[lengths == n], vectors.filter(pa.array(lengths == n)).flatten().to_numpy().astype(np.float64).reshape(-1, n)) for n in np.unique(lengths)}


def nearest_neighbours(embeddings: DataFrame, is_query, wanted: int = 10) -> DataFrame:
    """The ``wanted`` nearest vectors of each query: (query_id, rank, vec_id, score).

    ``embeddings`` has vec_id and embedding (an array of numbers); ``is_query`` is a condition that picks the
    queries from them. The score is the Euclidean distance in double precision, ties go to the
    smaller vec_id, and a vector is never its own neighbour. Vectors that are NULL, empty or zero, or hold NULL
    or non-finite components, take no part, and only vectors of the same length are compared.
    Rows that repeat a vec_id count once each as neighbours; a repeated query is answered once.
    """
    vector = F.col("embedding").cast("array<double>")
    fit = (F.size(vector) > 0) & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(vector, lambda x: x != 0)

    # Floats take half the room of doubles, which they become where distances are measured.
    stored = F.col("embedding") if embeddings.schema["embedding"].dataType in (ArrayType(FloatType()), ArrayType(FloatType(), False)) else vector
    vectors = embeddings.where(F.coalesce(fit, F.lit(False))).select(F.col("vec_id").cast("long"), F.coalesce(is_query, F.lit(False)).alias("asks"), stored.alias("vector"))

    def index(batches: list[pa.RecordBatch]) -> dict[int, ProjectedTree]:
        return {n: ProjectedTree(ids, matrix, wanted) for n, (ids, matrix) in _by_length(pa.Table.from_batches(batches)).items()}

    def answer(trees: dict[int, ProjectedTree], queries: pa.RecordBatch) -> pa.RecordBatch:
        found = []
        for n, (ids, matrix) in _by_length(pa.Table.from_batches([queries])).items():
            for at in range(0, len(ids) if n in trees else 0, QUERIES_AT_ONCE):
                some = ids[at:at + QUERIES_AT_ONCE].tolist()
                found += [(own_id, i, d) for own_id, best in zip(some, trees[n].search(some, matrix[at:at + QUERIES_AT_ONCE])) for d, i in best]
        return pa.RecordBatch.from_arrays([pa.array([x[k] for x in found], t) for k, t in enumerate((pa.int64(), pa.int64(), pa.float64()))],
                                          ["query_id", "vec_id", "score"])

    answers = search_shards(vectors.select("vec_id", "vector"), vectors.where("asks").select("vec_id", "vector").dropDuplicates(["vec_id"]),
                            SHARD_VECTORS, lambda batch: batch, index, answer, "query_id long, vec_id long, score double")
    return best_of_all(answers, "query_id", ["score", "vec_id"], wanted).select("query_id", "rank", "vec_id", "score")
