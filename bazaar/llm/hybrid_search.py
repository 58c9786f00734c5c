"""Exact ranked search of all documents for a set of short queries, half term at a time, half document at a time.

The queries are given to the tasks in slices of a bounded number of words, so documents are never shuffled. A first
pass keeps, for each document, its length and how often it holds each word of the slice; from these rows come the
counts over all documents. The second pass reads them in windows of documents, each with a list for every word:

1. Term at a time: a query's short lists are summed into accumulators, which from then on act as one more list,
   in document order and with a known largest value.
2. Document at a time: that list and the long lists are followed together. Long lists that can't lift a document to the
   score to beat by themselves offer no candidates; they are only looked up, skipping from candidate to candidate, for as long as
   a document may still get there. A window whose largest values can't reach that score is passed over.

The score to beat rises with every window that a task reads. All scores are 64-bit integers, so the answers don't depend on how documents are dealt out.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from bazaar.llm.shards import best_of_all
from bazaar.llm.storage import Workspace
from bazaar.llm.text_arrays import LETTERS_DIGITS, text_slices, word_hashes, words_of

#: Distinct words that queries bring into a slice; one longer query makes a slice of its own.
SLICE_WORDS = 200_000
#: Documents and list entries that a task holds at a time.
WINDOW_DOCUMENTS, WINDOW_ENTRIES = 16_384, 4_000_000
#: Short lists have one entry for this many documents of a window, all together.
SHORT_SHARE = 4
#: What a word that occurs often adds at most, and how fast it gets there.
SCALE, K, NORM = 1_000_000_000, 1000, 12


def _word_counts(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Slice by slice: the first text, the hashes of all words and the texts' borders in them."""
    for first, data, borders in text_slices(texts):
        begin, end, at = words_of(data, borders, LETTERS_DIGITS)
        yield first, word_hashes(data, begin, end), at


def _query_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each query with its distinct words and how often it holds them, packed."""
    for batch in batches:
        for first, words, at in _word_counts(batch.column(1)):
            found = [np.unique(words[a:b], return_counts=True) for a, b in zip(at[:-1].tolist(), at[1:].tolist())]
            yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, len(found)), *(pa.array([x[k].tobytes() for x in found], pa.binary()) for k in (0, 1))],
                                             ["id", "words", "times"])


def _entries(vocabulary: np.ndarray):
    """Reduces documents to (doc_id, n_words, words, times): the places of their words in the vocabulary, with counts."""
    def reduced(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, words, at in _word_counts(batch.column(1)):
                place = np.minimum(np.searchsorted(vocabulary, words), len(vocabulary) - 1)
                known = np.flatnonzero(vocabulary[place] == words)
                text = np.searchsorted(at, known, "right") - 1
                pairs, times = np.unique(text * len(vocabulary) + place[known], return_counts=True)
                borders = np.searchsorted(pairs, np.arange(len(at)) * len(vocabulary)) * 4
                packed = [pa.Array.from_buffers(pa.binary(), len(at) - 1, [None, pa.py_buffer(borders.astype(np.int32)), pa.py_buffer(x.astype(np.int32))])
                          for x in (pairs % len(vocabulary), times)]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, len(at) - 1), pa.array(np.diff(at)), *packed], ["doc_id", "n_words", "words", "times"])
    return reduced


def _unpacked(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.int32)


def _totals(size: int):
    """How many documents hold each word of the vocabulary; -1 stands for any word, with all their words in ``n_words``."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, documents, words = np.zeros(size, np.int64), 0, 0
        for batch in batches:
            n = batch.column(0).to_numpy()
            documents, words = documents + int((n > 0).sum()), words + int(n.sum())
            held += np.bincount(_unpacked(batch.column(1)), minlength=size)
        known = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays([pa.array(np.append(known, -1)), pa.array(np.append(held[known], documents)), pa.array(np.append(np.zeros_like(known), words))],
                                         ["word", "documents", "n_words"])
    return counted


class Window:
    """Lists of some documents: for each word, the documents that hold it and what it is worth there before its weight."""

    def __init__(self, ids: np.ndarray, n_words: np.ndarray, sizes: np.ndarray, words: np.ndarray, times: np.ndarray, vocabulary: int, totals: tuple[int, int]):
        documents, all_words = totals
        self.ids = ids
        norm = 75 + 25 * n_words * documents // max(1, all_words)
        order = np.argsort(words, kind="stable")
        self.documents = np.repeat(np.arange(len(ids)), sizes)[order]
        times = times[order].astype(np.int64)
        self.worth = SCALE * times // (K * times + NORM * norm[self.documents])
        self.borders = np.searchsorted(words[order], np.arange(vocabulary + 1))
        full = np.flatnonzero(np.diff(self.borders))
        self.most = np.zeros(vocabulary, np.int64)
        if len(full):
            self.most[full] = np.maximum.reduceat(self.worth, self.borders[full])

    def search(self, words: np.ndarray, weights: np.ndarray, best: tuple[np.ndarray, np.ndarray], wanted: int) -> tuple[np.ndarray, np.ndarray]:
        """The best documents so far (ids, scores) with those of this window added, best first, then by id."""
        begin, end, bound = self.borders[words], self.borders[words + 1], weights * self.most[words]
        order = np.argsort(end - begin, kind="stable")
        order = order[bound[order] > 0]
        to_beat = lambda: max(1, int(best[1][-1])) if len(best[1]) == wanted else 1
        if bound[order].sum() < to_beat():
            return best
        short = np.cumsum((end - begin)[order]) * SHORT_SHARE <= len(self.ids)
        short[:1] = True

        # Short lists, term at a time. A list holds a document once.
        sums = np.zeros(len(self.ids), np.int64)
        for i in order[short].tolist():
            sums[self.documents[begin[i]:end[i]]] += weights[i] * self.worth[begin[i]:end[i]]

        long = order[~short]
        long = long[np.argsort(bound[long], kind="stable")]
        reach = np.cumsum(bound[long])  # of each long list and those with lower bounds

        def finish(rows: np.ndarray, lists: int) -> None:
            """Follow the first long lists for some documents, the one with the highest bound first, and keep the best."""
            nonlocal best
            scores = sums[rows]
            for k in range(lists - 1, -1, -1):
                hopeful = scores + reach[k] >= to_beat()
                rows, scores = rows[hopeful], scores[hopeful]
                if not len(rows):
                    return
                i = long[k]
                listed = self.documents[begin[i]:end[i]]
                at = np.minimum(np.searchsorted(listed, rows), len(listed) - 1)
                scores = scores + np.where(listed[at] == rows, weights[i] * self.worth[begin[i] + at], 0)
            ids, all_scores = np.append(best[0], self.ids[rows]), np.append(best[1], scores)
            first = np.lexsort((ids, -all_scores))[:wanted]
            first = first[all_scores[first] > 0]
            best = ids[first], all_scores[first]

        # The documents with the largest accumulators set the score to beat.
        held = np.flatnonzero(sums)
        leading = held[np.argsort(-sums[held], kind="stable")[:wanted]]
        finish(leading, len(long))

        # Long lists that together stay below it offer no candidates.
        optional = int(np.searchsorted(reach, to_beat()))
        for i in long[optional:].tolist():
            sums[self.documents[begin[i]:end[i]]] += weights[i] * self.worth[begin[i]:end[i]]
        done = np.zeros(len(self.ids), bool)
        done[leading] = True
        finish(np.flatnonzero((sums > 0) & ~done), optional)
        return best


def _windows(batches: Iterator[pa.RecordBatch], vocabulary: int, totals: tuple[int, int]) -> Iterator[Window]:
    parts, documents, entries = [], 0, 0

    def window():
        return Window(*(np.concatenate(x) for x in zip(*parts)), vocabulary, totals)

    for batch in batches:
        step = max(1, min(WINDOW_DOCUMENTS, batch.num_rows))
        for k in range(0, batch.num_rows, step):
            part = batch.slice(k, step)
            words = _unpacked(part.column("words"))
            sizes = np.array([len(x) // 4 for x in part.column("words").to_pylist()], np.int64)
            parts.append((part.column("doc_id").to_numpy(), part.column("n_words").to_numpy(), sizes, words, _unpacked(part.column("times"))))
            documents, entries = documents + part.num_rows, entries + len(words)
            if documents >= WINDOW_DOCUMENTS or entries >= WINDOW_ENTRIES:
                yield window()
                parts, documents, entries = [], 0, 0
    if parts:
        yield window()


def _slices(queries: DataFrame) -> Iterator[list]:
    """Queries in lists whose distinct words are bounded; the driver holds one list at a time."""
    waiting, size = [], 0
    for row in queries.toLocalIterator():
        if waiting and size + len(row.words) // 8 > SLICE_WORDS:
            yield waiting
            waiting, size = [], 0
        waiting.append(row)
        size += len(row.words) // 8
    if waiting:
        yield waiting


def hybrid_search(documents: DataFrame, queries: DataFrame, wanted: int = 20, query_id: str = "item_id") -> DataFrame:
    """The ``wanted`` documents (doc_id, text) with the highest scores for each query (``query_id``, text): (query_id, rank, doc_id, score).

    Words are runs of letters, digits and non-ASCII characters, with A-Z in lower case. A document's score adds up
    ``weight * (SCALE * times div (K * times + NORM * norm))`` over the query's words, repeats included, where the weight is
    ``floor(1000 * ln((2 * documents + 2) / (2 * holding + 1)))`` and the norm ``75 + 25 * words div mean words``. Only
    scores above 0 count, and equal ones go by document id. NULL and empty texts have no words: they are never found, and find nothing.
    Of queries with one id, the smallest text counts. Documents without an id count for the weights but aren't found; repeated ones are found as often as they occur.
    """
    work = Workspace(documents.sparkSession, "hybrid-search")
    id_type = queries.schema[query_id].dataType.simpleString()
    documents = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    packed = work.store(queries.groupBy(F.col(query_id).cast("string").alias("id")).agg(F.min("text").alias("text")).mapInArrow(_query_words, "id string, words binary, times binary"))
    answers = documents.sparkSession.createDataFrame([], ANSWERS)
    for part in _slices(packed.where("octet_length(words) > 0")):
        answers = answers.union(_search(documents, part, wanted, work))
    return best_of_all(answers, "query", [F.desc("score"), "doc_id"], wanted).select(F.col("query").cast(id_type).alias(query_id), "rank", "doc_id", "score")


#: The query's id as text, whatever its type.
ANSWERS = "query string, doc_id long, score long"


def _search(documents: DataFrame, queries: list, wanted: int, work: Workspace) -> DataFrame:
    """Each task's best documents for a slice of queries."""
    vocabulary = np.unique(np.concatenate([np.frombuffer(q.words, np.uint64) for q in queries]))
    size = len(vocabulary)
    entries = work.store(documents.mapInArrow(_entries(vocabulary), "doc_id long, n_words long, words binary, times binary"))
    totals = {r.word: r for r in entries.select("n_words", "words").mapInArrow(_totals(size), "word long, documents long, n_words long")
              .groupBy("word").agg(F.sum("documents").alias("documents"), F.sum("n_words").alias("n_words")).collect()}
    n, n_words = (totals[-1].documents, totals[-1].n_words) if totals else (0, 0)
    weight = np.array([math.floor(1000 * math.log((2 * n + 2) / (2 * totals[i].documents + 1))) if i in totals else 0 for i in range(size)], np.int64)
    ids, asked = [q.id for q in queries], []
    for q in queries:
        place = np.searchsorted(vocabulary, np.frombuffer(q.words, np.uint64))
        asked.append((place, weight[place] * np.frombuffer(q.times, np.int64)))

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(asked)
        for window in _windows(batches, size, (n, n_words)):
            best = [window.search(*query, found, wanted) for query, found in zip(asked, best)]
        for i, (found, scores) in enumerate(best):
            if len(found):
                yield pa.RecordBatch.from_arrays([pa.array([ids[i]] * len(found), pa.string()), pa.array(found), pa.array(scores)], ["query", "doc_id", "score"])

    return entries.where("doc_id is not null").mapInArrow(searched, ANSWERS)
