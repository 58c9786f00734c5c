"""Exact ranked search of texts with texts: BM25 over inverted indexes with block maxima.

Every shard holds an inverted index of its documents, cut into blocks. The commonest words are also
kept as a table of what they add to each document, with the largest value in each block. Queries are
answered in groups: the lists of their rarer words are summed first, and with the block maxima of the common
words they bound the score of any document in a block. Each query reads its most promising blocks first,
and then only those where a document may still get among the best. Word frequencies and lengths are those of
the whole corpus, so the answers of the shards merge into exactly the ranking that one index would give.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from bazaar.llm.shards import best_of_all, search_shards
from bazaar.llm.storage import Workspace
from bazaar.llm.text_arrays import LETTERS_DIGITS, text_slices, word_hashes, words_of

K1, B = 1.2, 0.75
#: A shard's documents, and the words in them: fewer documents share a shard where texts are long.
SHARD_DOCUMENTS, SHARD_WORDS = 8192, 8_000_000
BLOCK = 128
#: Words of a shard whose values are kept for every document.
COMMON_WORDS = 256
#: Blocks that a query reads before it leaves out any.
FIRST_BLOCKS = 6
#: Queries that are answered together, and those that a task is handed at a time.
GROUP, PACK = 128, 2048
#: Distinct words that a task counts before it hands their document counts on.
COUNTED_WORDS = 2_000_000


def _terms(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Slice by slice: first row, each distinct word of each text with its text and count, and the texts' lengths in words."""
    for first, data, borders in text_slices(column):
        starts, ends, at = words_of(data, borders, LETTERS_DIGITS)
        hashes = word_hashes(data, starts, ends)
        text = np.repeat(np.arange(len(borders) - 1), np.diff(at))
        order = np.lexsort((hashes, text))
        hashes, text = hashes[order], text[order]
        new = np.flatnonzero(np.concatenate((np.ones(min(1, len(hashes)), bool), (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1]))))
        yield first, hashes[new].view(np.int64), text[new], np.diff(np.append(new, len(hashes))), np.diff(at)


def _document_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many texts hold each word; the word 0 stands for all texts, with their words in column words."""
    waiting, size, texts, words = [], 0, 0, 0

    def counted():
        terms, n = np.unique(np.concatenate(waiting), return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(terms), pa.array(n.astype(np.int64)), pa.array(np.zeros(len(terms), np.int64))], ["term", "texts", "words"])

    for batch in batches:
        for _, terms, _, _, lengths in _terms(batch.column(0)):
            waiting.append(terms)
            size, texts, words = size + len(terms), texts + len(lengths), words + int(lengths.sum())
            if size > COUNTED_WORDS:
                yield counted()
                waiting, size = [], 0
    if waiting:
        yield counted()
    yield pa.RecordBatch.from_arrays([pa.array([x], pa.int64()) for x in (0, texts, words)], ["term", "texts", "words"])


def _query_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, terms, text, _, _ in _terms(batch.column(1)):
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(first + text)), pa.array(terms)], ["query_id", "term"])


def _narrow(numbers: np.ndarray) -> np.ndarray:
    """The same numbers, none below 0, in the smallest type that holds them."""
    return numbers.astype(np.min_scalar_type(int(numbers.max(initial=0))))


class BlockIndex:
    """Inverted index of one shard, from what ``_read`` takes from its documents."""

    def __init__(self, parts: list[tuple[np.ndarray, ...]], mean_length: float):
        ids, lengths, terms, docs, counts = (np.concatenate(x) for x in zip(*parts))
        sizes = [len(x[0]) for x in parts]
        docs += np.repeat(np.cumsum([0, *sizes[:-1]], dtype=np.int32), [len(x[3]) for x in parts])
        parts.clear()
        # Texts with the same commonest word share a language, often, and stand together in blocks.
        most = np.zeros(len(ids), np.int32)
        if len(docs):
            of_text, first = np.unique(docs, return_index=True)
            most[of_text] = np.maximum.reduceat(counts, first)
        commonest = np.zeros(len(ids), np.int64)
        top = counts == most[docs]
        commonest[docs[top]] = terms[top]
        place = np.lexsort((lengths, commonest))
        docs = np.argsort(place).astype(np.int32)[docs]
        order = np.lexsort((docs, terms))
        terms, docs, counts = terms[order], _narrow(docs[order]), _narrow(counts[order])
        del order
        names, at = np.unique(terms, return_index=True)
        self.__setstate__((ids[place], lengths[place], names, np.append(at, len(terms)), np.diff(docs, prepend=docs[:1]), counts, docs[:1], mean_length))

    def __getstate__(self) -> tuple:
        """What documents hold: all else follows from it, and takes several times the room."""
        return self.held

    def __setstate__(self, held: tuple) -> None:
        self.held = held
        self.ids, lengths, self.terms, self.at, steps, counts, first, mean_length = held
        # Steps between documents pack better than their numbers; a step back wraps around, and so does its sum.
        self.docs = np.cumsum(steps, dtype=steps.dtype)
        self.docs += first.sum(dtype=steps.dtype)
        self.parts = (K1 * (1 - B + B * lengths / mean_length))[self.docs]
        self.parts += counts
        np.divide(counts * (K1 + 1), self.parts, out=self.parts)
        common = np.argsort(-np.diff(self.at), kind="stable")[:COMMON_WORDS]
        self.row = np.full(len(self.terms), -1, np.int32)
        self.row[common] = np.arange(len(common))
        self.table = np.zeros((-(-len(self.ids) // BLOCK), len(common), BLOCK))
        for row, (start, end) in enumerate(zip(self.at[common].tolist(), self.at[common + 1].tolist())):
            block, place = np.divmod(self.docs[start:end], BLOCK)
            self.table[block, row, place] = self.parts[start:end]
        self.most = self.table.max(2).T

    def search(self, own_ids: list[int], asked: list[tuple[np.ndarray, np.ndarray]], wanted: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The best documents for some queries, each given by its words and their weights, but those with its own id.

        Returns the query's id, the document's id and the score, best first for each query, then by id.
        """
        blocks = len(self.table)
        sums = np.full((len(asked), blocks * BLOCK), -np.inf)
        common = np.zeros((len(asked), self.table.shape[1]))
        # Words are looked up in their order, which reads the vocabulary once for all queries.
        terms, weights = (np.concatenate(x) for x in zip(*asked))
        order = np.argsort(terms)
        place = np.empty(len(terms), np.int64)
        place[order] = np.searchsorted(self.terms, terms[order])
        known = np.flatnonzero(self.terms.take(place, mode="clip") == terms) if len(self.terms) else np.zeros(0, np.int64)
        query = np.repeat(np.arange(len(asked)), [len(x[0]) for x in asked])[known]
        place, weights = place[known], weights[known]
        row = self.row[place]
        common[query[row >= 0], row[row >= 0]] = weights[row >= 0]
        query, place, weights = query[row < 0], place[row < 0], weights[row < 0]
        starts, ends, border = self.at[place], self.at[place + 1], np.searchsorted(query, np.arange(len(asked) + 1)).tolist()
        for i, (own_id, a, b) in enumerate(zip(own_ids, border[:-1], border[1:])):
            postings, size = _ranges(starts[a:b], ends[a:b])
            parts = self.parts[postings]
            parts *= np.repeat(weights[a:b], size)
            sums[i, :len(self.ids)] = np.bincount(self.docs[postings], parts, len(self.ids))
            sums[i, :len(self.ids)][self.ids == own_id] = -np.inf
        sums = sums.reshape(len(asked), blocks, BLOCK)
        ceiling = sums.max(2) + common @ self.most

        def add_common(wants: np.ndarray) -> None:
            """Complete the scores in the blocks that each query wants."""
            for block in np.flatnonzero(wants.any(0)).tolist():
                rows = np.flatnonzero(wants[:, block])
                sums[rows, block] += common[rows] @ self.table[block]

        # The most promising blocks set the score to beat. Blocks whose bound is below it are never read.
        first = np.argsort(-ceiling, axis=1, kind="stable")[:, :FIRST_BLOCKS]
        read = np.zeros(ceiling.shape, bool)
        np.put_along_axis(read, first, True, 1)
        add_common(read)
        scores = np.take_along_axis(sums, first[:, :, None], 1).reshape(len(asked), -1)
        least = np.zeros(len(asked))
        if scores.shape[1] >= wanted:
            least = np.maximum(0, np.partition(scores, -wanted, 1)[:, -wanted] - 1e-6)
        rest = ~read & (ceiling > least[:, None])
        add_common(rest)
        query, block, place = np.nonzero((sums > least[:, None, None]) & (read | rest)[:, :, None])
        ids, scores = self.ids[block * BLOCK + place], np.round(sums[query, block, place], 9)
        best = np.lexsort((ids, -scores, query))
        best = best[np.arange(len(best)) - np.searchsorted(query, query) < wanted]
        return np.asarray(own_ids, np.int64)[query[best]], ids[best], scores[best]


def _read(batch: pa.RecordBatch) -> tuple[np.ndarray, ...]:
    """Ids and lengths of a batch's texts; their distinct words, with each one's text and count."""
    terms, docs, counts, lengths = [np.zeros(0, np.int64)], [np.zeros(0, np.int32)], [np.zeros(0, np.int32)], [np.zeros(0, np.int64)]
    for first, t, d, c, n in _terms(batch.column("text")):
        terms.append(t)
        docs.append((d + first).astype(np.int32))
        counts.append(c.astype(np.int32))
        lengths.append(n)
    return batch.column("doc_id").to_numpy(), *(np.concatenate(x) for x in (lengths, terms, docs, counts))


def _ranges(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All numbers of some ranges, one range after the other, and the ranges' sizes."""
    size = ends - starts
    total = np.cumsum(size)
    numbers = np.repeat(starts - total + size, size)
    numbers += np.arange(len(numbers))
    return numbers, size


def ranked_search(documents: DataFrame, queries: DataFrame, wanted: int = 10) -> DataFrame:
    """The ``wanted`` documents that match each query text best: (query_id, rank, doc_id, score).

    ``documents`` and ``queries`` have doc_id (an integer) and text. The score is BM25 over the
    distinct words of the query's whole text; words are runs of letters, digits and non-ASCII
    characters, in lower case. Ties go to the smaller doc_id, and a query never finds the document with its
    own id. Only documents with a word in common are returned; NULL and empty texts match nothing.
    """
    work = Workspace(documents.sparkSession, "ranked-search")
    documents, queries = (x.select(F.col("doc_id").cast("long"), F.col("text")) for x in (documents, queries))
    counts = work.store(documents.select("text").mapInArrow(_document_counts, "term long, texts long, words long")
                        .groupBy("term").agg(F.sum("texts").alias("texts"), F.sum("words").alias("words")))
    totals = counts.where("term = 0").first()
    texts, words = (totals.texts, totals.words) if totals else (0, 0)

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            terms = [x.values for x in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *(
                pa.array([x.field(k).to_numpy(zero_copy_only=False).astype(t).tobytes() for x in terms], pa.binary()) for k, t in (("term", np.int64), ("texts", np.float64)))],
                ["doc_id", "terms", "texts"])

    listed = work.store(queries.dropDuplicates(["doc_id"]).mapInArrow(_query_terms, "query_id long, term long")
                        .join(counts.where("term != 0").select("term", "texts"), "term")
                        .groupBy("query_id").agg(F.sort_array(F.collect_list(F.struct("term", "texts"))))
                        .mapInArrow(packed, "doc_id long, terms binary, texts binary"))

    def answer(index: BlockIndex, batch: pa.RecordBatch) -> pa.RecordBatch:
        found = []
        for start in range(0, batch.num_rows, GROUP):
            own_ids, *asked = (batch.column(x).slice(start, GROUP).to_pylist() for x in ("doc_id", "terms", "texts"))
            held = [np.frombuffer(x, np.float64) for x in asked[1]]
            found.append(index.search(own_ids, [(np.frombuffer(x, np.int64), np.log1p((texts - n + 0.5) / (n + 0.5))) for x, n in zip(asked[0], held)], wanted))
        return pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*found)], ["query_id", "doc_id", "score"])

    mean_length = max(1.0, words / max(1, texts))
    answers = search_shards(documents, listed, max(1, min(SHARD_DOCUMENTS, int(SHARD_WORDS / mean_length))), _read, lambda parts: BlockIndex(parts, mean_length), answer,
                            "query_id long, doc_id long, score double", PACK)
    return best_of_all(answers, "query_id", [F.desc("score"), "doc_id"], wanted).select("query_id", "rank", "doc_id", "score")
