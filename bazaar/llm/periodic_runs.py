"""Periodic runs in texts: stretches of words that repeat with a fixed period.

A run of period ``q`` is a maximal pair: the stretch from its first word and the one ``q`` words on have the
same words for as long as the run lasts, but neither the same word before them nor the same after. All
maximal pairs come from one walk up the tree of LCP intervals. An interval lists the places that share its
first words, each filed under its class, the word to its left. When intervals merge, neighbouring
places of different children and classes form a maximal pair, and if their distance is short enough for the
length they share, the pair is a run and can't be extended. Places further apart than the next one only
repeat a run with a multiple of its period, so they are never paired.

A run is long enough only if some stretch of ``SHARED`` words occurs twice, so texts without one are done at once.
"""

from bisect import bisect_left, insort
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from bazaar.llm.text_arrays import NOT_SPACE, mix, text_slices, word_hashes, words_of

#: Words and periods that a run has at least.
MIN_LENGTH, MIN_PERIODS = 24, 3
#: Words that the two places of any such run share at least.
SHARED = -(-MIN_LENGTH * (MIN_PERIODS - 1) // MIN_PERIODS)

_BASE = 0x9E3779B97F4A7C15


@lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    return np.cumprod(np.full(n, _BASE, np.uint64)), np.cumprod(np.full(n, pow(_BASE, -1, 1 << 64), np.uint64))


class Stretches:
    """Compares stretches of words by a running sum of their hashes."""

    def __init__(self, words: np.ndarray):
        powers, self.inverse = _powers(1 << max(16, len(words).bit_length()))
        self.sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(words * powers[:len(words)])))

    def hashes(self, start: np.ndarray, size: int | np.ndarray) -> np.ndarray:
        return (self.sums[start + size] - self.sums[start]) * self.inverse[start]

    def shared(self, a: np.ndarray, b: np.ndarray, limit: np.ndarray) -> np.ndarray:
        """How many words are the same from places a and b on, up to a limit for each pair."""
        same = np.zeros(len(a), np.int64)
        for bit in range(int(limit.max(initial=0)).bit_length() - 1, -1, -1):
            fits = np.flatnonzero(same + (1 << bit) <= limit)
            x, y = a[fits] + same[fits], b[fits] + same[fits]
            same[fits[self.hashes(x, 1 << bit) == self.hashes(y, 1 << bit)]] += 1 << bit
        return same


def suffix_order(words: np.ndarray, text: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Places sorted by text, then by the words from there to the text's end, whose order is any fixed one.

    ``text`` and ``end`` give the number and the end of each word's text. Sorted stretches double in length until no two are equal.
    """
    def split(places, *keys):
        """Give places that differ in any key ranks of their own; return those still tied."""
        order = np.lexsort(keys[::-1])
        places, keys = places[order], [k[order] for k in keys]
        old = np.concatenate(([True], keys[0][1:] != keys[0][:-1]))
        new = old.copy()
        for k in keys[1:]:
            new[1:] |= k[1:] != k[:-1]
        at = np.arange(len(places))
        first = np.maximum.accumulate(np.where(new, at, 0))
        return places, first, first - np.maximum.accumulate(np.where(old, at, 0)), ~(new & np.append(new[1:], True))

    rank = np.zeros(len(words), np.int64)
    places, first, _, tied = split(np.arange(len(words)), text, words)
    rank[places] = first
    places, size = places[tied], 1
    while len(places):
        after = places + size
        follows = np.where(after < end[places], rank[np.minimum(after, len(rank) - 1)] + 1, 0)
        places, _, moved, tied = split(places, rank[places], follows)
        rank[places] += moved
        places, size = places[tied], size * 2
    order = np.empty_like(rank)
    order[rank] = np.arange(len(rank))
    return order


def _merge(length: int, children: list[list[int]], left: dict[int, int], runs: list[tuple[int, int, int]]) -> list[int]:
    """Join the places of an interval's children into one sorted list, and add the runs that this finds."""
    places = max(children, key=len)
    child_of = {}
    for number, child in enumerate(children):
        if child is not places:
            for x in child:
                insort(places, x)
                child_of[x] = number
    for x, number in child_of.items():
        at = bisect_left(places, x)
        pairs = []
        if at + 1 < len(places) and child_of.get(places[at + 1]) != number:
            pairs.append((x, places[at + 1]))
        if at and places[at - 1] not in child_of:
            pairs.append((places[at - 1], x))
        for a, b in pairs:
            period = b - a
            if left[a] != left[b] and length >= (MIN_PERIODS - 1) * period and length + period >= MIN_LENGTH:
                runs.append((a, length + period, period))
    return places


def maximal_pairs(places: list[int], shared: list[int], left: dict[int, int]) -> list[tuple[int, int, int]]:
    """Runs (start, length, period) among sorted suffixes.

    ``shared`` has the common words of each place and the next one, and ``left`` the class of each place. Fewer than ``SHARED`` part the suffixes into trees of their own.
    """
    runs: list[tuple[int, int, int]] = []
    open_intervals: list[tuple[int, list[list[int]]]] = []
    done: list[int] = []
    for place, length in zip(places, [*shared, 0]):
        done = [place]
        while open_intervals and open_intervals[-1][0] > length:
            own_length, children = open_intervals.pop()
            done = _merge(own_length, [*children, done], left, runs)
        if length >= SHARED:
            if not open_intervals or open_intervals[-1][0] < length:
                open_intervals.append((length, []))
            open_intervals[-1][1].append(done)
    return runs


def find_runs(words: np.ndarray, first: np.ndarray) -> np.ndarray:
    """All runs of some texts as rows (start, length, period), by start, then period.

    ``words`` has a hash for each word, and ``first`` the first word of each text, with the total at the end.
    """
    sizes = np.diff(first)
    text, end = np.repeat(np.arange(len(sizes)), sizes), np.repeat(first[1:], sizes)
    stretches = Stretches(words)
    starts = np.flatnonzero(np.arange(len(words)) + SHARED <= end)
    seeds = mix(stretches.hashes(starts, SHARED) + text[starts].astype(np.uint64) * np.uint64(_BASE))
    ordered = np.sort(seeds)
    repeated = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    if not len(repeated):
        return np.zeros((0, 3), np.int64)
    chosen = np.zeros(len(sizes), bool)
    chosen[text[starts[np.isin(seeds, repeated)]]] = True
    places = np.flatnonzero(chosen[text])
    # Suffixes are sorted over the chosen texts alone.
    shift = np.cumsum(np.where(chosen, 0, sizes))[text[places]]
    order = places[suffix_order(words[places], text[places], end[places] - shift)]
    a, b = order[:-1], order[1:]
    shared = stretches.shared(a, b, np.where(text[a] == text[b], end[a] - np.maximum(a, b), 0))
    left = np.concatenate((np.zeros(1, np.uint64), words[:-1]))
    left[first[:-1][sizes > 0]] = 0
    kept = np.concatenate((shared >= SHARED, [False])) | np.concatenate(([False], shared >= SHARED))
    some = np.flatnonzero(kept)
    listed = order[some].tolist()
    runs = maximal_pairs(listed, np.append(shared, 0)[some][:-1].tolist(), dict(zip(listed, left[order[some]].tolist())))
    return np.array(sorted(runs, key=lambda r: (r[0], r[2])), np.int64).reshape(-1, 3)


def _collapsed(data: np.ndarray, texts: np.ndarray, begin: np.ndarray, end: np.ndarray, first: np.ndarray, kept: np.ndarray) -> pa.Array:
    """The kept words of each text, joined by one space."""
    change = np.zeros(len(data) + 1, np.int8)
    change[begin[kept]] += 1
    change[end[kept]] -= 1
    inside = np.cumsum(change[:-1], dtype=np.int8).astype(bool)
    number = np.concatenate(([0], np.cumsum(kept)))
    opening = number[:-1] == np.repeat(number[first[:-1]], np.diff(first))
    spaces = begin[kept & ~opening] - 1
    data = data.copy()
    data[spaces] = 32
    inside[spaces] = True
    borders = np.concatenate(([0], np.cumsum(inside)))[texts]
    return pa.LargeStringArray.from_buffers(len(texts) - 1, pa.py_buffer(borders.astype(np.int64)), pa.py_buffer(data[inside])).cast(pa.string())


_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


SCHEMA = "runs array<struct<start: long, length: long, period: long>>, collapsed string"


def _text_runs(column: pa.Array) -> pa.Array:
    parts = []
    for _, data, texts in text_slices(column):
        begin, end, first = words_of(data, texts, NOT_SPACE)
        runs = find_runs(word_hashes(data, begin, end, fold=False), first)
        dropped = np.zeros(len(begin) + 1, np.int64)
        np.add.at(dropped, runs[:, 0] + runs[:, 2], 1)
        np.add.at(dropped, runs[:, 0] + runs[:, 1], -1)
        of_text = np.searchsorted(first, runs[:, 0], "right") - 1
        rows = pa.StructArray.from_arrays([pa.array(runs[:, 0] - first[of_text]), pa.array(runs[:, 1]), pa.array(runs[:, 2])], fields=list(_RUN))
        lists = pa.ListArray.from_arrays(pa.array(np.searchsorted(runs[:, 0], first), pa.int32()), rows)
        parts.append(pa.StructArray.from_arrays([lists, _collapsed(data, texts, begin, end, first, np.cumsum(dropped[:-1]) == 0)], ["runs", "collapsed"]))
    return pa.concat_arrays(parts) if parts else pa.array([], pa.struct([("runs", pa.list_(_RUN)), ("collapsed", pa.string())]))


def text_runs(text: Column | str) -> Column:
    """Periodic runs of a whole text, and the text with each of them cut to its first period.

    Words stand between ASCII white space and are numbered from 0; they are the same if all characters are. A run has ``MIN_LENGTH`` words
    and ``MIN_PERIODS`` periods at least, its smallest period, and as many words as keep it. Returns a struct of ``runs`` (start,
    length and period, by start, then period) and ``collapsed`` (the words left, joined by one space). NULL and empty texts have neither runs nor words.
    """
    return F.arrow_udf(_text_runs, SCHEMA)(text)


def run_digest(documents: DataFrame) -> DataFrame:
    """For each document (doc_id, text): its runs counted, the one with the most periods, and checksums of all runs and of the collapsed text."""
    found = documents.select("doc_id", text_runs("text").alias("found")).select("doc_id", "found.*")
    best = F.array_min(F.transform("runs", lambda r: F.struct((-r.length / r.period).alias("periods"), r.start.alias("start"), r.period.alias("period"), r.length.alias("length"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r.start.cast("string"), r.length.cast("string"), r.period.cast("string")), F.lit("\n")))
    return found.withColumn("best", best).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
        F.call_function("div", F.col("best.length") * 1000, F.col("best.period")).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
