"""Words and word shingles of Arrow string columns, as NumPy arrays.

All texts of a slice are handled at once: word borders come from a table of byte
classes and word hashes from one running sum, so no Python code runs per word.
"""

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

#: Bytes of text handled at a time; one longer text makes a slice of its own.
SLICE_BYTES = 1 << 19
SHINGLE_WORDS = 5

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_rng = np.random.default_rng(20240517)
_BYTE_VALUES = _rng.integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_STEP = _rng.integers(1, 1 << 63, SHINGLE_WORDS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

#: Maps A-Z to a-z and leaves every other byte.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

#: Word bytes when words are whatever stands between ASCII white space.
NOT_SPACE = np.ones(256, bool)
NOT_SPACE[[9, 10, 11, 12, 13, 32]] = False

#: Word bytes when words are runs of ASCII letters, digits and non-ASCII characters.
LETTERS_DIGITS = np.zeros(256, bool)
LETTERS_DIGITS[48:58] = LETTERS_DIGITS[65:91] = LETTERS_DIGITS[97:123] = LETTERS_DIGITS[128:] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values so that any of them can be used on their own."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=1)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    return (np.cumprod(np.full(n, _BASE)), np.cumprod(np.full(n, _INVERSE)))


def text_slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a string column into runs of whole texts: (first row, UTF-8 bytes, text borders in them).

    NULL counts as the empty text.
    """
    column = column.cast(pa.large_binary()).fill_null(b"")
    if not len(column):
        return
    _, borders, data = column.buffers()
    borders = np.frombuffer(borders, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(borders, borders[first] + limit, "right")) - 1)
        yield first, data[borders[first]:borders[last]], borders[first:last + 1] - borders[first]
        first = last
    pa.default_memory_pool().release_unused()


def words_of(data: np.ndarray, borders: np.ndarray, word_bytes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of each word, and the first word of each text (with the total at the end)."""
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(len(borders), np.int64)
    inside = word_bytes[data]
    cut = np.zeros(len(data) + 1, bool)
    cut[borders] = True
    before = np.concatenate(([False], inside[:-1]))
    after = np.concatenate((inside[1:], [False]))
    starts = np.flatnonzero(inside & (~before | cut[:-1]))
    ends = np.flatnonzero(inside & (~after | cut[1:])) + 1
    return starts, ends, np.searchsorted(starts, borders)


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, fold: bool = True) -> np.ndarray:
    """A 64-bit hash of each word; ``fold`` takes A-Z as a-z."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    size = max(len(data), SLICE_BYTES)
    powers, inverses = _powers(1 << (size - 1).bit_length())
    sums = np.empty(len(data) + 1, np.uint64)
    sums[0] = 0
    np.cumsum((_BYTE_VALUES[LOWER] if fold else _BYTE_VALUES)[data] * powers[:len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * inverses[starts])


def shingle_sets(data: np.ndarray, borders: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of each text, one text after the other, and the texts' borders in them.

    A shingle is five consecutive words between white space, in lower case; a text of one
    to four words is a single shingle, and one without words has none.
    """
    starts, ends, first = words_of(data, borders, NOT_SPACE)
    words = word_hashes(data, starts, ends)
    n = len(words)
    rolled = np.zeros(max(0, n - SHINGLE_WORDS + 1), np.uint64)
    for k in range(SHINGLE_WORDS if len(rolled) else 0):
        rolled += words[k:k + len(rolled)] * _STEP[k]
    rolled = mix(rolled)
    sets, sizes = [], np.zeros(len(borders), np.int64)
    for i, (a, b) in enumerate(zip(first[:-1].tolist(), first[1:].tolist())):
        if b - a >= SHINGLE_WORDS:
            own = np.sort(rolled[a:b - SHINGLE_WORDS + 1])
            own = own[np.concatenate(([True], own[1:] != own[:-1]))]
        elif b > a:
            own = mix((words[a:b] * _STEP[:b - a]).sum(keepdims=True, dtype=np.uint64) + np.uint64(b - a))
        else:
            continue
        sets.append(own)
        sizes[i + 1] = len(own)
    return (np.concatenate(sets) if sets else np.zeros(0, np.uint64)), np.cumsum(sizes)


def rows_by_key(batches: Iterator[pa.RecordBatch], keys: list[str], step: int = 16 << 20) -> Iterator[pa.Table]:
    """Regroup sorted Arrow batches into tables that hold all rows of the keys in them.

    Rows of one key must follow each other; a table is handed on once it has ``step`` bytes
    and its last key is complete.
    """
    waiting: list[pa.RecordBatch] = []
    size = 0
    for batch in batches:
        if not batch.num_rows:
            continue
        if size >= step:
            border = _first_change(waiting[-1], batch, keys)
            if border is not None:
                yield pa.Table.from_batches([*waiting, batch.slice(0, border)])
                waiting, size, batch = [], 0, batch.slice(border)
        waiting.append(batch)
        size += batch.nbytes
    if waiting:
        yield pa.Table.from_batches(waiting)


def _first_change(last: pa.RecordBatch, batch: pa.RecordBatch, keys: list[str]) -> int | None:
    """Row of ``batch`` at which a key starts that isn't the last one seen, if any."""
    same = np.ones(batch.num_rows, bool)
    for key in keys:
        same &= np.asarray(batch.column(key)) == last.column(key)[-1].as_py()
    return None if same.all() else int(np.argmin(same))


def key_borders(table: pa.Table, keys: list[str]) -> np.ndarray:
    """First row of each key in a table sorted by key, with the number of rows at the end."""
    new = np.zeros(table.num_rows, bool)
    new[:1] = True
    for key in keys:
        values = table.column(key).to_numpy()
        new[1:] |= values[1:] != values[:-1]
    return np.append(np.flatnonzero(new), table.num_rows)
