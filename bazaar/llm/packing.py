"""Packing tokenised documents into training windows by minimum bin slack.

Each task tokenises its documents and fills windows from a buffer of them. A window starts with
the longest piece; a subset-sum table, kept as a bit set, then finds which multiset of the
remaining lengths comes closest to filling it, and walking back through the table gives how
many pieces of each length that takes. The same choice is repeated while the lengths last. What
slack is left is closed by cutting one more piece, so full windows need no padding.
"""

import os
from bisect import bisect_left, bisect_right
from collections import defaultdict, deque
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, functions as F

from bazaar.llm.text_arrays import NOT_SPACE, text_slices, word_hashes, words_of

WINDOW = 4096
#: Tokens that a task buffers before it fills windows.
BUFFER_TOKENS = 4_000_000
#: Words whose ids a Python worker remembers, from one task to the next.
KNOWN_WORDS = 1_000_000
#: A special token that parts words tokenised together.
SEPARATOR = "<|startoftext|>"
WORDS_AT_ONCE = 200
TOKENIZER = "$TOKENIZER_DIR/word_bpe_49k.json"
END_ID = 2


class WordTokenizer:
    """Token ids of whole texts, where no token and no rule of the tokenizer spans white space.

    Every distinct word is tokenised once, and texts are put together from the words' ids.
    """

    def __init__(self, file: str):
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_file(os.path.expandvars(file))
        self.separator = self.tokenizer.token_to_id(SEPARATOR)
        self.forget()

    def forget(self) -> None:
        """Free the words known so far."""
        self.hashes = np.zeros(0, np.uint64)  # sorted; the arrays below have an entry for each
        self.starts, self.sizes, self.uses = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int32)
        self.ids = np.zeros(0, np.uint16)

    def _thin(self) -> None:
        """Keep the half of the known words that most slices of text used."""
        kept = np.sort(np.argsort(-self.uses, kind="stable")[:KNOWN_WORDS // 2])
        sizes, total = self.sizes[kept], np.cumsum(self.sizes[kept])
        self.ids = self.ids[np.repeat(self.starts[kept] - total + sizes, sizes) + np.arange(total[-1])]
        self.hashes, self.starts, self.sizes, self.uses = self.hashes[kept], total - sizes, sizes, self.uses[kept] // 2

    def _tokenise(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the words, one after the other, and how many each has; few long texts are quicker than many short ones."""
        ids, sizes = [], []
        for k in range(0, len(words), WORDS_AT_ONCE):
            some = words[k:k + WORDS_AT_ONCE]
            text = SEPARATOR.join(some)
            parts = [text] if text.count(SEPARATOR) < len(some) else some  # a word that holds the separator itself
            for part in self.tokenizer.encode_batch_fast(parts, add_special_tokens=False):
                found = np.array(part.ids, np.uint16)
                if parts is some:
                    sizes.append([len(found)])
                else:
                    ends = np.append(np.flatnonzero(found == self.separator), len(found))
                    sizes.append(np.diff(ends, prepend=-1) - 1)
                    found = found[found != self.separator]
                ids.append(found)
        return np.concatenate(ids), np.concatenate(sizes)

    def ids_of(self, data: np.ndarray, borders: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, one after the other, and the texts' borders in them."""
        begin, end, first = words_of(data, borders, NOT_SPACE)
        hashes, sample, word = np.unique(word_hashes(data, begin, end, fold=False), return_index=True, return_inverse=True)
        if len(self.hashes) > KNOWN_WORDS:
            self._thin()
        at = np.searchsorted(self.hashes, hashes)
        new = np.flatnonzero(np.append(self.hashes, 0)[at] != hashes)
        if len(new):
            text = data.tobytes()
            ids, sizes = self._tokenise([text[a:b].decode() for a, b in zip(begin[sample[new]].tolist(), end[sample[new]].tolist())])
            starts = len(self.ids) + np.cumsum(sizes) - sizes
            place, self.ids = at[new], np.append(self.ids, ids)
            self.hashes, self.starts, self.sizes, self.uses = (np.insert(old, place, x) for old, x in (
                (self.hashes, hashes[new]), (self.starts, starts), (self.sizes, sizes), (self.uses, 0)))
            at = np.searchsorted(self.hashes, hashes)
        self.uses[at] += 1
        sizes = self.sizes[at][word]
        total = np.concatenate(([0], np.cumsum(sizes)))
        return self.ids[np.repeat(self.starts[at][word] - total[:-1], sizes) + np.arange(total[-1])], total[first]


@lru_cache(maxsize=1)
def word_tokenizer(file: str) -> WordTokenizer:
    """One tokenizer for all tasks that a Python worker runs."""
    return WordTokenizer(file)


def best_fill(counts: Callable[[int], int], lengths: list[int], room: int) -> dict[int, int]:
    """How many pieces of each length fill ``room`` as far as any choice can.

    ``lengths`` is sorted; ``counts`` tells how many pieces of a length there are.
    """
    reach, steps = 1, []
    for k in range(bisect_right(lengths, room) - 1, -1, -1):
        length = lengths[k]
        left, take = min(counts(length), room // length), 1
        while left:
            take = min(take, left)
            more = (reach | reach << length * take) & ((2 << room) - 1)
            if more != reach:
                steps.append((length, take, reach))
                reach = more
            left -= take
            take *= 2
        if reach >> room:
            break
    total, chosen = reach.bit_length() - 1, defaultdict(int)
    for length, take, before in reversed(steps):
        if not before >> total & 1:
            chosen[length] += take
            total -= length * take
    return chosen


class Packer:
    """Fills windows from pieces (document, start in it, ids) and lists where each piece went."""

    def __init__(self, first_sequence: int):
        self.sequence = first_sequence
        self.rows: list[tuple[int, int, np.ndarray, int, int]] = []

    def window(self, pieces: list[tuple[int, int, np.ndarray]]) -> None:
        offset = 0
        for doc, start, ids in pieces:
            self.rows.append((doc, start, ids, self.sequence, offset))
            offset += len(ids)
        self.sequence += 1

    def fill(self, pieces: list[tuple[int, int, np.ndarray]]) -> list[tuple[int, int, np.ndarray]]:
        """Pack all pieces into full windows, but for fewer than ``WINDOW`` tokens, which are returned."""
        by_length: dict[int, deque] = defaultdict(deque)
        for doc, start, ids in pieces:
            while len(ids) >= WINDOW:
                self.window([(doc, start, ids[:WINDOW])])
                start, ids = start + WINDOW, ids[WINDOW:]
            if len(ids):
                by_length[len(ids)].append((doc, start, ids))
        total = sum(k * len(v) for k, v in by_length.items())
        lengths = sorted(by_length)
        while total >= WINDOW:
            longest = lengths[-1]
            chosen = best_fill(lambda x: len(by_length[x]) - (x == longest), lengths, WINDOW - longest)
            chosen[longest] += 1
            slack = WINDOW - sum(k * n for k, n in chosen.items())
            for _ in range(1 if slack else min(len(by_length[k]) // n for k, n in chosen.items())):
                window = [by_length[k].popleft() for k, n in chosen.items() for _ in range(n)]
                if slack:  # every piece that is left is longer
                    key = next(k for k in reversed(lengths) if by_length[k])
                    doc, start, ids = by_length[key].popleft()
                    window.append((doc, start, ids[:slack]))
                    if not by_length[key - slack]:
                        chosen[key - slack] = 0
                    by_length[key - slack].append((doc, start + slack, ids[slack:]))
                    chosen[key] += 0
                self.window(window)
                total -= WINDOW
            for k in chosen:
                at = bisect_left(lengths, k)
                listed = lengths[at:at + 1] == [k]
                if by_length[k] and not listed:
                    lengths.insert(at, k)
                elif listed and not by_length[k]:
                    del lengths[at]
        return [x for v in by_length.values() for x in v]

    def finish(self, pieces: list[tuple[int, int, np.ndarray]]) -> None:
        """Put the last tokens of a task into shorter sequences, each as long as a power of two."""
        total = sum(len(x[2]) for x in pieces)
        waiting = deque(pieces)
        while total:
            room = size = 1 << (total.bit_length() - 1)
            window = []
            while room:
                doc, start, ids = waiting.popleft()
                if len(ids) > room:
                    waiting.appendleft((doc, start + room, ids[room:]))
                window.append((doc, start, ids[:room]))
                room -= len(window[-1][2])
            self.window(window)
            total -= size


def pack(documents: DataFrame, tokenizer_file: str = TOKENIZER, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Pack the token ids of all documents into windows of ``WINDOW`` tokens; one row for each piece.

    Returns doc_id, start (of the piece in its document's ids), ids (little-endian unsigned
    32-bit numbers), doc_tokens, sequence_id and offset (of the piece in its sequence). Each
    document ends with ``END_ID``, so NULL and empty texts have that one id. Sequences are full,
    but for a few at the end of each task whose lengths are powers of two; none needs padding.
    Repeated rows are packed as often as they occur; other columns are ignored.
    """
    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, packer = word_tokenizer(tokenizer_file), Packer(TaskContext.get().partitionId() << 33)
        waiting, tokens, names, sizes, schema = [], 0, [], [], None

        def rows():
            out, packer.rows = packer.rows, []
            doc, start, ids, sequence, offset = zip(*out)
            return pa.RecordBatch.from_arrays([
                pa.array([names[i] for i in doc], schema), pa.array(start, pa.int64()), pa.array([x.astype("<u4").tobytes() for x in ids], pa.binary()),
                pa.array([sizes[i] for i in doc], pa.int64()), pa.array(sequence, pa.int64()), pa.array(offset, pa.int64()),
            ], ["doc_id", "start", "ids", "doc_tokens", "sequence_id", "offset"])

        for batch in batches:
            schema, batch_names = batch.column(0).type, batch.column(0).to_pylist()
            for first, data, texts in text_slices(batch.column(1)):
                ids, borders = tokenizer.ids_of(data, texts)
                for i, (a, b) in enumerate(zip(borders[:-1].tolist(), borders[1:].tolist())):
                    waiting.append((len(names), 0, np.append(ids[a:b], np.uint16(END_ID))))
                    names.append(batch_names[first + i])
                    sizes.append(b - a + 1)
                    tokens += b - a + 1
                if tokens >= BUFFER_TOKENS:
                    waiting = packer.fill(waiting)
                    yield rows()
                    kept = {doc: i for i, doc in enumerate(dict.fromkeys(x[0] for x in waiting))}
                    waiting = [(kept[doc], start, x) for doc, start, x in waiting]
                    names, sizes = [names[i] for i in kept], [sizes[i] for i in kept]
                    tokens = sum(len(x[2]) for x in waiting)
        if waiting:
            packer.finish(packer.fill(waiting))
            yield rows()

    id_type = documents.schema[id_column].dataType.simpleString()
    return documents.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text")).mapInArrow(
        packed, f"doc_id {id_type}, start long, ids binary, doc_tokens long, sequence_id long, offset long")
