"""Document quality from labelled documents: gated attention over encoded passages.

A text is cut into passages of ``PASSAGE_WORDS`` words. Each passage is described by the share
of every character class and by how much its words repeat, encoded by a small network, and
weighted by gated attention; the weighted mean of a document's passages gives its score. Only
documents carry labels: which passages matter is learned from them.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from bazaar.llm.text_arrays import NOT_SPACE, text_slices, word_hashes, words_of

PASSAGE_WORDS = 64
#: Labelled documents that a model is fitted on, at most: those with the smallest hash of their id.
TRAINING_DOCUMENTS = 6000
ENCODED, GATED = 16, 8
EPOCHS, BATCH, RATE, DECAY = 40, 64, 0.01, 1e-4

#: Each printable ASCII character is a class; digits share one, and so do control and non-ASCII bytes.
_CLASS = np.zeros(256, np.int64)
_CLASS[33:127] = np.arange(1, 95)
_CLASS[48:58] = 95
_CLASS[128:] = 96
_CLASS[[9, 10, 13]] = 97
_CLASS[32] = 98
CLASSES = 99
FEATURES = CLASSES + 4


def passages(data: np.ndarray, borders: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Features of all passages of some texts, and the first passage of each text (with the total at the end).

    A text without words is one passage of zeros.
    """
    starts, ends, first = words_of(data, borders, NOT_SPACE)
    counts = np.maximum(1, -(-np.diff(first) // PASSAGE_WORDS))
    at = np.concatenate(([0], np.cumsum(counts)))
    out = np.zeros((at[-1], FEATURES), np.float32)
    if not len(starts):
        return out, at
    text = np.repeat(np.arange(len(borders) - 1), np.diff(first))
    of_word = at[text] + (np.arange(len(starts)) - first[text]) // PASSAGE_WORDS
    used, opening = np.unique(of_word, return_index=True)
    # Bytes between two passages belong to the earlier one, those before the first word to the first.
    of_byte = np.repeat(used, np.diff(np.concatenate((_passage_starts(starts[opening], used, borders, at), [len(data)]))))
    lead = len(data) - len(of_byte)
    out[:, :CLASSES] = np.bincount(of_byte * CLASSES + _CLASS[data[lead:]], minlength=at[-1] * CLASSES).reshape(-1, CLASSES)
    size = np.maximum(1, out[:, :CLASSES].sum(1, keepdims=True))
    out[:, :CLASSES] = np.sqrt(out[:, :CLASSES] / size)
    words = np.maximum(1, np.bincount(of_word, minlength=at[-1]))
    hashes = word_hashes(data, starts, ends)
    keys = np.sort((of_word.astype(np.uint64) << np.uint64(40)) | (hashes >> np.uint64(24)))
    distinct = np.bincount((keys[np.concatenate(([True], keys[1:] != keys[:-1]))] >> np.uint64(40)).astype(np.int64), minlength=at[-1])
    out[:, CLASSES] = distinct / words
    again = np.concatenate(([False], (hashes[1:] == hashes[:-1]) & (of_word[1:] == of_word[:-1])))
    out[:, CLASSES + 1] = np.bincount(of_word, again, minlength=at[-1]) / words
    out[:, CLASSES + 2] = np.log1p(np.bincount(of_word, ends - starts, minlength=at[-1]) / words)
    out[:, CLASSES + 3] = np.log1p(words) / np.log1p(PASSAGE_WORDS)
    return out, at


def _passage_starts(opening: np.ndarray, used: np.ndarray, borders: np.ndarray, at: np.ndarray) -> np.ndarray:
    """First byte of each passage: that of its first word, or of its text for a text's first passage."""
    text = np.searchsorted(at, used, "right") - 1
    return np.where(used == at[text], borders[text], opening)


@dataclass
class Model:
    """Weights of the passage encoder (w), the attention (v, u, a) and the score (c)."""
    mean: np.ndarray
    scale: np.ndarray
    w: np.ndarray
    v: np.ndarray
    u: np.ndarray
    a: np.ndarray
    c: np.ndarray

    def forward(self, x: np.ndarray, at: np.ndarray) -> dict[str, np.ndarray]:
        text = np.repeat(np.arange(len(at) - 1), np.diff(at))
        h = np.tanh(x @ self.w)
        t, g = np.tanh(h @ self.v), 1 / (1 + np.exp(-h @ self.u))
        e = (t * g) @ self.a
        e = np.exp(e - np.maximum.reduceat(e, at[:-1])[text])
        weight = e / np.add.reduceat(e, at[:-1])[text]
        z = np.add.reduceat(weight[:, None] * h, at[:-1])
        score = 1 / (1 + np.exp(-np.clip(z @ self.c[:-1] + self.c[-1], -30, 30)))
        return {"text": text, "h": h, "t": t, "g": g, "weight": weight, "z": z, "score": score}

    def inputs(self, features: np.ndarray) -> np.ndarray:
        x = np.clip((features - self.mean) / self.scale, -8, 8)
        return np.concatenate((x, np.ones((len(x), 1))), 1)

    def scores(self, data: np.ndarray, borders: np.ndarray) -> np.ndarray:
        features, at = passages(data, borders)
        return self.forward(self.inputs(features), at)["score"]


def fit(features: list[np.ndarray], labels: np.ndarray) -> Model:
    """Learn from documents, given as the features of their passages, by gradient descent with momentum terms."""
    rng = np.random.default_rng(11)
    every = np.concatenate(features)
    model = Model(every.mean(0), every.std(0) + 0.02, *(rng.normal(0, s, d) for s, d in (
        (0.1, (FEATURES + 1, ENCODED)), (0.3, (ENCODED, GATED)), (0.3, (ENCODED, GATED)), (0.3, GATED), (0.3, ENCODED + 1))))
    inputs = [model.inputs(x) for x in features]
    names = ("w", "v", "u", "a", "c")
    first, second = ({k: np.zeros_like(getattr(model, k)) for k in names} for _ in range(2))
    step = 0
    for epoch in range(EPOCHS):
        order = rng.permutation(len(inputs))
        for k in range(0, len(order), BATCH):
            batch = order[k:k + BATCH]
            x = np.concatenate([inputs[i] for i in batch])
            at = np.concatenate(([0], np.cumsum([len(inputs[i]) for i in batch])))
            grads = _gradients(model, x, at, labels[batch])
            step += 1
            for n in names:
                grad = grads[n] + DECAY * getattr(model, n)
                first[n] = 0.9 * first[n] + 0.1 * grad
                second[n] = 0.999 * second[n] + 0.001 * grad ** 2
                rate = RATE * (1 - epoch / EPOCHS)
                setattr(model, n, getattr(model, n) - rate * first[n] / (1 - 0.9 ** step) / (np.sqrt(second[n] / (1 - 0.999 ** step)) + 1e-8))
    return model


def _gradients(model: Model, x: np.ndarray, at: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
    f = model.forward(x, at)
    text, h, t, g, weight, z = (f[k] for k in ("text", "h", "t", "g", "weight", "z"))
    error = (f["score"] - labels) / len(labels)
    dz = error[:, None] * model.c[:-1]
    pull = (dz[text] * h).sum(1)
    de = weight * (pull - np.add.reduceat(weight * pull, at[:-1])[text])
    dt, dg = de[:, None] * model.a * g * (1 - t ** 2), de[:, None] * model.a * t * g * (1 - g)
    dh = weight[:, None] * dz[text] + dt @ model.v.T + dg @ model.u.T
    return {"c": np.append(error @ z, error.sum()), "a": (t * g).T @ de, "v": h.T @ dt, "u": h.T @ dg, "w": x.T @ (dh * (1 - h ** 2))}


def train(documents: DataFrame, labels: DataFrame, label_column: str = "quality") -> Model:
    """Fit a model on labelled documents: ``documents`` (doc_id, text), ``labels`` (doc_id and a 0/1 column).

    At most ``TRAINING_DOCUMENTS`` labelled rows are used, so their passage features fit the
    driver at any input size. Rows with a NULL label take no part; without any usable row, the
    model gives every text 0.5.
    """
    sample = (labels.where(F.col(label_column).isin(0, 1)).groupBy("doc_id").agg(F.min(label_column).alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_DOCUMENTS))

    def described(batches):
        for batch in batches:
            for first, data, borders in text_slices(batch.column(0)):
                features, at = passages(data, borders)
                rows = [features[i:j].astype(np.float16).tobytes() for i, j in zip(at[:-1].tolist(), at[1:].tolist())]
                yield pa.RecordBatch.from_arrays([batch.column(1).slice(first, len(rows)), pa.array(rows, pa.binary())], ["label", "features"])

    rows = (documents.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("text", F.col("label").cast("int"))
            .mapInArrow(described, "label int, features binary").toArrow())
    if not rows.num_rows:
        return Model(np.zeros(FEATURES), np.ones(FEATURES), np.zeros((FEATURES + 1, ENCODED)), np.zeros((ENCODED, GATED)),
                     np.zeros((ENCODED, GATED)), np.zeros(GATED), np.zeros(ENCODED + 1))
    rows = sorted(zip(rows["features"].to_pylist(), rows["label"].to_pylist()))  # the same model for any order of rows
    return fit([np.frombuffer(x, np.float16).reshape(-1, FEATURES).astype(np.float32) for x, _ in rows], np.array([y for _, y in rows], float))


def quality_score(text: Column | str, model: Model) -> Column:
    """Score of a text from 0 to 1; higher means that label 1 is likelier. NULL counts as the empty text."""
    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(np.concatenate([np.zeros(0), *(model.scores(data, borders) for _, data, borders in text_slices(texts))]))

    return score(text)


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document is kept from training: a quarter of them, dealt out by a checksum of the id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 4 == 2, F.lit(False))
