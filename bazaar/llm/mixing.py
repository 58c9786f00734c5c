"""Mixing documents to target shares of tokens by source, language and topic.

The tokens of every combination of source, language and topic are counted over the whole
corpus. Iterative proportional fitting then rakes those counts until the shares of each trait
meet their targets, and a combination's raked tokens against its own give the probability with
which its documents are kept. The combinations stay in a table with a row for each source, so
that any number of sources can have a target each; the driver sees only sums by language and topic.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, functions as F

from bazaar.llm.storage import Workspace
from bazaar.llm.text_arrays import NOT_SPACE, text_slices, word_hashes, words_of

TRAITS = ("source", "lang", "topic")
TOPICS, TOPIC_BINS = 6, 256
#: Whole numbers up to this stand for 0 to 1 in bins and centres, which makes sums of them exact in any order.
BIN_UNIT = 1 << 15
#: 1 keeps the corpus as it is, 0 gives all categories of a trait the same share.
EVENNESS = 0.7
#: Passes over the combinations at most; few are needed unless the targets contradict each other.
ROUNDS = 30


def _whole(rows: np.ndarray) -> np.ndarray:
    """Rows scaled to length ``BIN_UNIT``, in whole numbers."""
    return np.rint(rows * (BIN_UNIT / np.maximum(1e-9, np.sqrt((rows ** 2).sum(1, keepdims=True)))))


def _word_bins(data: np.ndarray, borders: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Words of each text, and how they spread over hash bins."""
    starts, ends, first = words_of(data, borders, NOT_SPACE)
    words = np.diff(first)
    at = np.repeat(np.arange(len(words)), words) * TOPIC_BINS + (word_hashes(data, starts, ends) >> np.uint64(56)).astype(np.int64)
    return words, _whole(np.sqrt(np.bincount(at, minlength=len(words) * TOPIC_BINS).reshape(-1, TOPIC_BINS)))


def describe(documents: DataFrame) -> DataFrame:
    """Source, language, tokens (words between white space) and word bins of every document, stored."""
    def described(batches):
        for batch in batches:
            for first, data, borders in text_slices(batch.column("text")):
                words, bins = _word_bins(data, borders)
                rows = batch.slice(first, len(words))
                yield pa.RecordBatch.from_arrays([rows.column("source"), rows.column("lang"), pa.array(words), pa.array(
                    [x.tobytes() for x in bins.astype(np.uint16)], pa.binary())], ["source", "lang", "tokens", "bins"])

    rows = documents.select(F.col("source").cast("string"), F.col("lang").cast("string"), "text")
    return Workspace(documents.sparkSession, "topics").store(rows.mapInArrow(described, "source string, lang string, tokens long, bins binary"))


def _bins(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint16).reshape(-1, TOPIC_BINS).astype(float)


def learn_topics(described: DataFrame) -> np.ndarray:
    """Centres of ``TOPICS`` groups of documents that use similar words, from all documents with words.

    Each starting centre is a document drawn with a chance that grows with its distance from the
    centres so far. Every pass reads all documents and sums them up by centre and bin, so the driver
    gets one document or the new centres.
    """
    rows = described.where("tokens > 0")
    centres = np.zeros((0, TOPIC_BINS))

    def drawn(batches):
        best = (np.inf, b"")
        for batch in batches:
            bins = _bins(batch.column("bins"))
            near = (bins @ centres.T).max(1, initial=0) / BIN_UNIT ** 2
            # The smallest of exponential waiting times falls on each document in proportion to its squared distance.
            waits = -np.log(batch.column("chance").to_numpy()) / np.maximum(1e-12, (1 - near) ** 2)
            waits[near > 0.9999] = np.inf
            if len(waits) and waits.min() < best[0]:
                best = (waits.min(), batch.column("bins")[int(np.argmin(waits))].as_py())
        if best[1]:
            yield pa.RecordBatch.from_arrays([pa.array([best[0]]), pa.array([best[1]], pa.binary())], ["wait", "bins"])

    def summed(batches):
        sums = np.zeros((len(centres), TOPIC_BINS))
        for batch in batches:
            bins = _bins(batch.column("bins"))
            own = np.argmax(bins @ centres.T, 1)
            sums += (own == np.arange(len(centres))[:, None]).astype(float) @ bins
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(sums.size)), pa.array(sums.ravel())], ["place", "total"])

    for k in range(TOPICS):
        chance = (F.shiftrightunsigned(F.xxhash64(F.lit(k), "bins"), 11) + F.lit(0.5)) / F.lit(float(1 << 53))
        first = rows.select(chance.alias("chance"), "bins").mapInArrow(drawn, "wait double, bins binary").agg(F.min(F.struct("wait", "bins"))).first()[0]
        if not first:
            break
        centres = np.concatenate((centres, _bins(pa.array([bytes(first.bins)]))))
    if not len(centres):
        return np.zeros((1, TOPIC_BINS))
    for _ in range(20):
        # Bins are whole numbers, so their sums don't depend on the order.
        parts = rows.select("bins").mapInArrow(summed, "place long, total double").groupBy("place").agg(F.sum("total").alias("total")).orderBy("place").toArrow()
        sums = parts["total"].to_numpy().reshape(centres.shape)
        moved = np.where(sums.any(1, keepdims=True), _whole(sums), centres)
        if (moved == centres).all():
            break
        centres = moved
    return centres


def _topics(bins: np.ndarray, topics: np.ndarray) -> pa.Array:
    return pa.array([f"topic{k}" for k in np.argmax(bins @ topics.T, 1)], pa.string())


def text_traits(text: Column | str, topics: np.ndarray) -> Column:
    """Tokens (words between white space) and topic of a text; NULL counts as empty."""
    @F.arrow_udf("tokens long, topic string")
    def traits(texts: pa.Array) -> pa.Array:
        parts = [(pa.array(words), _topics(bins, topics)) for words, bins in (_word_bins(d, b) for _, d, b in text_slices(texts))]
        tokens, own = zip(*parts) if parts else ([pa.array([], pa.int64())], [pa.array([], pa.string())])
        return pa.StructArray.from_arrays([pa.concat_arrays(tokens), pa.concat_arrays(own)], ["tokens", "topic"])

    return traits(text)


def bin_topic(bins: Column | str, topics: np.ndarray) -> Column:
    """The topic that ``text_traits`` gives a text with these word bins."""
    @F.arrow_udf("string")
    def topic(column: pa.Array) -> pa.Array:
        return _topics(_bins(column), topics)

    return topic(bins)


def rake(cells: np.ndarray, targets: list[np.ndarray], most: np.ndarray | float = np.inf, rounds: int = 100) -> np.ndarray:
    """Scale an n-dimensional table until its sums along each dimension meet the targets, as shares of 1.

    Empty cells stay empty; targets of categories without tokens go to the others of their dimension.
    No cell grows beyond ``most``; where the targets ask for more, they are met as closely as that allows.
    """
    table = cells / max(1e-300, cells.sum())
    for _ in range(rounds):
        off = 0.0
        for k, target in enumerate(targets):
            others = tuple(i for i in range(table.ndim) if i != k)
            now = table.sum(others)
            wanted = np.where(now > 0, target, 0)
            wanted = wanted / max(1e-300, wanted.sum())
            off = max(off, np.abs(now - wanted).max())
            table = table * np.expand_dims(np.where(now > 0, wanted / np.where(now > 0, now, 1), 0), others)
        table = np.minimum(table, most)
        if off < 1e-9:
            break
    return table


@dataclass
class Scaling:
    """Factors by language and topic, from which those of the sources follow."""
    names: list[list[str | None]]
    factors: np.ndarray
    tokens: float
    wanted: float
    most: float

    def scaled(self, batch: pa.RecordBatch) -> tuple[np.ndarray, ...]:
        """Source row, place in ``factors``, share of all tokens and growth of each combination, with every source at its target."""
        lists = batch.column("cells")
        row = pc.list_parent_indices(lists).to_numpy()
        *traits, tokens = lists.flatten().flatten()
        lang, topic = (pc.index_in(x, value_set=pa.array(n, pa.string())).to_numpy() for x, n in zip(traits, self.names))
        place, share = lang * len(self.names[1]) + topic, tokens.to_numpy() / max(1.0, self.tokens)
        target = batch.column("wanted").to_numpy() / max(1e-300, self.wanted)
        factor, own = np.ones(len(target)), self.factors.ravel()[place]
        for _ in range(50):  # a single step does unless combinations reach the most they can give
            now = np.bincount(row, share * np.minimum(self.most, factor[row] * own), len(target))
            step = np.where(now > 0, target / np.where(now > 0, now, 1), 1)
            factor = np.minimum(factor * step, 1e100)
            if self.most == np.inf or np.abs(step - 1).max(initial=0) < 1e-9:
                break
        return row, place, share, np.minimum(self.most, factor[row] * own)


def _category(trait: str, value: Column, targets: dict[str, dict[str, float]] | None) -> Column:
    """A trait's value; with targets for the trait, NULL for all values that they don't name."""
    if not targets or trait not in targets:
        return value
    return F.when(value.isin([x for x in targets[trait] if x is not None]), value)


def calibrate(traits: DataFrame, targets: dict[str, dict[str, float]] | None = None, budget: int | None = None) -> DataFrame:
    """Fit the probability of keeping a document to every combination of ``TRAITS``, from a table with them and tokens.

    ``targets`` gives shares of tokens by trait and category; the key None stands for all
    categories without a name there. Without targets for a trait, each of its categories, NULL
    included, has its share of the corpus to the power of ``EVENNESS``. Where the traits' targets
    contradict each other, sources meet theirs.

    Nothing is repeated, so scarce categories limit what can be kept. With ``targets``, as many
    tokens are kept as each trait's scarcest category allows; without any, combinations above
    their raked share are thinned to it and all others kept whole. ``budget`` sets the expected
    number of tokens kept instead.
    """
    work, targets = Workspace(traits.sparkSession, "mix"), targets or {}
    cells = traits.select(*[_category(t, F.col(t), targets).alias(t) for t in TRAITS], "tokens").groupBy(*TRAITS).agg(F.sum("tokens").alias("tokens"))
    wanted = F.pow(F.sum("tokens"), F.lit(EVENNESS))
    if given := targets.get("source"):
        pairs = [F.lit(x) for name, share in given.items() if name is not None for x in (name, float(share))]
        rest = F.lit(float(given.get(None, 0.0)))
        wanted = F.coalesce(F.element_at(F.create_map(*pairs), F.col("source")), rest) if pairs else rest
    sources = work.store(cells.groupBy("source").agg(
        F.sum("tokens").alias("tokens"), F.when(F.sum("tokens") > 0, wanted).otherwise(0.0).alias("wanted"),
        F.array_sort(F.collect_list(F.struct("lang", "topic", "tokens"))).alias("cells")))
    tokens, all_wanted = sources.agg(F.sum("tokens"), F.sum("wanted")).first()
    counts = sources.select(F.inline("cells")).groupBy("lang", "topic").agg(F.sum("tokens")).collect()
    names = [sorted({r[k] for r in counts}, key=lambda x: (x is None, x)) for k in (0, 1)]
    at = [{x: i for i, x in enumerate(n)} for n in names]
    own = np.zeros([len(n) for n in names])
    for lang, topic, n in counts:
        own[at[0][lang], at[1][topic]] = n / max(1, tokens)
    shares = []
    for k, trait in enumerate(TRAITS[1:]):
        now = own.sum(1 - k)
        shares.append(np.array([targets[trait].get(x, 0.0) for x in names[k]]) if trait in targets else now ** EVENNESS)
    kept = 1.0
    if budget is not None:
        kept = min(1.0, max(1, budget) / max(1, tokens or 0))
    elif tokens:
        if "source" in targets:
            scarcest = sources.where("tokens > 0 and wanted > 0").agg(F.min(F.col("tokens") / F.col("wanted"))).first()[0]
            kept = min(kept, (scarcest or 1.0) * all_wanted / tokens if all_wanted else 1.0)
        for k, trait in enumerate(TRAITS[1:]):
            now = own.sum(1 - k)
            asked = (now > 0) & (shares[k] > 0)
            if trait in targets and asked.any():
                kept = min(kept, (now[asked] / shares[k][asked]).min() * shares[k][asked].sum())
    most = 1 / kept if targets or budget is not None else np.inf
    scaling = Scaling(names, np.ones(own.shape), float(tokens or 0), float(all_wanted or 0), most)

    def summed(batches):
        total = np.zeros(scaling.factors.size)
        for batch in batches:
            _, place, share, growth = scaling.scaled(batch)
            total += np.bincount(place, share * growth, len(total))
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], ["sums"])

    before = np.zeros(own.shape)
    for _ in range(ROUNDS if tokens else 0):
        parts = sources.select("wanted", "cells").mapInArrow(summed, "sums binary").toArrow()["sums"].to_pylist()
        now = np.sum([np.frombuffer(x) for x in parts], 0).reshape(own.shape)
        if np.abs(now - before).sum() < 1e-6:
            break
        before = now
        raked = rake(now, shares, own * scaling.most if scaling.most < np.inf else np.inf)
        scaling.factors = np.minimum(scaling.factors * np.where(now > 0, raked / np.where(now > 0, now, 1), 1), 1e100)

    def probabilities(batches):
        for batch in batches:
            row, _, _, growth = scaling.scaled(batch)
            lang, topic, _ = batch.column("cells").flatten().flatten()
            yield pa.RecordBatch.from_arrays(
                [batch.column("source").take(pa.array(row)), lang, topic, pa.array(np.minimum(1, growth * kept).round(9))], [*TRAITS, "probability"])

    return work.store(sources.select("source", "wanted", "cells").mapInArrow(probabilities, "source string, lang string, topic string, probability double"))


def _judged(documents: DataFrame, targets: dict[str, dict[str, float]] | None, seed: int, budget: int | None) -> DataFrame:
    """Each document as a struct, so that no name in it can clash, and how the mix treats it."""
    known = describe(documents)
    topics = learn_topics(known)
    fitted = calibrate(known.select("source", "lang", bin_topic("bins", topics).alias("topic"), "tokens"), targets, budget)
    fitted = fitted.select(F.struct("*").alias("fitted"))
    described = documents.select(F.struct("*").alias("document"), text_traits("text", topics).alias("found"))
    same = [_category(t, F.col("found.topic" if t == "topic" else f"document.{t}"), targets).eqNullSafe(F.col(f"fitted.{t}")) for t in TRAITS]
    chance = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "document.doc_id"), 11) / F.lit(float(1 << 53))
    return described.join(fitted, same, "left").select("document", F.struct(
        "found.tokens", "found.topic", "fitted.probability", (chance < F.col("fitted.probability")).alias("kept")).alias("mix"))


def mix_sources(documents: DataFrame, targets: dict[str, dict[str, float]] | None = None, seed: int = 1, budget: int | None = None) -> DataFrame:
    """Add to every document how the mix treats it, in a struct column ``mix``.

    The struct has tokens, topic, probability and kept. A document is kept when a hash of its id
    and ``seed`` falls below its probability, so a repeated run, or a rerun of a lost task, keeps
    the same documents, and rows that repeat an id share its fate. ``documents`` needs doc_id,
    text, source and lang. Documents without words hold no tokens, shift no share and are kept
    with the probability of their combination. An input column named ``mix`` is replaced; ``sample_mix`` keeps it.
    """
    return _judged(documents, targets, seed, budget).select(*[F.col(f"document.`{x}`") for x in documents.columns if x != "mix"], "mix")


def sample_mix(documents: DataFrame, targets: dict[str, dict[str, float]] | None = None, seed: int = 1, budget: int | None = None) -> DataFrame:
    """The documents that the mix keeps, with the columns they came with."""
    return _judged(documents, targets, seed, budget).where("mix.kept").select("document.*")
