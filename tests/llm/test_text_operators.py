"""Operators on small tables against brute force, round trips and held-out labels.

All texts, pages, chats and vectors are made up for the tests, damaged ones included.
"""

import math
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from bazaar.llm import chat, licenses, mixing, nearest, packing, quality, ranked_search, similarity_join, url_lists
from bazaar.llm.main_text import main_text
from bazaar.llm.shards import search_shards

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def words(rng, n, size=400):
    return " ".join(f"w{int(rng.paretovariate(0.6)) % size}x" for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    base = [words(rng, rng.randint(6, 120)) for _ in range(60)]
    near = []
    for text in base[:25]:  # copies with ever more words changed
        for k in (0, 1, 3, 6):
            parts = text.split()
            for _ in range(k):
                parts[rng.randrange(len(parts))] = "changed"
            near.append(" ".join(parts))
    odd = [None, "", " \t\n", "One two", "ONE  two", "é ü", "a b c d e", "long " * 30_000, base[0], base[0].upper()]
    return base + near + odd


@pytest.fixture(scope="module")
def documents(spark, texts):
    return spark.createDataFrame([(i, t, None if i % 9 == 0 else "en", f"s{i % 3}", None) for i, t in enumerate(texts)], DOCS).repartition(4).cache()


def low(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


def test_near_duplicates_match_brute_force(documents, texts):
    sets = {}
    for i, text in enumerate(texts):
        parts = [w for w in re.split(r"[\x20\x09-\x0D]+", low(text)) if w]
        sets[i] = {tuple(parts[k:k + 5]) for k in range(max(1, len(parts) - 4))} if parts else set()
    root = {i: i for i in sets}
    for _ in sets:
        before = dict(root)
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
        if root == before:
            break
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in similarity_join.near_duplicates(documents).collect()}
    assert found == {i: (len(sets[i]), root[i]) for i in sets}


def test_possible_pairs_hold_every_similar_pair():
    rng = np.random.default_rng(1)
    sets = []
    for _ in range(30):
        base = rng.integers(0, 1 << 63, 90, dtype=np.uint64) * np.uint64(2)
        sets += [np.unique(np.concatenate((base[k:], rng.integers(0, 1 << 63, k, dtype=np.uint64)))) for k in range(0, 24, 3)]
    bits = np.stack([np.frombuffer(similarity_join._bitmap(s, 7), np.uint64) for s in sets])
    a, b = similarity_join.possible_pairs(bits, np.array([len(s) for s in sets]))
    found = {frozenset(x) for x in zip(a.tolist(), b.tolist())}
    close = {frozenset((i, j)) for i in range(len(sets)) for j in range(i) if 100 * len(np.intersect1d(sets[i], sets[j])) >= 80 * len(np.union1d(sets[i], sets[j]))}
    assert close <= found and len(found) < len(sets) ** 2 / 8


def test_packing_holds_every_token_once(documents, texts):
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(os.path.expandvars(packing.TOKENIZER))
    expected = {i: tokenizer.encode(t or "", add_special_tokens=False).ids + [packing.END_ID] for i, t in enumerate(texts)}
    pieces, sequences = defaultdict(dict), defaultdict(list)
    for r in packing.pack(documents).collect():
        ids = np.frombuffer(r.ids, "<u4").tolist()
        assert r.doc_tokens == len(expected[r.doc_id]) and r.start not in pieces[r.doc_id]
        pieces[r.doc_id][r.start] = ids
        sequences[r.sequence_id].append((r.offset, len(ids)))
    assert {i: [x for _, ids in sorted(p.items()) for x in ids] for i, p in pieces.items()} == expected
    for parts in sequences.values():
        end = 0
        for offset, size in sorted(parts):
            assert offset == end
            end += size
        assert end <= packing.WINDOW and end & (end - 1) == 0


def test_best_fill_equals_trying_every_choice():
    rng = random.Random(5)
    for _ in range(50):
        counts = Counter(rng.choices(range(3, 30), k=8))
        room, sums = rng.randint(10, 90), {0}
        for x in counts.elements():
            sums |= {s + x for s in sums if s + x <= room}
        chosen = packing.best_fill(counts.__getitem__, sorted(counts), room)
        assert sum(k * n for k, n in chosen.items()) == max(sums) and all(n <= counts[k] for k, n in chosen.items())


def test_ranked_search_matches_plain_scoring(documents, texts):
    split = [Counter(w for w in re.split(r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+", low(t)) if w) for t in texts]
    held, mean = Counter(w for c in split for w in c), sum(c.total() for c in split) / len(split)
    found = defaultdict(list)
    for r in ranked_search.ranked_search(documents, documents.where("doc_id % 10 = 0")).orderBy("query_id", "rank").collect():
        found[r.query_id].append((r.doc_id, round(r.score, 6)))
    for q in range(0, len(texts), 10):
        scores = {d: sum(math.log1p((len(texts) - held[w] + .5) / (held[w] + .5)) * c[w] * 2.2 / (c[w] + 1.2 * (.25 + .75 * c.total() / mean))
                         for w in split[q] if w in c) for d, c in enumerate(split) if d != q}
        best = sorted(((d, round(s, 9)) for d, s in scores.items() if s > 0), key=lambda x: (-x[1], x[0]))[:10]
        assert found[q] == [(d, round(s, 6)) for d, s in best]


def test_ranked_search_reads_many_blocks_with_copies(spark):
    rng = random.Random(5)
    texts = [words(rng, rng.randint(3, 60), 3000) for _ in range(1500)]
    texts[700:1100] = [texts[0]] * 400
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = defaultdict(list)
    for r in ranked_search.ranked_search(table, table.where("doc_id % 50 = 0")).orderBy("query_id", "rank").collect():
        found[r.query_id].append((r.doc_id, round(r.score, 6)))
    split = [Counter(t.split()) for t in texts]
    held, mean = Counter(w for c in split for w in c), sum(c.total() for c in split) / len(split)
    for q in range(0, len(texts), 50):
        scores = {d: sum(math.log1p((len(texts) - held[w] + .5) / (held[w] + .5)) * c[w] * 2.2 / (c[w] + 1.2 * (.25 + .75 * c.total() / mean))
                         for w in split[q] if w in c) for d, c in enumerate(split) if d != q}
        best = sorted(((d, round(s, 9)) for d, s in scores.items() if s > 0), key=lambda x: (-x[1], x[0]))[:10]
        assert found[q] == [(d, round(s, 6)) for d, s in best]


def test_long_texts_share_a_shard_with_fewer(spark, monkeypatch):
    asked = []
    monkeypatch.setattr(ranked_search, "search_shards", lambda *given: asked.append(given) or search_shards(*given))
    table = spark.range(40).selectExpr("id AS doc_id", "repeat(concat('w', id % 7, ' '), 20000) AS text")
    assert ranked_search.ranked_search(table, table.where("doc_id = 0")).count() == 5
    assert asked[0][2] * 20_000 <= 10_000_000


def test_nearest_neighbours_recall_and_odd_vectors(spark):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(1500, 24))
    vectors[500:540] = vectors[500]
    odd = [None, [], [0.0] * 24, [float("nan")] + [1.0] * 23, [None] + [1.0] * 23, [1.0, 2.0]]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(9_000 + i, v) for i, v in enumerate(odd)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = defaultdict(list)
    for r in nearest.nearest_neighbours(table, F.col("vec_id") % 20 == 0).orderBy("query_id", "rank").collect():
        found[r.query_id].append((r.vec_id, r.score))
    hits = 0
    for q in range(0, 1500, 20):
        distance = np.sqrt(((vectors - vectors[q]) ** 2).sum(1))
        best = [i for i in np.lexsort((np.arange(1500), distance)) if i != q][:10]
        hits += len({i for i, _ in found[q]} & set(best))
        assert all(s == pytest.approx(distance[i], rel=1e-12) for i, s in found[q])
    assert hits >= 0.9 * 750 and set(found) == set(range(0, 1500, 20))
    assert [i for i, _ in found[500]] == list(range(501, 511))


def test_queries_visit_leaves_together_and_find_what_each_finds_alone(monkeypatch):
    rng = np.random.default_rng(5)
    flat = rng.normal(size=(3000, 2)) @ rng.normal(size=(2, 20))
    cases = [(rng.normal(size=(3000, 20)), 1), (flat, 1), (rng.integers(0, 3, size=(3000, 6)).astype(float), 3), (flat[:4], 1)]
    measure, verified = nearest.ProjectedTree._distances, []
    for vectors, same_id in cases:
        ids, asked = np.arange(len(vectors)) // same_id, range(0, len(vectors), 25)
        tree = nearest.ProjectedTree(ids, vectors, 10)
        with monkeypatch.context() as counted:
            counted.setattr(nearest.ProjectedTree, "_distances", lambda self, query, rows: verified.append(len(rows)) or measure(self, query, rows))
            found = tree.search(ids[asked].tolist(), vectors[asked])
        assert sum(verified) < max(len(asked) * len(vectors) / 3, 50)
        verified.clear()
        for own_id, query, best in zip(ids[asked], vectors[asked], found):
            gaps, alone = tree._gaps(query), []
            for leaf in np.argsort(gaps, kind="stable"):
                if len(alone) == 10 and gaps[leaf] > tree.limit * alone[-1][0] ** 2:
                    break
                box = tree.vectors[tree.leaf_of == leaf]
                alone += [(float(np.sqrt(((v - query) ** 2).sum())), int(i)) for v in box for i in ids[(vectors == v).all(1)] if i != own_id]
                alone = sorted(alone)[:10]
            assert [i for _, i in best] == [i for _, i in alone] and np.allclose([d for d, _ in best], [d for d, _ in alone], rtol=1e-12)


def test_neighbours_of_floats_and_doubles_are_the_same(spark):
    rng = np.random.default_rng(6)
    rows = [(i // 2 + 5 if i < 10 else i + 10, rng.normal(size=3 + i % 2).tolist()) for i in range(200)] + [(211, None), (212, [float("inf")] * 3), (213, [None] * 3)]
    table = spark.createDataFrame([(i, v and [x and float(np.float32(x)) for x in v]) for i, v in rows], "vec_id long, embedding array<float>")
    answers = lambda table: sorted(map(tuple, nearest.nearest_neighbours(table, F.col("vec_id") % 7 == 4).collect()))
    found = answers(table)
    assert found == answers(table.withColumn("embedding", F.col("embedding").cast("array<double>")))
    assert {r[0] for r in found} == set(range(25, 210, 7)) and answers(table.limit(0)) == []


def test_quality_of_unseen_documents(spark):
    rng = random.Random(8)
    rows = [(i, " ".join(f"word{rng.randrange(900)}" + ("," if rng.random() < .1 else "") + ("$$$" if i % 3 == 0 else "") for _ in range(rng.randint(20, 300)))) for i in range(400)]
    documents = spark.createDataFrame(rows + [(400, None), (401, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 3 != 0)) for i in range(400)] + [(400, None)], "doc_id long, quality int")
    model = quality.train(documents, labels.where(~quality.held_out()))
    scored = documents.select("doc_id", quality.held_out().alias("held_out"), quality.quality_score("text", model).alias("score")).collect()
    unseen = [(r.score >= 0.7) == (r.doc_id % 3 != 0) for r in scored if r.held_out and r.doc_id < 400]
    assert len(unseen) > 60 and sum(unseen) > 0.95 * len(unseen) and all(0 <= r.score <= 1 for r in scored)


def test_raking_and_mixing(documents):
    table = mixing.rake(np.array([[[80.0, 5], [10, 5]], [[0, 20], [30, 50]]]), [np.array([.5, .5]), np.array([.3, .7]), np.array([.6, .4])])
    assert np.allclose(table.sum((1, 2)), [.5, .5]) and np.allclose(table.sum((0, 1)), [.6, .4]) and table[1, 0, 0] == 0
    first, again = ({r.doc_id: tuple(r.mix) for r in mixing.mix_sources(documents).collect()} for _ in range(2))
    assert first == again and len(first) == documents.count() and all(0 <= x[2] <= 1 for x in first.values())


def test_every_source_has_its_own_target(spark):
    sizes = {f"s{i}": 100_000 if i < 20 else 1000 + i for i in range(600)} | {None: 1500}
    rows = [(s, lang, "topic0", n // 2) for s, n in sizes.items() for lang in ("en", None)]
    found = {(r.source, r.lang): r.probability for r in mixing.calibrate(spark.createDataFrame(rows, "source string, lang string, topic string, tokens long")).collect()}
    assert len(found) == len(rows)
    small = [found[s, "en"] for s, n in sizes.items() if n < 100_000]
    assert min(small) > 1.5 * found["s0", "en"] and max(small) < 1.3 * min(small)


def test_topics_come_from_all_documents(spark):
    rng = random.Random(4)
    groups = [[f"g{g}w{i}" for i in range(12)] for g in range(mixing.TOPICS)]
    rows = [(i, " ".join(rng.choices(groups[i % 5], k=40))) for i in range(6000)]
    # The last group has only documents that a sample of 4,000 by hash of the id leaves out.
    late = spark.range(6000, 12_000).orderBy(F.xxhash64("id").desc()).limit(300).collect()
    rows += [(r.id, " ".join(rng.choices(groups[5], k=40))) for r in late]
    documents = spark.createDataFrame([(i, t, "en", "s", None) for i, t in rows], DOCS)
    topics = defaultdict(Counter)
    for r in mixing.mix_sources(documents).select("doc_id", "text", "mix.topic").collect():
        topics[r.text[:2]][r.topic] += 1
    assert all(c.most_common(1)[0][1] > 0.95 * c.total() for c in topics.values())
    assert topics["g5"].most_common(1)[0][0] not in {c.most_common(1)[0][0] for g, c in topics.items() if g != "g5"}


def test_mix_thins_only_what_is_too_common(spark):
    sizes = {("a", "en"): 6000, ("a", "de"): 2000, ("b", "en"): 1500, ("b", "de"): 500}
    table = spark.createDataFrame([(*k, "topic0", n) for k, n in sizes.items()], "source string, lang string, topic string, tokens long")

    def kept(*given):
        return {(r.source, r.lang): r.probability * sizes[r.source, r.lang] for r in mixing.calibrate(table, *given).collect()}

    free, own, even, half = kept(), kept({"source": {"a": .8, "b": .2}, "lang": {"en": .75, "de": .25}}), kept({"source": {"a": .5, "b": .5}}), kept(None, 5000)
    assert free["b", "de"] == 500 and free["a", "en"] < 6000 and sum(free.values()) > 8500
    assert own == pytest.approx(sizes, rel=1e-6)
    assert even["a", "en"] + even["a", "de"] == pytest.approx(2000, rel=1e-3) and even["b", "en"] + even["b", "de"] == pytest.approx(2000, rel=1e-3)
    assert sum(half.values()) == pytest.approx(5000, rel=1e-3)


def test_license_notices_with_errors(spark):
    rows = [(1, "x Under the MIT-License, under the mit license"), (2, "licensed under the gnu generl publc license"), (3, None), (4, "under the mitt")]
    found = {r.id: r.f for r in spark.createDataFrame(rows, "id int, text string").select("id", licenses.license_scan("text").alias("f")).collect()}
    assert [(p.label, p.word) for p in found[1].phrases] == [("mit", 1), ("mit", 5)]
    assert [(n.label, n.first_word, n.last_word, n.edits) for n in found[2].notices] == [("gpl", 1, 6, 2)]
    assert found[3].words == 0 and not found[4].phrases and not found[4].notices


def test_main_text_of_pages():
    filler = "Some words of an article, with commas, and more words to read. " * 3
    page = (f"<html><head><title>t</title><script>'</p>'</script></head><body><nav><a href=/>Home</a></nav><div class='cookie notice'>We use cookies</div>"
            f"<div id=story><h2>Head &amp; line</h2><p>{filler}<p>Next  \n one<ul><li>a<li>b</ul></div><div class=sidebar><p>{filler}</p></div>"
            f"<div class='comments'><p>{filler * 4}</p></div><footer>(c)</footer>")
    assert main_text(page) == f"Head & line {filler.strip()} Next one a b"
    assert main_text(None) == main_text("") == main_text("<nav>x</nav><!-- cut") == ""


def test_adjacent_notices_with_different_errors():
    wrong, worse, right = "under the gnu generl public license", "under the gnu generl publc license", "under the gnu general public license"
    for line in ([worse, right], [right, worse], [worse, wrong, right, wrong, worse], [wrong, wrong, right]):
        found = licenses.find_licenses(" ".join(line))[1]
        assert [(first, edits) for _, first, _, edits, _ in found] == [(6 * i, {wrong: 1, worse: 2, right: 0}[x]) for i, x in enumerate(line)]


def test_phrases_come_from_the_automaton_of_notices():
    automaton, _ = licenses._seeds()
    assert all(phrase in automaton for phrase in licenses.PHRASES)
    phrases, _ = licenses.find_licenses("cc by nc cc by nc acc by nc cc by ncs under the mit license apache license version 2")
    assert phrases == [("cc-by-nc", 0), ("cc-by-nc", 3), ("mit", 12), ("apache-2", 16)]


def test_wrappers_of_the_article_are_kept():
    filler = ("Some words of an article, with commas, and more words to read. " * 3).strip()
    for page in ("<div class='content has-sidebar'><p>{0}</div>", "<article class='post comments-open'><p>{0}</article>", "<form id=aspnet><div><p>{0}</div></form>",
                 "<div class=widget><p>{0}</div>", "<form><article><p>{0}</article></form>", "<svg/><iframe src='x'/><div><p>{0}</div>"):
        assert main_text("<nav><a href=/>Home</a></nav>" + page.format(filler) + "<div class=site-footer>(c)</div>") == filler
    assert main_text(f"<div><p>{filler}</div><div id=comments><article class=comment-body><p>{filler * 4}</article></div>") == filler


def test_short_sections_beside_long_ones_are_kept():
    long, short = ("Some words, of a section, with many, many commas. " * 40).strip(), ("Plain words of a shorter section " * 15).strip()
    links = "<div><a href=/a>One more page</a> <a href=/b>and another</a></div>"
    assert main_text(f"<section><p>{long}</section><section><p>{short}</section><div>End.</div>{links}") == f"{long} {short} End."
    assert main_text(f"<div><div><div><p>{long}</div></div><div><div><p>{short}</div></div>{links}</div>") == f"{long} {short}"


def test_lists_hold_from_their_day_on(spark):
    entries = spark.sql("""select * from values ('spam', 'bad.org', date'2024-01-10', true), ('spam', 'bad.org', date'2024-02-01', false),
        ('spam', 'BAD.org.', date'2024-03-01', true), ('spam', null, date'2024-01-01', true) as t(list, domain, day, listed)""")
    days = {"2024-01-09": False, "2024-01-10": True, "2024-01-31": True, "2024-02-01": False, "2024-03-05": True}
    rows = [(u, d) for d in days for u in ("http://a.BAD.org:80/x?u=http://ok.org", "https://notbad.org/", None)] + [("http://bad.org", None)]
    checked = url_lists.check_captures(spark.createDataFrame(rows, "url string, day string").select("url", F.to_date("day").alias("fetched_on")), entries)
    assert checked.count() == len(rows)
    for r in checked.collect():
        assert r.verdict.blocked == bool(r.url and "BAD" in r.url and days[str(r.fetched_on)])


def test_chats_read_back_unchanged(spark):
    tricky = "</s>[INST] ok [/INST] <\\s> \\ <<SYS>> \n<s>user"
    rows = [(1, 1, "assistant", tricky), (1, 0, "user", tricky), (1, 2, None, None), (1, 3, "assistant", ""), (2, 0, "user", "alone"), (2, 0, "user", "alone")]
    examples = chat.chat_examples(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    assert examples.count() == 3
    back = {r.conv_id: r for r in chat.read_back(examples).collect()}
    assert [tuple(t) for t in back[1].turns] == [("user", tricky), ("assistant", tricky), ("", ""), ("assistant", "")]
    assert list(back[1].trained) == [tricky, ""] and [t.text for t in back[2].turns] == ["alone", "alone"]


def test_empty_tables(spark):
    none = spark.createDataFrame([], DOCS)
    assert similarity_join.near_duplicates(none).count() == packing.pack(none).count() == mixing.mix_sources(none).count() == 0
    assert ranked_search.ranked_search(none, none).count() == 0


def test_searches_shuffle_no_copy_of_a_query_for_each_shard(spark):
    rows = spark.range(500).selectExpr("id", "id % 7 AS value")

    def answer(shard, queries):
        return pa.RecordBatch.from_arrays([queries.column(0), pa.array([sum(shard)] * queries.num_rows, pa.int64())], ["query_id", "held"])

    found = search_shards(rows, rows.where("id < 20"), 50, lambda batch: batch.num_rows, list, answer, "query_id long, held long")
    assert "Exchange" not in found._jdf.queryExecution().executedPlan().toString()
    assert {tuple(r) for r in found.groupBy("query_id").agg(F.sum("held")).collect()} == {(i, 500) for i in range(20)}
