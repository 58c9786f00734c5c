"""Keys, dependencies, components and city spellings against brute force. All rows and names are made up for the tests."""

import random
import unicodedata
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from bazaar.operators import components, spellings, staging
from bazaar.plans import profiles
from bazaar.schemas import RAW_CUSTOMERS
from conftest import DATA_DIR, rows_of


def smallest_rules(rows, columns):
    """Every rule over distinct rows, by trying all column sets."""
    rows, found = set(rows), {}
    for size in range(len(columns) + 1):
        for c in combinations(range(len(columns)), size):
            groups = defaultdict(list)
            for r in rows:
                groups[tuple(r[i] for i in c)].append(r)
            for t in ["*", *columns]:
                at = columns.index(t) if t != "*" else None
                name = ",".join(columns[i] for i in c)
                if at in c or any(t == other and set(x) <= set(c) for x, other in found.values()):
                    continue
                kept = sum(1 if t == "*" else Counter(r[at] for r in g).most_common(1)[0][1] for g in groups.values())
                if (len(rows) - kept) * 1000 <= len(rows):
                    found[name, t, len(rows) - kept] = (c, t)
    return set(found)


def test_rules_of_the_raw_tables(spark, sf0001):
    found = {(r["table_name"], r["determinant"], r["dependent"]) for r in rows_of(profiles.key_and_dependency_finder(spark, sf0001))}
    assert {("raw_orders", "order_id", "*"), ("raw_customers", "customer_id", "*")} <= found


def test_components_of_chains_stars_and_loops(spark):
    rng = random.Random(1)
    edges = [(i, i + 1) for i in range(40)] + [(100, 100 + i) for i in range(3000)] + [(5000 + rng.randrange(300), 5000 + rng.randrange(300)) for _ in range(200)] + [(9000, 9000)]
    root = {x: x for e in edges if e[0] != e[1] for x in e}
    for _ in range(60):
        for a, b in edges:
            if a != b:
                root[a] = root[b] = min(root[a], root[b])
    found = components.components(spark.createDataFrame(edges, "a long, b long"))
    assert {r.node: r.root for r in found.collect()} == root and found.count() == len(root)


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or len(a) < 5:
        return False
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[i + 1:] == b[i + 1:] if len(a) == len(b) else a[i:] == b[i + 1:]


def standard_names(rows):
    """Groups found by comparing all pairs of spellings."""
    counts = Counter((state, city) for state, city in rows if city not in (None, "", "none"))
    plain = {k: "".join(c for c in unicodedata.normalize("NFD", k[1]) if unicodedata.category(c)[0] == "L" or unicodedata.category(c) == "Nd") for k in counts}
    root = {k: k for k in counts}

    def top(k):
        while root[k] != k:
            k = root[k]
        return k

    for a, b in combinations(counts, 2):
        if a[0] == b[0] and (plain[a] == plain[b] or one_edit(plain[a], plain[b])):
            root[top(a)] = top(b)
    groups = defaultdict(list)
    for k in counts:
        groups[top(k)].append(k)
    best = {g: min(ks, key=lambda k: (-counts[k], k[1]))[1] for g, ks in groups.items()}
    return {(*k, best[top(k)], n) for k, n in counts.items()}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_city_groups_match_all_pairs(spark, folder):
    path = f"{DATA_DIR}/{folder}"
    rows = [(r["customer_state"], r["customer_city"]) for r in rows_of(staging.stg_customers(spark.read.parquet(f"{path}/raw_customers.parquet")))]
    assert {tuple(r.values()) for r in rows_of(profiles.city_spelling_groups(spark, path))} == standard_names(rows)


def test_spellings_that_touch_through_others_share_a_name(spark):
    rng = random.Random(7)
    cities = ["sao paulo", "s\u00e3o paulo", "sa\u0303o paulo", "saopaul", "saopau", "sao-paulo", "lins", "lima", "---", "...", "x" * 3000, "x" * 3001, "none", "", None, "abcde", "abcdf", "bbcdf"]
    cities += ["".join(rng.choices("ab", k=rng.randint(4, 7))) for _ in range(60)]
    rows = [(state, city) for city in cities for state in ("SP", None, "") for _ in range(rng.randint(1, 3))]
    customers = spark.createDataFrame([(str(i), "p", 1, city, state) for i, (state, city) in enumerate(rows)], RAW_CUSTOMERS)
    assert {tuple(r) for r in spellings.city_spelling_groups(staging.stg_customers(customers)).collect()} == standard_names(rows)
