import math
import random
import re
from collections import Counter

import numpy as np

from tablewise.llm.lexical_search import BENCHMARK_SEARCH_SQL, benchmark_search_query, best_rows, search_documents
from tests.oracle import assert_same

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))


def by_hand(docs, items, k):
    counted = [(d[0], Counter(terms(d[1]))) for d in docs]
    n_docs, n_terms = sum(1 for _, c in counted if c), sum(c.total() for _, c in counted)
    holding = Counter(t for _, c in counted for t in c)
    wanted = {}
    for item, text, *_ in items:
        wanted.setdefault(item, set()).update(terms(text))
    out = []
    for item, own in wanted.items():
        scores = []
        for doc_id, c in counted:
            m = 10 + 90 * c.total() * n_docs // max(n_terms, 1)
            score = sum(
                math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t in own if c[t]
            )
            if score > 0:
                scores.append((-score, doc_id is None, doc_id))
        out += [(item, r + 1, doc_id, -s) for r, (s, _, doc_id) in enumerate(sorted(scores, key=lambda x: x[:2] + (x[2] or 0,))[:k])]
    return sorted(out, key=str)


def made(spark, docs, items, **options):
    d = spark.createDataFrame(docs, "doc_id long, text string, score int").repartition(5)
    found = search_documents(d, spark.createDataFrame(items, "item_id string, text string, item int"), **options)
    return sorted((tuple(r) for r in found.collect()), key=str)


def test_ranking_equals_scoring_every_document(spark):
    pick = random.Random(2)
    words = [f"w{i}" for i in range(150)] + ["É", "日本", "W1", "w2_w3", "the"]
    text = lambda n: " ".join(pick.choices(words, weights=[1 / (i + 1) for i in range(len(words))], k=n))
    docs = [(i, text(pick.randint(1, 60)), 1) for i in range(600)]
    docs += [(1000 + i, docs[5][1], 1) for i in range(40)] + [docs[7], docs[7]]
    docs += [(2000, None, 1), (2001, "", 1), (2002, "!?", 1), (None, "w9 w100", 1), (2003, "w3 w120 " * 30_000, 1)]
    items = [(str(i), text(pick.randint(1, 90)), 1) for i in range(30)]
    items += [("long", " ".join(words), 1), ("none", None, 1), ("empty", "", 1), ("unknown", "zzz", 1), ("0", "w77", 1), (None, "w9", 1), items[3]]
    want = by_hand(docs, items, 10)
    assert len(want) > 250
    assert made(spark, docs, items) == want
    assert made(spark, docs, items, block_terms=100) == want
    assert made(spark, docs, items, k=3) == by_hand(docs, items, 3)


def test_groups_below_the_last_place_are_not_scored():
    # One row holds both terms, a thousand hold the weak one alone.
    bit, row = np.array([0, 1] + [1] * 1000), np.array([0, 0, *range(1, 1001)])
    score = np.array([100, 5] + [5] * 1000)
    assert [x.tolist() for x in best_rows(bit, row, score, 1, 1)] == [[0], [105]]


def test_empty_tables(spark):
    assert made(spark, [], [("a", "b", 1)]) == []
    assert made(spark, [(1, "b", 1)], []) == []


def test_benchmark_search_equals_its_sql(spark, sf001):
    assert_same(benchmark_search_query(spark, sf001), BENCHMARK_SEARCH_SQL, sf001)
