import math

import numpy as np
from pyspark.sql import functions as F

from tablewise.llm import hard_negatives
from tablewise.llm.hard_negatives import Rows, mine_hard_negatives, search

SCHEMA = "vec_id long, label int, embedding array<double>, score int"


def mined(df):
    made = mine_hard_negatives(df, F.col("vec_id") % 10 == 0)
    return sorted(tuple(r) for r in made.collect())


def by_hand(rows):
    good = {r[0]: r for r in rows if r[1] is not None and r[2] is not None and all(x is not None and math.isfinite(x) for x in r[2])}
    whole = {i: [math.floor(256 * x) for x in r[2]] for i, r in good.items()}
    out = []
    for a in (i for i in good if i % 10 == 0):
        score = {i: sum(x * y for x, y in zip(whole[a], whole[i])) for i in good if i != a}
        ranked = sorted(score, key=lambda i: (-score[i], i))
        for p in [i for i in ranked if good[i][1] == good[a][1]][:5]:
            fit = [i for i in ranked if good[i][1] != good[a][1] and 30 * score[p] <= 100 * score[i] <= 90 * score[p]]
            out += [(a, p, n + 1, i, score[p], score[i]) for n, i in enumerate(fit[:10])]
    return sorted(out)


def test_negatives_equal_those_of_all_pairs(spark, monkeypatch):
    pick = np.random.default_rng(3)
    centers = pick.normal(size=(4, 6))
    rows = [(i, int(pick.integers(4)), (centers[pick.integers(4)] + pick.normal(size=6) * 0.4).round(1).tolist(), 0) for i in range(300)]
    # Copies of one vector, and of one id.
    rows += [(300 + i, i % 2, rows[10][2], 0) for i in range(60)] + [rows[20], rows[21], rows[21]]
    rows += [(400, None, [1.0] * 6, 0), (410, 1, None, 0), (420, 1, [None] * 6, 0), (430, 1, [float("nan")] * 6, 0), (440, 2, [float("inf")] * 6, 0)]
    rows += [(450, 2, [], 0), (460, 2, [1.0], 0), (470, 9, [1.0] * 6, 0), (480, 3, [0.0] * 6, 0)]
    want = by_hand(rows)
    assert len(want) > 500
    df = spark.createDataFrame(rows, SCHEMA)
    assert mined(df) == want
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", 64)
    monkeypatch.setattr(hard_negatives, "ANCHOR_ROWS", 10)
    monkeypatch.setattr(hard_negatives, "BATCH_ANCHORS", 3)
    assert mined(df) == want


def test_search_stops_before_it_has_read_all(monkeypatch):
    pick = np.random.default_rng(4)
    block = Rows(np.arange(20_000), np.zeros(20_000), np.floor(pick.normal(size=(20_000, 3)) * 256))
    asked = Rows(np.array([-1]), np.zeros(1), np.array([[300.0, -20.0, 0.0]]))
    scored = []
    plain = hard_negatives.scores_of
    monkeypatch.setattr(hard_negatives, "scores_of", lambda v, a: (scored.append(len(v)), plain(v, a))[1])
    best = search(block, asked, np.full((1, 1), hard_negatives.LEAST), np.full((1, 1), hard_negatives.MOST), True, 5)
    score = (block.vectors @ asked.vectors[0]).astype(int)
    assert best[:, 2].tolist() == np.lexsort((block.ids, -score))[:5].tolist()
    assert sum(scored) < 5_000


def test_large_components_and_empty_tables(spark):
    rows = [(i, i % 3 % 2, [1e300, -1e300, 1.0]) for i in range(12)]
    made = mine_hard_negatives(spark.createDataFrame(rows, "vec_id long, label int, embedding array<double>"), F.col("vec_id") == 0)
    assert made.count() == 0
    assert mined(spark.createDataFrame([], SCHEMA)) == []
