import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablewise.functions.columns import to_number
from tablewise.plans import subscribers as sub
from tests.oracle import assert_same, duck

CASES = [
    (sub.churn_total_charges_query, sub.CHURN_TOTAL_CHARGES_SQL),
    (sub.churn_category_counts_query, sub.CHURN_CATEGORY_COUNTS_SQL),
    (sub.churn_label_encode_query, sub.CHURN_LABEL_ENCODE_SQL),
    (sub.churn_density_query, sub.CHURN_DENSITY_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_subscriber_queries_match_reference_sql(spark, sf001, query, sql):
    assert_same(query(spark, sf001), sql, sf001, rel=1e-6)


def _brute_neighbors(pts, ids, k, pool=None):
    pool = np.arange(len(ids)) if pool is None else pool
    out = {}
    for i in range(len(ids)):
        cand = [j for j in pool if j != i]
        d = np.sqrt(((pts[cand] - pts[i]) ** 2).sum(axis=1))
        order = sorted(range(len(cand)), key=lambda t: (d[t], ids[cand[t]]))[:k]
        out[ids[i]] = [cand[t] for t in order]
    return out


def test_edited_neighbors_match_brute_force(spark, sf001):
    df = duck("SELECT customerID, CAST(tenure AS DOUBLE) AS tenure, MonthlyCharges, CAST(SeniorCitizen AS DOUBLE) AS SeniorCitizen, Churn FROM subscribers", sf001)
    pts = df[["tenure", "MonthlyCharges", "SeniorCitizen"]].to_numpy()
    ids = list(df.customerID)
    nn = _brute_neighbors(pts, ids, 3)
    want = {ids[i] for i in range(len(ids)) if all(df.Churn[j] == df.Churn[i] for j in nn[ids[i]])}
    got = {r["customerID"] for r in sub.churn_edited_neighbors_query(spark, sf001).collect()}
    assert got == want


def test_new_points_lie_between_near_neighbours(spark, sf001):
    out = sub.churn_smote_query(spark, sf001).toPandas()
    old, new = (out[out.origin == x] for x in ("original", "synthetic"))
    few = old[old.Churn == old.Churn.value_counts().idxmin()]
    pts, ids = few[sub.NEIGHBOR_FEATURES].to_numpy(), list(few.customerID)
    pairs = [(i, q) for i, near in enumerate(_brute_neighbors(pts, ids, 5).values()) for q in near]
    p, way = pts[[i for i, _ in pairs]], pts[[j for _, j in pairs]] - pts[[i for i, _ in pairs]]
    length = np.maximum((way**2).sum(1), 1e-300)
    for x in new[sub.NEIGHBOR_FEATURES].to_numpy():
        u = np.clip(((x - p) * way).sum(1) / length, 0, 1)
        assert np.abs(p + u[:, None] * way - x).max(1).min() < 1e-9


def test_smote_evens_the_classes_repeatably(spark, sf001):
    out = sub.churn_smote_query(spark, sf001).toPandas()
    orig = out[out.origin == "original"]
    synth = out[out.origin == "synthetic"]
    counts = orig.Churn.value_counts()
    assert len(orig) == len(duck("SELECT 1 FROM subscribers", sf001))
    assert len(synth) == counts.max() - counts.min()
    assert (out.Churn.value_counts().max() == out.Churn.value_counts().min())
    assert synth.customerID.isna().all()
    again = sub.churn_smote_query(spark, sf001).toPandas()
    assert sorted(map(tuple, synth[["tenure", "MonthlyCharges"]].round(9).values.tolist())) == sorted(
        map(tuple, again[again.origin == "synthetic"][["tenure", "MonthlyCharges"]].round(9).values.tolist())
    )


def test_train_test_split_nested_and_exact(spark, sf001):
    s = sub.train_test_split_query(spark, sf001).toPandas()
    n = len(s) // 2
    ceil = set(s[(s.rounding == "ceil") & s.is_test].customerID)
    floor = set(s[(s.rounding == "floor") & s.is_test].customerID)
    assert len(ceil) == math.ceil(0.2 * n) and len(floor) == math.floor(0.2 * n) and floor <= ceil


def test_churn_study_reports(spark, sf001):
    rep = sub.churn_study_query(spark, sf001).toPandas()
    assert set(rep.variant) == {"plain", "rebalanced"}
    assert set(rep["class"]) == {"0", "1", "accuracy", "macro avg", "weighted avg"}
    plain = rep[(rep.variant == "plain")].set_index("class")
    majority = max(plain.loc["0", "support"], plain.loc["1", "support"]) / plain.loc["accuracy", "support"]
    assert plain.loc["accuracy", "precision"] >= majority - 0.01


def test_churn_probabilities_are_leaf_shares_of_the_saved_tree(spark, sf001):
    subscribers = sub.load_subscribers(spark, sf001)
    scores = sub.churn_scoring_query(spark, sf001).toPandas()
    assert sorted(scores.customerID) == sorted(r[0] for r in subscribers.select("customerID").collect())
    assert scores.churn_probability.between(0, 1).all() and scores.churn_probability.nunique() <= 64
    means = scores.groupby("Churn").churn_probability.mean()
    assert means["Yes"] > means["No"]
    # Among the rows that the tree was fitted on, each leaf's share is the share of churned rows.
    split = sub.train_test_split(subscribers, ["customerID"], 0.2, sub.SEED).select("customerID", "is_test").toPandas()
    train = scores.merge(split[~split.is_test], on="customerID")
    shares = (train.Churn == "Yes").groupby(train.churn_probability).mean()
    assert np.allclose(shares.index, shares.values)
    # A level that no training row has, made up for the test.
    odd = subscribers.limit(5).withColumn("Contract", F.lit("ten years"))
    assert sub.score_churn(sub.saved_churn_tree(spark, sf001, "plain"), odd).where("churn_probability IS NOT NULL").count() == 5


def test_tree_importance_covers_every_feature(spark, sf001):
    made = sub.churn_tree_importance_query(spark, sf001).toPandas()
    levels = duck("SELECT DISTINCT 'Contract_' || Contract AS f FROM subscribers", sf001).f
    features = {v: set(rows.feature) for v, rows in made.groupby("variant")}
    assert features["plain"] == features["rebalanced"] and {*sub.TREE_NUMBERS, *levels} <= features["plain"]
    for _, rows in made.groupby("variant"):
        assert math.isclose(rows.importance.sum(), 1) and (rows.importance >= 0).all() and (rows.importance > 0).sum() <= 63
        order = rows.sort_values(["importance", "feature"], ascending=[False, True])
        assert list(order["rank"]) == list(range(1, len(rows) + 1))


def test_amount_text_must_be_a_decimal_number(spark):
    texts = [" 12.5 ", "-3", "1e3", ".5", "12d", "1f", "NaN", "Infinity", "0x1p3", "", " "]
    made = spark.createDataFrame([(t,) for t in texts], "t string").select(to_number(F.col("t"))).collect()
    assert [r[0] for r in made] == [12.5, -3.0, 1000.0, 0.5] + [None] * 7


def test_rebalancing_accepts_balanced_classes(spark):
    rows = [(f"c{i}", float(i), float(i % 7), float(i % 3), "Yes" if i < 10 else "No") for i in range(20)]
    points = spark.createDataFrame(rows, ["customerID", *sub.NEIGHBOR_FEATURES, "Churn"])
    assert {r["origin"] for r in sub.smote_enn(points).collect()} <= {"original"}


def test_label_codes_of_many_values_are_dealt_over_tasks(spark):
    rows = [(f"c{i}", f"{i * 7919 % 5000}.5", "Yes" if i % 3 else "No") for i in range(5000)]
    df = spark.createDataFrame(rows, "customerID string, TotalCharges string, Churn string")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        made = sub.label_codes(df).withColumn("task", F.spark_partition_id()).toPandas()
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    for place, name in ((1, "TotalCharges"), (2, "Churn")):
        codes = made[made.column_name == name].set_index("value")["code"].to_dict()
        assert codes == {value: i for i, value in enumerate(sorted({r[place] for r in rows}))}
    assert made[made.column_name == "TotalCharges"].task.nunique() > 1
