"""Operator tests on small tables built here, including odd rows: NULL keys, exact
repeats, a location repeated by a third of all rows, constant columns."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablewise.functions.columns import argmax_name, round_half_even, to_number, truncate_to_label
from tablewise.operators import features as fx
from tablewise.operators import neighbors
from tablewise.operators.models import training_rows, training_tasks
from tablewise.operators.neighbors import nearest_neighbors
from tablewise.operators.relational import dedupe_first, full_join_dimension
from tablewise.operators.split import (
    contiguous_fold,
    row_index,
    stratified_quotas,
    stratified_split,
    train_test_split,
)
from tablewise.sources.tables import MissingColumnsError, align_schema, require_columns


def test_exact_split_sizes_and_partition_independence(spark):
    df = spark.createDataFrame([(i, f"k{i % 7}") for i in range(1013)], "id bigint, g string")
    a = {r["id"]: r["is_test"] for r in train_test_split(df, ["id"], 0.2, 7).collect()}
    b = {r["id"]: r["is_test"] for r in train_test_split(df.repartition(13), ["id"], 0.2, 7).collect()}
    assert a == b and sum(a.values()) == math.ceil(0.2 * 1013)
    floor = {r["id"] for r in train_test_split(df, ["id"], 0.2, 7, "floor").collect() if r["is_test"]}
    assert len(floor) == math.floor(0.2 * 1013) and floor <= {k for k, v in a.items() if v}


def test_split_of_repeated_rows_keeps_exact_count(spark):
    rows = [(1, "a")] * 300 + [(2, "b")] * 5 + [(None, None)] * 4
    df = spark.createDataFrame(rows, "x bigint, y string")
    out = train_test_split(df, ["x", "y"], 0.2, 1).toPandas()
    assert len(out) == 309 and out.is_test.sum() == math.ceil(0.2 * 309)


def test_stratified_quotas_largest_remainder():
    assert stratified_quotas({("a",): 471, ("b",): 35}, 0.2) == {("a",): 95, ("b",): 7}


def test_stratified_split_with_null_stratum(spark):
    rows = [(i, "x" if i % 3 else None) for i in range(100)]
    df = spark.createDataFrame(rows, "id bigint, s string")
    out = stratified_split(df, ["s"], ["id"], 0.2, 3).toPandas()
    assert out.is_test.sum() == 20
    assert out[out.s.isna()].is_test.sum() + out[out.s.notna()].is_test.sum() == 20


def test_row_index_dense_and_partition_independent(spark):
    ids = random.Random(5).sample(range(10**9), 2000)
    df = spark.createDataFrame([(i,) for i in ids], "id bigint")
    got = {r["id"]: r["row_index"] for r in row_index(df.repartition(9), "id").collect()}
    assert [got[i] for i in sorted(ids)] == list(range(2000))


def test_contiguous_folds_put_the_extra_rows_first(spark):
    df = spark.range(23).withColumn("f", contiguous_fold(F.col("id"), 23, 5))
    sizes = [r["count"] for r in df.groupBy("f").count().orderBy("f").collect()]
    assert sizes == [5, 5, 5, 4, 4]


def test_dedupe_keeps_smallest_id_and_null_equal(spark):
    df = spark.createDataFrame(
        [(3, "ham", "hi"), (1, "ham", "hi"), (2, None, None), (5, None, None), (4, "ham", "Hi")],
        "msg_id bigint, v1 string, v2 string",
    )
    got = sorted(r["msg_id"] for r in dedupe_first(df, ["v1", "v2"], "msg_id").collect())
    assert got == [1, 2, 4]


def test_full_join_with_dimension_keeps_both_sides(spark):
    facts = spark.createDataFrame([(1, 10.0), (1, 11.0), (9, 1.0)], "k bigint, v double")
    dim = spark.createDataFrame([(1, "a"), (2, "b")], "k bigint, name string")
    got = sorted((r["k"], r["v"], r["name"]) for r in full_join_dimension(facts, dim, "k").collect())
    assert got == [(1, 10.0, "a"), (1, 11.0, "a"), (2, None, "b"), (9, 1.0, None)]


def test_one_hot_drop_first_unseen_and_null(spark):
    train = spark.createDataFrame([("comp1",), ("No_main",), ("comp2",)], "m string")
    model = fx.OneHot(inputCols=["m"], dropFirst=True).fit(train)
    assert model.output_columns() == ["m_comp1", "m_comp2"]
    test = spark.createDataFrame([("comp2",), ("comp9",), (None,)], "m string")
    assert [tuple(r) for r in model.transform(test).collect()] == [(0, 1), (0, 0), (0, 0)]


def test_scalers_and_fills_on_edge_values(spark, scratch):
    df = spark.createDataFrame([(1.0, 5.0, "b"), (2.0, 5.0, "a"), (3.0, 5.0, "a"), (4.0, 5.0, "b"), (None, None, None)],
                               "x double, c double, s string")
    mm = fx.MinMaxColumns(inputCols=["x", "c"]).fit(df).transform(df).collect()
    assert [r["c"] for r in mm[:4]] == [0.0] * 4 and mm[4]["x"] is None and mm[0]["x"] == 0.0
    med = fx.FillValues(inputCols=["x"], strategy="median").fit(df)
    assert med.fills() == {"x": 2.5}
    mode = fx.FillValues(inputCols=["s"], strategy="mode").fit(df)
    assert mode.fills() == {"s": "a"}
    sd = fx.StandardColumns(inputCols=["x", "c"]).fit(df).transform(df).collect()
    assert abs(sd[0]["x"] - (1 - 2.5) / 1.118033988749895) < 1e-12 and sd[0]["c"] == 0.0
    from pyspark.ml import PipelineModel

    pm = PipelineModel(stages=[med, mode])
    pm.write().save(f"{scratch}/pipe")
    again = PipelineModel.load(f"{scratch}/pipe").transform(df).collect()
    assert again[4]["x"] == 2.5 and again[4]["s"] == "a"


def test_column_functions(spark):
    df = spark.createDataFrame([(0.5, " 29.85 "), (1.5, " "), (2.5, "x"), (-0.9, None), (0.9, " 12\t")], "v double, t string")
    out = df.select(round_half_even(F.col("v")).alias("r"), to_number(F.col("t")).alias("n"),
                    truncate_to_label(F.col("v"), ["setosa", "versicolor"], "virginica").alias("s")).collect()
    assert [r["r"] for r in out] == [0, 2, 2, -1, 1]
    assert [r["n"] for r in out] == [29.85, None, None, None, 12.0]
    assert [r["s"] for r in out] == ["setosa", "versicolor", "virginica", "setosa", "setosa"]
    arg = spark.createDataFrame([(1.0, 3.0, 3.0)], "a double, b double, c double").select(
        argmax_name(["a", "b", "c"], [F.col("a"), F.col("b"), F.col("c")]).alias("m")).collect()
    assert arg[0]["m"] == "b"


def test_require_columns_names_every_missing_one(spark):
    df = spark.createDataFrame([(1,)], "a bigint")
    with pytest.raises(MissingColumnsError) as err:
        require_columns(df, ["a", "b", "c"], "t")
    assert err.value.missing == ["b", "c"]
    assert align_schema(df, ["b", "a"]).columns == ["b", "a"]


def test_neighbors_exact_with_a_hot_location(spark):
    rng = np.random.default_rng(3)
    pts = [(f"p{i:04d}", float(x), float(y)) for i, (x, y) in enumerate(rng.integers(0, 50, size=(300, 2)))]
    pts += [(f"h{i:04d}", 7.0, 7.0) for i in range(150)]
    df = spark.createDataFrame(pts, "id string, x double, y double")
    got = {}
    for r in nearest_neighbors(df, "id", ["x", "y"], 3).collect():
        got.setdefault(r["id"], []).append((r["rank"], r["neighbor_id"]))
    arr = np.array([[p[1], p[2]] for p in pts])
    ids = [p[0] for p in pts]
    for i in range(len(pts)):
        d = np.sqrt(((arr - arr[i]) ** 2).sum(axis=1))
        order = sorted((j for j in range(len(pts)) if j != i), key=lambda j: (d[j], ids[j]))[:3]
        assert [n for _, n in sorted(got[ids[i]])] == [ids[j] for j in order]


@pytest.mark.parametrize("part_rows", [8192, 50])
def test_neighbors_over_forty_columns_equal_brute_force(spark, monkeypatch, part_rows):
    monkeypatch.setattr(neighbors, "PART_ROWS", part_rows)
    rng = np.random.default_rng(5)
    kinds = rng.integers(0, 2, size=(25, 38))
    points = np.hstack([kinds[rng.integers(0, 25, 700)], rng.integers(0, 40, (700, 1)), (rng.random((700, 1)) ** 4 * 5000).round(1)])
    points[600:] = points[0]
    names = [f"f.{i}" for i in range(40)]
    rows = [(f"p{i * 11 % 700:03d}", *map(float, p), i) for i, p in enumerate(points)] + [("gap", None, *[0.0] * 39, 0)]
    df = spark.createDataFrame(rows, "id string, " + ", ".join(f"`{n}` double" for n in names) + ", kept int")
    made = {}
    for r in nearest_neighbors(df, "id", names, 4, keep=["kept"]).collect():
        made.setdefault(r["id"], {})[r["rank"]] = (r["neighbor_id"], r["distance"], r["kept"])
    assert len(made) == 700
    for i, p in enumerate(points):
        away = np.zeros(700)
        for f in range(40):
            away += (points[:, f] - p[f]) ** 2
        away = np.sqrt(away)
        order = sorted((j for j in range(700) if j != i), key=lambda j: (away[j], rows[j][0]))[:4]
        assert [made[rows[i][0]][n] for n in range(1, 5)] == [(rows[j][0], away[j], j) for j in order]


def test_neighbors_of_few_rows(spark):
    rows = lambda n: spark.createDataFrame([(i, 1.0) for i in range(n)], "id long, x double")
    assert [nearest_neighbors(rows(n), "id", ["x"], 3).count() for n in (0, 1, 2, 5)] == [0, 0, 2, 15]



def test_exact_order_statistics_narrow_through_a_hot_value(spark):
    from tablewise.operators.quantiles import exact_quantiles, order_statistics

    rng = np.random.default_rng(9)
    vals = np.concatenate([rng.normal(size=12000), np.full(8000, 0.5), rng.integers(0, 3, size=4000)])
    df = spark.createDataFrame([(float(v), None) for v in vals] + [(None, None)], "x double, empty double")
    ranks = {0: [0, 5000, 11999, 12000, len(vals) - 1]}
    got = order_statistics(df, ["x"], ranks, final_rows=500)
    srt = np.sort(vals)
    assert all(got[(0, r)] == srt[r] for r in ranks[0])
    q = exact_quantiles(df, ["x", "empty"], [0.25, 0.5, 0.75])
    assert q["x"] == pytest.approx(list(np.quantile(vals, [0.25, 0.5, 0.75])), rel=1e-12)
    assert q["empty"] == [None, None, None]


def test_exact_quantiles_of_short_columns(spark):
    from tablewise.operators.quantiles import exact_quantiles

    rng = np.random.default_rng(5)
    columns = [[float(x) for x in rng.integers(-n, n, n)] for n in range(1, 30)] + [[math.inf, -math.inf, 1.0, 2.0, 3.0, math.nan]]
    rows = [tuple(c[i] if i < len(c) else None for c in columns) for i in range(30)]
    names = [f"c.{i}" for i in range(len(columns))]
    df = spark.createDataFrame(rows, ", ".join(f"`{n}` double" for n in names))
    made = exact_quantiles(df, names, [0.25, 0.5, 0.9])
    assert made[names[-1]][:2] == [1.0, 2.0]
    for name, values in zip(names[:-1], columns):
        assert made[name] == pytest.approx(list(np.quantile(values, [0.25, 0.5, 0.9])), rel=1e-12)


@pytest.mark.parametrize("heavy", [[1.0, 2.0], [1.0, 1.5, 2.0], [-math.inf, math.inf]])
def test_quantiles_of_a_few_heavy_values_rank_no_rows(spark, heavy):
    from tablewise.operators.quantiles import grouped_quantiles, order_statistics

    vals = np.sort(np.concatenate([np.repeat(heavy, 5000), np.linspace(1.1, 1.9, 50)]))
    df = spark.createDataFrame([("a", float(v)) for v in vals], "g string, x double")
    wanted = [0, 4999, 5000, 5025, 5049, 5050, len(vals) - 1]
    assert order_statistics(df, ["x"], {0: wanted}, final_rows=60) == {(0, r): vals[r] for r in wanted}
    q = grouped_quantiles(df, "g", "x", [0.0, 0.25, 1.0], final_rows=60).first()["q"]
    if all(map(math.isfinite, heavy)):
        assert q == pytest.approx(list(np.quantile(vals, [0.0, 0.25, 1.0])))


def test_grouped_quantiles_with_a_dominant_group(spark):
    from tablewise.operators.quantiles import grouped_quantiles

    rng = np.random.default_rng(4)
    big = rng.normal(size=6000)
    rows = [("big", float(v)) for v in big] + [("big", 1.0)] * 3000 + [("one", 2.0), ("two", 1.0), ("two", 3.0), ("none", None)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r["g"]: r["q"] for r in grouped_quantiles(df, "g", "v", [0.25, 0.5, 0.75], final_rows=300).collect()}
    vals = np.concatenate([big, np.ones(3000)])
    assert got["big"] == pytest.approx(list(np.quantile(vals, [0.25, 0.5, 0.75])), rel=1e-12)
    assert got["one"] == [2.0, 2.0, 2.0] and got["two"] == [1.5, 2.0, 2.5] and "none" not in got


def test_row_numbers_follow_several_keys(spark):
    rng = np.random.default_rng(7)
    rows = [(int(a), None if b == 3 else float(b), f"t{c}") for a, b, c in rng.integers(0, [3, 9, 40], (3000, 3))]
    df = spark.createDataFrame(rows, "a int, b double, `c.d` string").repartition(7)
    made = sorted(row_index(df, F.col("a"), "b").collect(), key=lambda r: r["row_index"])
    assert [r["row_index"] for r in made] == list(range(3000))
    low = lambda x: (x is not None, x or 0)
    assert [tuple(r)[:3] for r in made] == sorted(rows, key=lambda r: (low(r[0]), low(r[1]), r[2]))
    assert row_index(df.limit(0), "a").count() == 0


def test_training_rows_are_whole_and_in_few_partitions(spark):
    rows = spark.range(9_000).selectExpr("id % 4500 AS id").repartition(60)
    with training_rows(rows) as gathered:
        assert gathered.rdd.getNumPartitions() == min(2, spark.sparkContext.defaultParallelism)
        assert gathered.exceptAll(rows).isEmpty() and rows.exceptAll(gathered).isEmpty()
    assert not gathered.is_cached


def test_training_tasks_follow_cores_then_rows():
    assert [training_tasks(n, 12) for n in (0, 9_000, 1_000_000, 60_000_000)] == [1, 2, 12, 120]
