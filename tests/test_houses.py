import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from tablewise.operators.features import indicator_stages, telling_levels, vector_names
from tablewise.plans import houses as h
from tests.oracle import assert_same, duck

CASES = [
    (h.house_sparse_columns_query, h.HOUSE_SPARSE_COLUMNS_SQL),
    (h.house_fill_values_query, h.HOUSE_FILL_VALUES_SQL),
    (h.house_target_correlations_query, h.HOUSE_TARGET_CORRELATIONS_SQL),
    (h.house_price_box_stats_query, h.HOUSE_PRICE_BOX_STATS_SQL),
    (h.house_outlier_exclusion_query, h.HOUSE_OUTLIER_EXCLUSION_SQL),
    (h.row_index_query, h.ROW_INDEX_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_house_queries_match_reference_sql(spark, sf001, query, sql):
    assert_same(query(spark, sf001), sql, sf001)


def test_stratified_split_quotas(spark, sf001):
    got = h.stratified_split_query(spark, sf001).toPandas()
    n = len(got)
    assert got.is_test.sum() == -(-n * 2 // 10)
    again = h.street_split(h.load_houses(spark, sf001).repartition(7)).select("Id", "is_test").toPandas()
    assert dict(zip(got.Id, got.is_test)) == dict(zip(again.Id, again.is_test))


def test_price_ensemble_and_predictions(spark, sf001):
    row = h.price_ensemble_query(spark, sf001).collect()[0]
    train = duck("SELECT SalePrice FROM house_sales WHERE SalePrice IS NOT NULL", sf001)
    assert row["rmse_blend"] < train.SalePrice.std()
    preds = h.house_price_predictions_query(spark, sf001).toPandas()
    unsold = duck("SELECT Id FROM house_sales WHERE SalePrice IS NULL", sf001)
    assert sorted(preds.Id) == sorted(unsold.Id)
    assert (preds.SalePrice > 0).all()
    med = train.SalePrice.median()
    assert abs(preds.SalePrice.median() - med) <= 0.3 * med


def test_lasso_limits(spark, sf001):
    houses = h.load_houses(spark, sf001)
    huge = {r["feature"]: r["coefficient"] for r in h.lasso_coefficients(houses, 1e12).collect()}
    split = h.street_split(houses)
    train_mean = split.filter(~F.col("is_test")).select(F.avg("SalePrice")).collect()[0][0]
    assert all(v == 0 for k, v in huge.items() if k != "(intercept)")
    assert abs(huge["(intercept)"] - train_mean) < 1e-6 * train_mean
    coef = {r["feature"]: r["coefficient"] for r in h.lasso_coefficients(houses, 1.0).collect()}
    train = h._with_label(split.filter(~F.col("is_test")))
    test = h._with_label(split.filter(F.col("is_test")))
    prep = h.study_preparation(train)
    rows = prep.transform(test).select("features", "label").collect()
    preds = [coef["(intercept)"] + sum(coef[f] * x for f, x in zip(h.STUDY_FEATURES, r["features"])) for r in rows]
    rmse = (sum((p - r["label"]) ** 2 for p, r in zip(preds, rows)) / len(rows)) ** 0.5
    base = (sum((train_mean - r["label"]) ** 2 for r in rows) / len(rows)) ** 0.5
    assert rmse < base


def test_regression_study_and_comparison(spark, sf001):
    study = h.regression_study_query(spark, sf001).toPandas()
    assert set(study.model) == {"linear", "tree", "forest"} and study.fold.nunique() == 10
    means = study.groupby("model").mean_rmse.first()
    assert means.notnull().all()
    comp = h.model_comparison_query(spark, sf001).toPandas().sort_values("rank")
    assert list(comp["rank"]) == [1, 2, 3, 4, 5]
    train = duck("SELECT SalePrice FROM house_sales WHERE SalePrice IS NOT NULL", sf001)
    assert comp.rmse.iloc[0] < train.SalePrice.std()


def test_l1_penalty_moves_a_coefficient_by_alpha(spark):
    from pyspark.ml.linalg import Vectors

    from tablewise.plans.houses import lasso

    # One feature of mean 0 and variance 1, so the L1 solution is the plain slope less alpha.
    rows = [(Vectors.dense([x]), 50_000.0 * x + 7.0) for x in (-1.0, 1.0) * 500]
    data = spark.createDataFrame(rows, ["features", "label"])
    slopes = [lasso(alpha).fit(data).coefficients[0] for alpha in (0.0, 10_000.0)]
    assert abs(slopes[0] - 50_000) < 1 and abs(slopes[1] - 40_000) < 50


def test_levels_may_be_many_and_hold_dots(spark):
    rows = [(i, f"street {i % 1500}", "1.5Fin" if i % 3 else "2.5Unf", None if i % 7 else "seldom", 100.0 * (i % 3 > 0) + i % 2) for i in range(6000)]
    df = spark.createDataFrame(rows, "size int, street string, style string, rare string, price double")
    every = telling_levels(df, ["street", "style", "rare"], "price", 0.0)
    assert every["street"] == sorted({r[1] for r in rows})[1:] and every["style"] == ["2.5Unf"]
    told = telling_levels(df, ["street", "style", "rare"], "price", 0.5)
    assert told == {"style": ["2.5Unf"]}
    stages = indicator_stages(df, every, ["size"])
    names = vector_names(stages)
    made = PipelineModel(stages=stages).transform(df.union(spark.createDataFrame([(1, "unseen", None, "1.5Fin", 0.0)], df.schema)))
    row = {r["street"]: r for r in made.select("street", "style", "features").collect()}
    assert [names[i] for i in row["street 7"]["features"].indices] == ["size", "street_street 7", *(["style_2.5Unf"] if row["street 7"]["style"] == "2.5Unf" else [])]
    assert [names[i] for i in row["unseen"]["features"].indices] == ["size"]
    assert len(names) == row["unseen"]["features"].size


def test_split_importance_names_columns_and_levels(spark, sf001):
    made = h.house_split_importance_query(spark, sf001).toPandas()
    columns = h.load_houses(spark, sf001).columns
    assert len(made) > 5 and made.feature.is_unique and (made.splits > 0).all()
    assert all(any(f == c or f.startswith(f"{c}_") for c in columns) for f in made.feature)
