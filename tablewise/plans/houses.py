"""House listings: profiles, fitted cleaning and encoding, repeatable splits, and
price models (an ensemble, a cross-validated comparison, and an L1 model).

A value counts as missing when it is NULL, empty, or the text 'NA' or 'None', as a
pandas reader would treat it, even where those texts are real codes. Every fitted
step (fills, levels, selected columns, scales) is fitted on training rows only and
saved with the models, so scoring never refits.
"""

from __future__ import annotations

from pyspark import keyword_only
from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.param.shared import HasInputCols
from pyspark.ml.regression import (
    DecisionTreeRegressor,
    GBTRegressor,
    LinearRegression,
    RandomForestRegressor,
)
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablewise.operators import metrics
from tablewise.operators.features import (
    CorrelationSelector,
    FillValues,
    MinMaxColumns,
    OneHot,
    SparseColumnDropper,
    StandardColumns,
    indicator_stages,
    telling_levels,
    vector_names,
)
from tablewise.operators.models import load_latest, save_pipeline, stage_path, training_rows, tree_split_stats
from tablewise.operators.profile import box_stats, column_stats, target_correlations
from tablewise.operators.split import contiguous_fold, row_index, stratified_split, train_test_split
from tablewise.session import fingerprint, run_dir
from tablewise.sources.files import read_csv, read_whitespace, write_csv
from tablewise.sources.tables import read_table

HOUSES = "house_sales"
# Texts a pandas-style reader turns into missing values in this table.
MISSING_TEXTS = ["", "NA", "None"]
NUMERIC = [
    "LotFrontage", "LotArea", "OverallQual", "OverallCond", "YearBuilt", "YearRemodAdd",
    "MasVnrArea", "TotalBsmtSF", "FirstFlrSF", "SecondFlrSF", "GrLivArea", "FullBath",
    "BedroomAbvGr", "GarageYrBlt", "GarageCars", "GarageArea", "MoSold", "YrSold", "MSSubClass",
]
STUDY_FEATURES = [
    "LotArea", "OverallQual", "OverallCond", "YearBuilt", "YearRemodAdd", "TotalBsmtSF",
    "FirstFlrSF", "SecondFlrSF", "GrLivArea", "FullBath", "BedroomAbvGr", "GarageCars",
    "GarageArea", "LotFrontage", "MasVnrArea",
]
PRICE_CAP = 340000
#: Features that correlate less with the price are left out.
MIN_CORRELATION = 0.2
SEED = 42


def _c(name: str) -> Column:
    return F.col(f"`{name}`")


class MissingAsNull(Transformer, HasInputCols, DefaultParamsReadable, DefaultParamsWritable):
    """Turn the texts '', 'NA' and 'None' of the given text columns into NULL."""

    @keyword_only
    def __init__(self, inputCols=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _transform(self, df: DataFrame) -> DataFrame:
        cols = set(self.getInputCols())
        return df.select(
            [F.when(_c(c).isin(MISSING_TEXTS), None).otherwise(_c(c)).alias(c) if c in cols else _c(c) for c in df.columns]
        )


_DOUBLES = {"LotFrontage", "MasVnrArea", "GarageYrBlt"}
#: Columns of a listing file, in order, with their types.
LISTING_COLUMNS = {
    c: "double" if c in _DOUBLES else "bigint" if c in {*NUMERIC, "Id", "SalePrice"} else "string"
    for c in [
        "Id", "MSSubClass", "MSZoning", "LotFrontage", "LotArea", "Street", "Alley", "LotShape", "Neighborhood",
        "BldgType", "HouseStyle", "OverallQual", "OverallCond", "YearBuilt", "YearRemodAdd", "MasVnrType",
        "MasVnrArea", "ExterQual", "BsmtQual", "TotalBsmtSF", "FirstFlrSF", "SecondFlrSF", "GrLivArea", "FullBath",
        "BedroomAbvGr", "KitchenQual", "GarageType", "GarageYrBlt", "GarageCars", "GarageArea", "PoolQC", "Fence",
        "MiscFeature", "MoSold", "YrSold", "SaleType", "SaleCondition", "SalePrice",
    ]
}
#: Measurements of a space-aligned listing file, in order.
ALIGNED_COLUMNS = {
    c: LISTING_COLUMNS[c]
    for c in [
        "Id", "LotFrontage", "LotArea", "OverallQual", "OverallCond", "YearBuilt", "MasVnrArea", "TotalBsmtSF",
        "GrLivArea", "FullBath", "BedroomAbvGr", "GarageCars", "GarageArea", "SalePrice",
    ]
}


def read_listing_file(spark: SparkSession, path: str) -> DataFrame:
    """Typed listings from CSV text with a header; empty cells, 'NA' and 'None' are NULL."""
    return read_csv(spark, path, ", ".join(f"{c} {t}" for c, t in LISTING_COLUMNS.items()), multi_line=True)


def read_aligned_listings(spark: SparkSession, path: str) -> DataFrame:
    """Listing measurements from space-aligned text without a header."""
    return read_whitespace(spark, path, ALIGNED_COLUMNS)


def load_houses(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, HOUSES)


def text_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]


def sold(df: DataFrame) -> DataFrame:
    return df.filter(F.col("SalePrice").isNotNull())


def missing(c: str, df: DataFrame) -> Column:
    if isinstance(df.schema[c].dataType, T.StringType):
        return _c(c).isNull() | _c(c).isin(MISSING_TEXTS)
    return _c(c).isNull()


def sparse_columns(df: DataFrame, limit: float = 0.5) -> DataFrame:
    cols = df.columns
    one = df.agg(F.count(F.lit(1)).alias("__n"), *[F.count_if(missing(c, df)).alias(f"m{i}") for i, c in enumerate(cols)])
    entries = [F.struct(F.lit(c).alias("column_name"), F.col(f"m{i}").alias("missing")) for i, c in enumerate(cols)]
    return one.select("__n", F.explode(F.array(*entries)).alias("e")).select(
        "e.column_name",
        F.col("e.missing").cast("long").alias("missing"),
        (F.col("e.missing") / F.col("__n")).alias("share"),
        (F.col("e.missing") / F.col("__n") > limit).alias("dropped"),
    )


def fill_values(df: DataFrame) -> DataFrame:
    """Mean and interpolated median of numeric columns; most frequent text value
    (ties to the smallest) of text columns; missing values are left out."""
    from tablewise.operators.quantiles import exact_quantiles

    texts = [c for c in text_columns(df) if c not in ("Id", "SalePrice")]
    clean = MissingAsNull(inputCols=texts).transform(df)
    medians = exact_quantiles(clean, NUMERIC, [0.5])
    aggs = []
    for i, c in enumerate(NUMERIC):
        x = _c(c).cast("double")
        med = F.lit(medians[c][0]).cast("double")
        aggs.append(F.struct(F.lit(c).alias("column_name"), F.avg(x).alias("mean"), med.alias("median"), F.lit(None).cast("string").alias("mode")).alias(f"n{i}"))
    for i, c in enumerate(texts):
        aggs.append(F.struct(F.lit(c).alias("column_name"), F.lit(None).cast("double").alias("mean"), F.lit(None).cast("double").alias("median"), F.mode(_c(c), True).alias("mode")).alias(f"t{i}"))
    one = clean.agg(*aggs)
    return one.select(F.explode(F.array(*[F.col(f"`{a}`") for a in one.columns])).alias("e")).select("e.*")


def price_correlations(df: DataFrame, limit: float = 0.2) -> DataFrame:
    r = target_correlations(df, NUMERIC, "SalePrice")
    w = Window.orderBy(F.desc_nulls_last("r"), "column_name")
    # One row per numeric feature: a fixed, small table.
    return r.select(
        "column_name", "r",
        F.row_number().over(w).cast("int").alias("rank"),
        F.coalesce(F.abs("r") >= limit, F.lit(True)).alias("kept"),
    )


def zscore_keep(df: DataFrame, cols: list[str], threshold: float = 3.0) -> DataFrame:
    """Rows whose every population z-score is within the threshold (NULL z never
    removes), with the row's largest abs z."""
    stats = column_stats(df, cols)
    zs = []
    for c in cols:
        sd = stats[f"{c}_sd"]
        zs.append(F.when(_c(c).isNotNull() & (sd != 0), F.abs((_c(c).cast("double") - stats[f"{c}_mean"]) / sd)))
    arr = F.array_compact(F.array(*zs))
    return df.withColumn("max_abs_z", F.array_max(arr)).filter(F.coalesce(F.col("max_abs_z") <= threshold, F.lit(True)))


def outlier_exclusion(df: DataFrame) -> DataFrame:
    base = sold(df).filter(F.col("SalePrice") < PRICE_CAP)
    return zscore_keep(base, NUMERIC + ["SalePrice"]).select("Id", "max_abs_z")


def price_box_stats(df: DataFrame) -> DataFrame:
    return box_stats(sold(df), "SalePrice", "Neighborhood").select(
        "Neighborhood", "n", "q1", "median", "q3", "iqr",
        F.col("lower_whisker").cast("long"), F.col("upper_whisker").cast("long"), F.col("n_outliers").cast("long"),
    )


def listing_row_index(df: DataFrame) -> DataFrame:
    base = sold(df).filter(F.col("SalePrice") < PRICE_CAP).select("Id")
    return row_index(base, "Id").select("Id", "row_index")


def street_split(df: DataFrame, seed: int = SEED) -> DataFrame:
    return stratified_split(sold(df), ["Street"], ["Id"], 0.2, seed)


def one_hot_listings(df: DataFrame) -> DataFrame:
    """Text columns as 0/1 columns per level (first level dropped), levels fitted on
    sold listings and applied to every listing; unseen levels give zeros."""
    texts = [c for c in text_columns(df) if c not in ("Id",)]
    clean = MissingAsNull(inputCols=texts)
    model = OneHot(inputCols=texts, dropFirst=True).fit(clean.transform(sold(df)))
    return model.transform(clean.transform(df)).select("Id", *model.output_columns())


# --- price ensemble -----------------------------------------------------------------------


def fit_price_preparation(train: DataFrame) -> tuple[PipelineModel, list[str], dict[str, list[str]]]:
    """Fitted cleaning and fills, and the numbers and text levels that tell enough of the price."""
    feats = [c for c in train.columns if c not in ("Id", "SalePrice")]
    texts = [c for c in text_columns(train) if c in feats]
    stages = [MissingAsNull(inputCols=texts)]
    cur = stages[0].transform(train)
    dropper = SparseColumnDropper(inputCols=feats, maxMissingShare=0.5).fit(cur)
    stages.append(dropper)
    cur = dropper.transform(cur)
    kept_num = [c for c in NUMERIC if c in cur.columns]
    kept_txt = [c for c in texts if c in cur.columns]
    for step in [FillValues(inputCols=kept_num, strategy="mean"), FillValues(inputCols=kept_txt, strategy="mode")]:
        m = step.fit(cur)
        stages.append(m)
        cur = m.transform(cur)
    selector = CorrelationSelector(inputCols=kept_num, target="SalePrice", minAbs=MIN_CORRELATION).fit(cur)
    stages.append(selector)
    numbers = [c for c in kept_num if c not in set(selector.dropped())]
    return PipelineModel(stages=stages), numbers, telling_levels(cur, kept_txt, "SalePrice", MIN_CORRELATION)


#: Trees that a boosted price model adds up, and their depth.
BOOST_ROUNDS = 100
BOOST_DEPTH = 6


def price_ensemble(spark: SparkSession, houses: DataFrame, key: str, seed: int = SEED,
                   trees: int = 100, boost_rounds: int = BOOST_ROUNDS) -> tuple[dict, str]:
    data = sold(houses)
    split = train_test_split(data, ["Id"], 0.2, seed).persist()
    try:
        train = split.filter(~F.col("is_test")).drop("is_test")
        test = split.filter(F.col("is_test")).drop("is_test")
        prep, numbers, levels = fit_price_preparation(train)
        cleaned = prep.transform(train).filter(F.col("SalePrice") < PRICE_CAP)
        trimmed = zscore_keep(cleaned, ["SalePrice"]).drop("max_abs_z")
        scaler = MinMaxColumns(inputCols=numbers).fit(trimmed)
        encoding = PipelineModel(stages=[scaler, *indicator_stages(trimmed, levels, numbers)])
        encoded = encoding.transform(trimmed).select("features", F.col("SalePrice").cast("double").alias("label"))
        forest_est = RandomForestRegressor(featuresCol="features", labelCol="label", predictionCol="forest",
                                           numTrees=trees, maxDepth=10, featureSubsetStrategy="all", seed=seed)
        boosted_est = GBTRegressor(featuresCol="features", labelCol="label", predictionCol="boosted",
                                   maxIter=boost_rounds, maxDepth=BOOST_DEPTH, stepSize=0.1, seed=seed)
        from concurrent.futures import ThreadPoolExecutor

        # The two models are independent: fit them as concurrent jobs on the cached rows.
        with training_rows(encoded) as fitted_rows, ThreadPoolExecutor(max_workers=2) as pool:
            forest, boosted = pool.map(lambda est: est.fit(fitted_rows), [forest_est, boosted_est])
            n_fit = fitted_rows.count()
        blend = SQLTransformer(statement="SELECT *, (forest + boosted) / 2 AS prediction FROM __THIS__")
        model = PipelineModel(stages=[*prep.stages, *encoding.stages, forest, boosted, blend])
        path = save_pipeline(spark, model, "price_ensemble", key)
        scored = model.transform(test).withColumn("label", F.col("SalePrice").cast("double"))
        row = scored.agg(
            F.count(F.lit(1)).alias("n_test"),
            F.sqrt(metrics.mse_expr("label", "forest")).alias("rmse_forest"),
            F.sqrt(metrics.mse_expr("label", "boosted")).alias("rmse_boosted"),
            F.sqrt(metrics.mse_expr("label", "prediction")).alias("rmse_blend"),
        ).collect()[0].asDict()
        row["n_train"] = train.count()
        row["n_fitted"] = n_fit
        return row, path
    finally:
        split.unpersist()


def _ensemble_key(data_dir: str) -> str:
    return fingerprint("price_ensemble", data_dir.rstrip("/"), SEED, BOOST_ROUNDS, BOOST_DEPTH)


def saved_price_model(spark: SparkSession, data_dir: str) -> tuple[PipelineModel, str]:
    found = load_latest(spark, "price_ensemble", _ensemble_key(data_dir))
    if found is None:
        price_ensemble(spark, load_houses(spark, data_dir), _ensemble_key(data_dir))
        found = load_latest(spark, "price_ensemble", _ensemble_key(data_dir))
    return found


# --- regression study ---------------------------------------------------------------------


def study_preparation(train: DataFrame) -> PipelineModel:
    fill = FillValues(inputCols=STUDY_FEATURES, strategy="median").fit(train)
    scale = StandardColumns(inputCols=STUDY_FEATURES).fit(fill.transform(train))
    assembler = VectorAssembler(inputCols=STUDY_FEATURES, outputCol="features")
    return PipelineModel(stages=[fill, scale, assembler])


def _study_estimators(seed: int = SEED) -> dict:
    return {
        "linear": LinearRegression(featuresCol="features", labelCol="label", regParam=0.0, solver="normal"),
        "tree": DecisionTreeRegressor(featuresCol="features", labelCol="label", maxDepth=12, seed=seed),
        "forest": RandomForestRegressor(featuresCol="features", labelCol="label", numTrees=100, maxDepth=12,
                                        maxBins=64, featureSubsetStrategy="all", seed=seed),
    }


def _with_label(df: DataFrame) -> DataFrame:
    return df.withColumn("label", F.col("SalePrice").cast("double"))


def regression_study(spark: SparkSession, houses: DataFrame, key: str, folds: int = 10, seed: int = SEED,
                     parallelism: int = 8) -> DataFrame:
    """Ten-fold (contiguous, by Id) cross-validated RMSE of each regressor on the
    training side of the street-stratified split, plus held-out RMSE; the best model
    is saved with its preparation, reloaded, and scored on the held-out rows.

    Fold fits are independent Spark jobs submitted from a thread pool, so small
    folds share the cluster instead of running one after another.
    """
    from concurrent.futures import ThreadPoolExecutor

    split = street_split(houses, seed).persist()
    try:
        train = _with_label(split.filter(~F.col("is_test")))
        test = _with_label(split.filter(F.col("is_test")))
        n = train.count()
        indexed = row_index(train, "Id")
        with_fold = indexed.withColumn("fold", contiguous_fold(F.col("row_index"), n, folds)).persist()

        def one(task):
            name, k = task
            est = _study_estimators(seed)[name]
            fit_rows = with_fold.filter(F.col("fold") != k)
            held = with_fold.filter(F.col("fold") == k)
            prep = study_preparation(fit_rows)
            model = est.fit(prep.transform(fit_rows))
            s = metrics.regression_scores(model.transform(prep.transform(held)), "label", "prediction")
            return (name, k, s["n"], s["rmse"])

        tasks = [(name, k) for name in _study_estimators(seed) for k in range(1, folds + 1)]
        with ThreadPoolExecutor(max_workers=parallelism) as pool:
            rows = list(pool.map(one, tasks))
        with_fold.unpersist()
        means = {}
        for name in _study_estimators(seed):
            vals = [r[3] for r in rows if r[0] == name]
            m = sum(vals) / len(vals)
            means[name] = (m, (sum((v - m) ** 2 for v in vals) / len(vals)) ** 0.5)
        chosen = min(means, key=lambda k: means[k][0])

        def final(name):
            prep = study_preparation(train)
            pipe = PipelineModel(stages=[*prep.stages, _study_estimators(seed)[name].fit(prep.transform(train))])
            if name == chosen:
                path = save_pipeline(spark, pipe, "regression_study", key)
                pipe = PipelineModel.load(path)
            return name, metrics.regression_scores(pipe.transform(test), "label", "prediction")["rmse"]

        with ThreadPoolExecutor(max_workers=parallelism) as pool:
            test_rmse = dict(pool.map(final, list(_study_estimators(seed))))
    finally:
        split.unpersist()
    out = [(name, k, nk, r, means[name][0], means[name][1], test_rmse[name]) for name, k, nk, r in rows]
    return spark.createDataFrame(
        out, "model string, fold int, n_rows bigint, rmse double, mean_rmse double, std_rmse double, test_rmse double"
    )


def lasso(alpha: float) -> LinearRegression:
    """L1 model whose objective is 1/(2n) RSS + alpha * sum|w| in label units.

    Spark scales the penalty with the label itself, so alpha is passed on as it is.
    """
    if alpha == 0:
        return LinearRegression(featuresCol="features", labelCol="label", regParam=0.0, solver="normal")
    return LinearRegression(featuresCol="features", labelCol="label", regParam=alpha,
                            elasticNetParam=1.0, standardization=False, maxIter=500, tol=1e-9)


def lasso_coefficients(houses: DataFrame, alpha: float = 1.0, seed: int = SEED) -> DataFrame:
    train = _with_label(street_split(houses, seed).filter(~F.col("is_test")))
    prep = study_preparation(train)
    prepared = prep.transform(train)
    model = lasso(alpha).fit(prepared)
    rows = [(f, float(c)) for f, c in zip(STUDY_FEATURES, model.coefficients.toArray())]
    rows.append(("(intercept)", float(model.intercept)))
    return houses.sparkSession.createDataFrame(rows, "feature string, coefficient double")


def model_comparison(houses: DataFrame, seed: int = SEED) -> DataFrame:
    split = street_split(houses, seed).persist()
    try:
        train = _with_label(split.filter(~F.col("is_test")))
        test = _with_label(split.filter(F.col("is_test")))
        prep = study_preparation(train)
        cands = dict(_study_estimators(seed))
        cands["lasso"] = lasso(1.0)
        cands["boosted"] = GBTRegressor(featuresCol="features", labelCol="label", maxIter=BOOST_ROUNDS, maxDepth=BOOST_DEPTH, stepSize=0.1, seed=seed)
        rows = []
        with training_rows(prep.transform(train)) as prepared:
            for name, est in cands.items():
                s = metrics.regression_scores(est.fit(prepared).transform(prep.transform(test)), "label", "prediction")
                rows.append((name, s["n"], s["rmse"], s["r2"]))
    finally:
        split.unpersist()
    ranked = sorted(rows, key=lambda r: (r[2], r[0]))
    out = [(r[0], r[1], r[2], r[3], i + 1) for i, r in enumerate(ranked)]
    return houses.sparkSession.createDataFrame(out, "model string, n_test bigint, rmse double, r2 double, rank int")


# --- queries over a data folder --------------------------------------------------------


def house_sparse_columns_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return sparse_columns(load_houses(spark, data_dir))


def house_fill_values_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return fill_values(sold(load_houses(spark, data_dir)))


def house_target_correlations_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return price_correlations(sold(load_houses(spark, data_dir)))


def house_price_box_stats_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return price_box_stats(load_houses(spark, data_dir))


def house_outlier_exclusion_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return outlier_exclusion(load_houses(spark, data_dir))


def house_one_hot_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return one_hot_listings(load_houses(spark, data_dir))


def row_index_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return listing_row_index(load_houses(spark, data_dir))


def stratified_split_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return street_split(load_houses(spark, data_dir)).select("Id", "Street", "is_test")


def price_ensemble_query(spark: SparkSession, data_dir: str) -> DataFrame:
    row, _ = price_ensemble(spark, load_houses(spark, data_dir), _ensemble_key(data_dir))
    return spark.createDataFrame(
        [(row["n_train"], row["n_test"], row["rmse_forest"], row["rmse_boosted"], row["rmse_blend"])],
        "n_train bigint, n_test bigint, rmse_forest double, rmse_boosted double, rmse_blend double",
    )


def house_price_predictions_query(spark: SparkSession, data_dir: str) -> DataFrame:
    model, _ = saved_price_model(spark, data_dir)
    unsold = load_houses(spark, data_dir).filter(F.col("SalePrice").isNull())
    preds = model.transform(unsold).select("Id", F.col("prediction").alias("SalePrice"))
    out = run_dir(spark, "predictions", "house_prices")
    write_csv(preds, out)
    return spark.read.option("header", True).schema("Id bigint, SalePrice double").csv(out)


def house_split_importance_query(spark: SparkSession, data_dir: str) -> DataFrame:
    model, path = saved_price_model(spark, data_dir)
    names = vector_names(model.stages)
    boosted = next(s for s in model.stages if type(s).__name__ == "GBTRegressionModel")
    stats = tree_split_stats(spark, stage_path(path, model, boosted), names)
    return stats.select("feature", F.col("splits").cast("long"), "mean_gain", "mean_cover")


def regression_study_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return regression_study(spark, load_houses(spark, data_dir), fingerprint("regression_study", data_dir.rstrip("/"), SEED))


def model_comparison_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return model_comparison(load_houses(spark, data_dir))


def lasso_regression_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return lasso_coefficients(load_houses(spark, data_dir))


# --- reference SQL (DuckDB) -----------------------------------------------------------------

HOUSE_PRICE_BOX_STATS_SQL = """
WITH s AS (SELECT * FROM house_sales WHERE SalePrice IS NOT NULL),
q AS (SELECT Neighborhood, count(*) AS n, quantile_cont(SalePrice, 0.25) AS q1, quantile_cont(SalePrice, 0.5) AS median,
             quantile_cont(SalePrice, 0.75) AS q3 FROM s GROUP BY Neighborhood)
SELECT q.Neighborhood, q.n, q.q1, q.median, q.q3, q.q3 - q.q1 AS iqr,
  CAST(min(SalePrice) FILTER (WHERE SalePrice >= q.q1 - 1.5 * (q.q3 - q.q1) AND SalePrice <= q.q3 + 1.5 * (q.q3 - q.q1)) AS BIGINT) AS lower_whisker,
  CAST(max(SalePrice) FILTER (WHERE SalePrice >= q.q1 - 1.5 * (q.q3 - q.q1) AND SalePrice <= q.q3 + 1.5 * (q.q3 - q.q1)) AS BIGINT) AS upper_whisker,
  count(*) FILTER (WHERE SalePrice < q.q1 - 1.5 * (q.q3 - q.q1) OR SalePrice > q.q3 + 1.5 * (q.q3 - q.q1)) AS n_outliers
FROM s JOIN q USING (Neighborhood) GROUP BY ALL
"""

ROW_INDEX_SQL = """
SELECT Id, row_number() OVER (ORDER BY Id) - 1 AS row_index
FROM house_sales WHERE SalePrice IS NOT NULL AND SalePrice < 340000
"""

HOUSE_TARGET_CORRELATIONS_SQL = (
    "WITH s AS (SELECT * FROM house_sales WHERE SalePrice IS NOT NULL), r AS ("
    + " UNION ALL ".join(
        f"SELECT '{c}' AS column_name, CASE WHEN regr_count(CAST({c} AS DOUBLE), CAST(SalePrice AS DOUBLE)) >= 2 "
        f"AND regr_sxx(CAST({c} AS DOUBLE), CAST(SalePrice AS DOUBLE)) > 0 AND regr_syy(CAST({c} AS DOUBLE), CAST(SalePrice AS DOUBLE)) > 0 "
        f"THEN regr_sxy(CAST({c} AS DOUBLE), CAST(SalePrice AS DOUBLE)) / sqrt(regr_sxx(CAST({c} AS DOUBLE), CAST(SalePrice AS DOUBLE)) "
        f"* regr_syy(CAST({c} AS DOUBLE), CAST(SalePrice AS DOUBLE))) END AS r FROM s"
        for c in NUMERIC
    )
    + ") SELECT column_name, r, CAST(row_number() OVER (ORDER BY r DESC NULLS LAST, column_name) AS INTEGER) AS rank, "
    "coalesce(abs(r) >= 0.2, true) AS kept FROM r"
)


def _missing_sql(c: str, is_text: bool) -> str:
    return f"({c} IS NULL OR {c} IN ('', 'NA', 'None'))" if is_text else f"({c} IS NULL)"


def _outlier_sql() -> str:
    cols = NUMERIC + ["SalePrice"]
    stats = ", ".join(f"avg({c}) AS {c}_m, stddev_pop({c}) AS {c}_s" for c in cols)
    zs = ", ".join(f"CASE WHEN {c} IS NOT NULL AND st.{c}_s <> 0 THEN abs(({c} - st.{c}_m) / st.{c}_s) END" for c in cols)
    return (
        "WITH b AS (SELECT * FROM house_sales WHERE SalePrice IS NOT NULL AND SalePrice < 340000), "
        f"st AS (SELECT {stats} FROM b), "
        f"z AS (SELECT Id, list_max(list_filter([{zs}], lambda v: v IS NOT NULL)) AS max_abs_z FROM b, st) "
        "SELECT Id, max_abs_z FROM z WHERE max_abs_z IS NULL OR max_abs_z <= 3"
    )


HOUSE_OUTLIER_EXCLUSION_SQL = _outlier_sql()

# Text columns of the listing table, in table order.
TEXT_COLUMNS = [
    "MSZoning", "Street", "Alley", "LotShape", "Neighborhood", "BldgType", "HouseStyle", "MasVnrType",
    "ExterQual", "BsmtQual", "KitchenQual", "GarageType", "PoolQC", "Fence", "MiscFeature", "SaleType",
    "SaleCondition",
]
ALL_COLUMNS = ["Id"] + NUMERIC + TEXT_COLUMNS + ["SalePrice"]

HOUSE_SPARSE_COLUMNS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {_missing_sql(c, c in TEXT_COLUMNS)}) AS missing, "
    f"count(*) FILTER (WHERE {_missing_sql(c, c in TEXT_COLUMNS)}) / count(*) AS share, "
    f"count(*) FILTER (WHERE {_missing_sql(c, c in TEXT_COLUMNS)}) / count(*) > 0.5 AS dropped FROM house_sales"
    for c in ALL_COLUMNS
)

HOUSE_FILL_VALUES_SQL = "\nUNION ALL\n".join(
    [
        f"SELECT '{c}' AS column_name, avg({c}) AS mean, quantile_cont({c}, 0.5) AS median, NULL::VARCHAR AS mode "
        f"FROM house_sales WHERE SalePrice IS NOT NULL"
        for c in NUMERIC
    ]
    + [
        f"SELECT '{c}', NULL::DOUBLE, NULL::DOUBLE, (SELECT {c} FROM house_sales WHERE SalePrice IS NOT NULL "
        f"AND NOT {_missing_sql(c, True)} GROUP BY {c} ORDER BY count(*) DESC, {c} LIMIT 1)"
        for c in TEXT_COLUMNS
    ]
)
