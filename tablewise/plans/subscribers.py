"""Subscriber churn: parsing, category profiles, densities, encodings, repeatable
splits, neighbour-based rebalancing (SMOTE, edited nearest neighbours) and a tree
classifier reported before and after rebalancing.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.ml import PipelineModel
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewise.functions.columns import to_number
from tablewise.operators.features import OneHot
from tablewise.operators.metrics import classification_report
from tablewise.operators.models import load_latest, save_pipeline
from tablewise.operators.neighbors import nearest_neighbors
from tablewise.operators.profile import gaussian_density
from tablewise.operators.split import hash60, row_index, train_test_split
from tablewise.session import cut_lineage, fingerprint
from tablewise.sources.tables import read_table

SUBSCRIBERS = "subscribers"
CATEGORY_COLUMNS = [
    "gender", "Partner", "Dependents", "PhoneService", "MultipleLines", "InternetService",
    "OnlineSecurity", "OnlineBackup", "DeviceProtection", "TechSupport", "StreamingTV",
    "StreamingMovies", "Contract", "PaperlessBilling", "PaymentMethod", "SeniorCitizen",
]
NEIGHBOR_FEATURES = ["tenure", "MonthlyCharges", "SeniorCitizen"]
TREE_NUMBERS = ["SeniorCitizen", "tenure", "MonthlyCharges", "TotalCharges"]
SEED = 42


def _c(name: str):
    return F.col(f"`{name}`")


def load_subscribers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, SUBSCRIBERS)


def total_charges(df: DataFrame) -> DataFrame:
    return df.select("customerID", to_number(F.col("TotalCharges")).alias("total_charges"))


def category_counts(df: DataFrame) -> DataFrame:
    """(column, value, churn) counts, values ranked by frequency within their column."""
    long = df.select(
        F.col("Churn").alias("churn"),
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in CATEGORY_COLUMNS])).alias("e"),
    ).select("e.column_name", "e.value", "churn")
    counts = long.groupBy("column_name", "value", "churn").agg(F.count(F.lit(1)).alias("n"))
    totals = counts.groupBy("column_name", "value").agg(F.sum("n").alias("value_n"))
    # One row per (column, value): a small table, ranked within each column.
    w = Window.partitionBy("column_name").orderBy(F.desc("value_n"), F.asc("value"))
    ranked = totals.withColumn("value_rank", F.row_number().over(w).cast("int"))
    return counts.join(ranked, ["column_name", "value"]).select(
        "column_name", "value", "churn", "n", "value_rank", (F.col("n") / F.col("value_n")).alias("churn_share")
    )


def densities(df: DataFrame, points: int = 200) -> DataFrame:
    parsed = df.select(
        F.col("Churn").alias("churn"),
        F.col("tenure").cast("double").alias("tenure"),
        F.col("MonthlyCharges").cast("double").alias("MonthlyCharges"),
        to_number(F.col("TotalCharges")).alias("TotalCharges"),
    )
    return gaussian_density(parsed, ["tenure", "MonthlyCharges", "TotalCharges"], "churn", points)


def label_codes(df: DataFrame) -> DataFrame:
    cols = [f.name for f in df.schema.fields if f.dataType.simpleString() == "string" and f.name != "customerID"]
    long = df.select(F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in cols])).alias("e"))
    levels = long.select("e.column_name", "e.value").filter(F.col("value").isNotNull()).distinct()
    # A column may have as many levels as rows: ranges of them are numbered apart, then shifted by
    # the levels before. The checkpoint keeps the ranges the same for both sides of the join.
    dealt = cut_lineage(levels.repartitionByRange("column_name", "value").withColumn("_range", F.spark_partition_id()))
    before = Window.partitionBy("column_name").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    sizes = dealt.groupBy("column_name", "_range").agg(F.count(F.lit(1)).alias("_n"))
    shifts = sizes.select("column_name", "_range", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_shift"))
    w = Window.partitionBy("column_name", "_range").orderBy("value")
    return dealt.join(F.broadcast(shifts), ["column_name", "_range"]).select(
        "column_name", "value", (F.row_number().over(w) - 1 + F.col("_shift")).cast("int").alias("code")
    )


def one_hot_subscribers(df: DataFrame) -> DataFrame:
    """0/1 columns per level of each text column (amounts parsed first, not encoded)."""
    cols = [f.name for f in df.schema.fields if f.dataType.simpleString() == "string" and f.name not in ("customerID", "TotalCharges")]
    model = OneHot(inputCols=cols, dropFirst=False).fit(df)
    return model.transform(df.withColumn("TotalCharges", to_number(F.col("TotalCharges"))))


def both_splits(df: DataFrame, seed: int = SEED) -> DataFrame:
    frames = [
        train_test_split(df.select("customerID"), ["customerID"], 0.2, seed, rounding).select(
            F.lit(rounding).alias("rounding"), "customerID", "is_test"
        )
        for rounding in ("ceil", "floor")
    ]
    return frames[0].unionByName(frames[1])


def numeric_points(df: DataFrame) -> DataFrame:
    return df.select("customerID", *[F.col(c).cast("double").alias(c) for c in NEIGHBOR_FEATURES], "Churn")


def edited_neighbors(
    points: DataFrame, features: Sequence[str] = NEIGHBOR_FEATURES, id_col: str = "customerID", label: str = "Churn", k: int = 3
) -> DataFrame:
    """Rows whose k nearest other rows over ``features`` all share their label (Wilson's editing)."""
    nn = nearest_neighbors(points, id_col, features, k, keep=[label])
    agree = nn.groupBy(id_col).agg(F.count(F.lit(1)).alias("__n"), F.bool_and(F.col(label).isNotNull()).alias("__x"),
                                   F.collect_set(label).alias("__labels"))
    own = points.select(id_col, F.col(label).alias("__own"))
    ok = agree.join(own, id_col).filter(
        (F.col("__n") == k) & (F.size("__labels") == 1) & (F.get("__labels", 0) == F.col("__own"))
    ).select(id_col)
    return points.join(ok, id_col, "left_semi")


def smote(
    points: DataFrame, features: Sequence[str] = NEIGHBOR_FEATURES, id_col: str = "customerID", label: str = "Churn", k: int = 5, seed: int = SEED
) -> DataFrame:
    """Original rows plus synthetic minority rows p + u (q - p) until the classes match.

    p runs over the minority rows in hash order, each getting an equal share of the
    m - k new points (the first (m - k) mod k one more); q is one of p's k nearest
    minority neighbours over ``features`` and u in [0, 1), both chosen by hashing (seed, p, j).
    """
    counts = {r[label]: r["count"] for r in points.groupBy(label).count().collect()}
    out_cols = [id_col, *features, label, "origin"]
    base = points.withColumn("origin", F.lit("original")).select(*map(_c, out_cols), F.col(id_col).alias("__sid"))
    if len(counts) < 2:
        return base
    minority = min(counts, key=lambda c: (counts[c], c))
    m, n_min = max(counts.values()), counts[minority]
    extra = m - n_min
    if extra == 0 or n_min < 2:
        return base
    mins = points.filter(F.col(label) == minority)
    nn = nearest_neighbors(mins, id_col, features, k)
    nbrs = nn.groupBy(id_col).agg(F.sort_array(F.collect_list(F.struct("rank", "neighbor_id"))).alias("__nb"))
    ordered = row_index(mins.withColumn("__h", hash60(seed, [id_col])), "__h", out="__i")
    per, rest = divmod(extra, n_min)
    reps = ordered.join(nbrs, id_col).withColumn(
        "__reps", F.lit(per) + F.when(F.col("__i") < rest, 1).otherwise(0)
    ).filter(F.col("__reps") > 0)
    gen = reps.select("*", F.explode(F.sequence(F.lit(0), F.col("__reps") - 1)).alias("__j"))
    hj = hash60(seed, [id_col, "__j"])
    pick = F.get(F.col("__nb"), (hj % F.size("__nb")).cast("int")).getField("neighbor_id")
    u = (F.shiftright(hash60(f"{seed}:u", [id_col, "__j"]), 8) / F.lit(float(1 << 52)))
    gen = gen.select("*", pick.alias("__q"), u.alias("__u"))
    # Features travel as arrays: one expression whatever their number.
    vector = F.array(*[_c(c).cast("double") for c in features])
    qpts = points.select(F.col(id_col).alias("__q"), vector.alias("__to"))
    joined = gen.withColumn("__from", vector).join(qpts, "__q")
    between = F.zip_with("__from", "__to", lambda p, q: p + F.col("__u") * (q - p))
    synth = joined.select(id_col, "__j", between.alias("__new")).select(
        F.lit(None).cast(points.schema[id_col].dataType).alias(id_col),
        *[F.col("__new")[i].alias(c) for i, c in enumerate(features)],
        F.lit(minority).alias(label),
        F.lit("synthetic").alias("origin"),
        F.concat(F.lit("~synthetic-"), F.col(id_col), F.lit("-"), F.col("__j").cast("string")).alias("__sid"),
    )
    return base.unionByName(synth)


def smote_enn(points: DataFrame, features: Sequence[str] = NEIGHBOR_FEATURES, seed: int = SEED) -> DataFrame:
    """SMOTE, a checkpoint to cut lineage, then edited nearest neighbours on all rows."""
    grown = cut_lineage(smote(points, features, seed=seed))
    kept = edited_neighbors(grown.withColumnRenamed("customerID", "__orig").withColumnRenamed("__sid", "customerID"), features)
    return kept.withColumnRenamed("customerID", "__sid").withColumnRenamed("__orig", "customerID").drop("__sid")


def with_amounts(df: DataFrame) -> DataFrame:
    """Total charges as a number (0 for texts that are none) and churn as label 1 or 0."""
    return df.withColumn("TotalCharges", F.coalesce(to_number(F.col("TotalCharges")), F.lit(0.0))).withColumn(
        "label", F.when(F.col("Churn") == "Yes", 1.0).otherwise(0.0)
    )


def fit_churn_trees(train: DataFrame, seed: int = SEED) -> dict[str, PipelineModel]:
    """A tree of the rows as they are (plain) and one of rebalanced classes, each with its preparation.

    ``train`` comes from ``with_amounts``. New points and distances take all encoded features, unscaled.
    """
    texts = [f.name for f in train.schema.fields if f.dataType.simpleString() == "string" and f.name not in ("customerID", "Churn")]
    enc = OneHot(inputCols=texts, dropFirst=False).fit(train)
    feats = TREE_NUMBERS + enc.output_columns()
    assembler = VectorAssembler(inputCols=feats, outputCol="features")
    tree = DecisionTreeClassifier(featuresCol="features", labelCol="label", impurity="gini", maxDepth=6,
                                  minInstancesPerNode=8, seed=100)
    encoded = enc.transform(train)
    points = encoded.select("customerID", "Churn", *[_c(c).cast("double").alias(c) for c in feats])
    balanced = smote_enn(points, feats, seed).withColumn("label", F.when(F.col("Churn") == "Yes", 1.0).otherwise(0.0))
    return {
        variant: PipelineModel(stages=[enc, assembler, tree.fit(assembler.transform(rows))])
        for variant, rows in (("plain", encoded), ("rebalanced", balanced))
    }


def churn_study(df: DataFrame, seed: int = SEED) -> tuple[DataFrame, dict[str, PipelineModel]]:
    """Held-out reports of both churn trees, and the trees."""
    split = train_test_split(with_amounts(df), ["customerID"], 0.2, seed).persist()
    try:
        trees = fit_churn_trees(split.filter(~F.col("is_test")).drop("is_test"), seed)
        test = split.filter(F.col("is_test"))
        reports = [
            classification_report(tree.transform(test), "label", "prediction").withColumn("variant", F.lit(variant))
            for variant, tree in trees.items()
        ]
        out = reduce(lambda a, b: a.unionByName(b), reports)
        out = cut_lineage(out.withColumn("class", F.when(F.col("class") == "0.0", "0").when(F.col("class") == "1.0", "1").otherwise(F.col("class"))))
    finally:
        split.unpersist()
    return out.select("variant", "class", "precision", "recall", "f1", "support"), trees


def save_churn_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the study over a folder's subscribers, save both trees with their preparation, return the reports."""
    report, trees = churn_study(load_subscribers(spark, data_dir))
    for variant, tree in trees.items():
        save_pipeline(spark, tree, f"churn_{variant}", _churn_key(data_dir))
    return report


def _churn_key(data_dir: str) -> str:
    return fingerprint("churn_study", data_dir.rstrip("/"), SEED)


def saved_churn_tree(spark: SparkSession, data_dir: str, variant: str) -> PipelineModel:
    """The last saved tree of ``variant``; the study runs first if there is none."""
    found = load_latest(spark, f"churn_{variant}", _churn_key(data_dir))
    if found is None:
        save_churn_study(spark, data_dir)
        found = load_latest(spark, f"churn_{variant}", _churn_key(data_dir))
    return found[0]


def score_churn(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Each subscriber's churn probability: the share that churned in the leaf of the tree they fall into.

    Text levels that the tree never saw count as none of the known ones.
    """
    churned = F.get(vector_to_array(F.col("probability")), F.lit(1))
    return model.transform(with_amounts(df)).select("customerID", "Churn", F.coalesce(churned, F.lit(0.0)).alias("churn_probability"))


def tree_importance(spark: SparkSession, trees: dict[str, PipelineModel]) -> DataFrame:
    """Share of every feature in each tree's decrease of impurity, ranked; features without a split have 0."""
    rows = []
    for variant, model in trees.items():
        names, tree = model.stages[-2].getInputCols(), model.stages[-1]
        shares = dict(zip(names, tree.featureImportances.toArray().tolist(), strict=True))
        ranked = sorted(shares, key=lambda name: (-shares[name], name))
        rows += [(variant, name, shares[name], rank) for rank, name in enumerate(ranked, 1)]
    return spark.createDataFrame(rows, "variant string, feature string, importance double, rank int")


# --- queries over a data folder --------------------------------------------------------


def churn_total_charges_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return total_charges(load_subscribers(spark, data_dir))


def churn_category_counts_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return category_counts(load_subscribers(spark, data_dir))


def churn_density_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return densities(load_subscribers(spark, data_dir))


def churn_label_encode_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return label_codes(load_subscribers(spark, data_dir))


def churn_one_hot_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return one_hot_subscribers(load_subscribers(spark, data_dir))


def train_test_split_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return both_splits(load_subscribers(spark, data_dir))


def churn_edited_neighbors_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return edited_neighbors(numeric_points(load_subscribers(spark, data_dir))).select("customerID", "Churn")


def churn_smote_query(spark: SparkSession, data_dir: str) -> DataFrame:
    out = smote(numeric_points(load_subscribers(spark, data_dir)))
    return out.select("customerID", "origin", *NEIGHBOR_FEATURES, "Churn")


def churn_smote_enn_query(spark: SparkSession, data_dir: str) -> DataFrame:
    out = smote_enn(numeric_points(load_subscribers(spark, data_dir)))
    return out.select("customerID", "origin", *NEIGHBOR_FEATURES, "Churn")


def churn_study_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return save_churn_study(spark, data_dir)


def churn_scoring_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn probability of every subscriber, by the saved plain tree."""
    return score_churn(saved_churn_tree(spark, data_dir, "plain"), load_subscribers(spark, data_dir))


def churn_tree_importance_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the saved trees look at, before and after rebalancing."""
    return tree_importance(spark, {v: saved_churn_tree(spark, data_dir, v) for v in ("plain", "rebalanced")})


# --- reference SQL (DuckDB) -----------------------------------------------------------------

_WS = r"\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"

CHURN_TOTAL_CHARGES_SQL = (
    "SELECT customerID, TRY_CAST(regexp_replace(TotalCharges, "
    f"'^[{_WS}\\x{{FEFF}}]+|[{_WS}\\x{{FEFF}}]+$', '', 'g') AS DOUBLE) AS total_charges FROM subscribers"
)

CHURN_CATEGORY_COUNTS_SQL = (
    "WITH l AS ("
    + " UNION ALL ".join(f"SELECT '{c}' AS column_name, CAST({c} AS VARCHAR) AS value, Churn AS churn FROM subscribers" for c in CATEGORY_COLUMNS)
    + "), c AS (SELECT column_name, value, churn, count(*) AS n FROM l GROUP BY ALL), "
    "t AS (SELECT column_name, value, sum(n) AS vn FROM c GROUP BY ALL), "
    "r AS (SELECT *, CAST(row_number() OVER (PARTITION BY column_name ORDER BY vn DESC, value) AS INTEGER) AS value_rank FROM t) "
    "SELECT c.column_name, c.value, c.churn, c.n, r.value_rank, c.n / r.vn AS churn_share FROM c JOIN r USING (column_name, value)"
)

_LABEL_COLUMNS = [
    "gender", "Partner", "Dependents", "PhoneService", "MultipleLines", "InternetService", "OnlineSecurity",
    "OnlineBackup", "DeviceProtection", "TechSupport", "StreamingTV", "StreamingMovies", "Contract",
    "PaperlessBilling", "PaymentMethod", "TotalCharges", "Churn",
]

CHURN_LABEL_ENCODE_SQL = (
    "WITH l AS ("
    + " UNION ALL ".join(f"SELECT DISTINCT '{c}' AS column_name, {c} AS value FROM subscribers WHERE {c} IS NOT NULL" for c in _LABEL_COLUMNS)
    + ") SELECT column_name, value, CAST(row_number() OVER (PARTITION BY column_name ORDER BY value) - 1 AS INTEGER) AS code FROM l"
)

CHURN_DENSITY_SQL = """
WITH p AS (
  SELECT Churn AS churn, 'tenure' AS column_name, CAST(tenure AS DOUBLE) AS x FROM subscribers
  UNION ALL SELECT Churn, 'MonthlyCharges', MonthlyCharges FROM subscribers
  UNION ALL SELECT Churn, 'TotalCharges', TRY_CAST(trim(TotalCharges) AS DOUBLE) FROM subscribers),
s AS (SELECT column_name, churn, count(x) AS n, stddev_samp(x) AS sd, min(x) AS lo, max(x) AS hi FROM p WHERE x IS NOT NULL GROUP BY ALL
      HAVING count(x) >= 2 AND stddev_samp(x) > 0),
g AS (SELECT column_name, churn, n, sd * pow(n, -0.2) AS h, lo, hi, unnest(range(0, 200)) AS point FROM s),
gx AS (SELECT *, (lo - 3 * h) + ((hi + 3 * h) - (lo - 3 * h)) * point / 199.0 AS gx FROM g)
SELECT gx.column_name, gx.churn, CAST(gx.point AS INTEGER) AS point, gx.gx AS x,
       sum(exp(-((gx.gx - p.x) / gx.h) * ((gx.gx - p.x) / gx.h) / 2)) / (gx.n * gx.h * sqrt(2 * pi())) AS density
FROM gx JOIN p ON p.column_name = gx.column_name AND p.churn = gx.churn AND p.x IS NOT NULL
GROUP BY gx.column_name, gx.churn, gx.point, gx.gx, gx.n, gx.h
"""
