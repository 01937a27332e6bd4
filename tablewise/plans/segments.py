"""Customer segmentation with k-means on unscaled numeric features.

Runs from several seeds (Spark's k-means|| start) take their steps together, one pass
over the rows a step, and the lowest-cost run is polished with Lloyd steps (assign to
the nearest centroid, ties to the lower number; move centroids to member means) until
the partition is a fixed point. Clusters are then renumbered by centroid, ascending, so
the labels do not depend on the seed. The driver holds centroids and their sums only.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewise.session import latest_model, mark_complete, new_model_dir


def _squares(features: list[str], centroids: list[list[float]]) -> Column:
    """Squared distances to all centroids."""
    return F.array(*[sum((F.col(f) - F.lit(c[j])) ** 2 for j, f in enumerate(features)) for c in centroids])


def _nearest(features: list[str], centroids: list[list[float]]) -> Column:
    """Index of the nearest centroid, the lowest index on ties."""
    arr = _squares(features, centroids)
    return (F.array_position(arr, F.array_min(arr)) - 1).cast("int")


def polish(points: DataFrame, features: list[str], centroids: list[list[float]]) -> list[list[float]]:
    """Lloyd steps until no row changes its cluster: each centroid is then the mean of the rows nearest to it.

    An empty cluster starts anew at the row farthest from its centroid. Fewer centroids come back if
    there are fewer distinct rows.
    """
    k, before = len(centroids), None
    while True:
        away = F.sqrt(sum((F.col(f) - F.get(F.array(*[F.lit(c[j]) for c in centroids]), F.col("cluster"))) ** 2 for j, f in enumerate(features)))
        moved = F.lit(True) if before is None else F.col("cluster") != _nearest(features, before)
        rows = (
            points.withColumn("cluster", _nearest(features, centroids))
            .groupBy("cluster")
            .agg(
                F.count_if(moved).alias("moved"),
                F.max(F.struct(away.alias("away"), *features)).alias("farthest"),
                *[F.avg(f).alias(f) for f in features],
            )
            .collect()
        )
        means = [[r[f] for f in features] for r in sorted(rows, key=lambda r: r["cluster"])]
        far = sorted((r["farthest"] for r in rows if r["farthest"]["away"] > 0), key=lambda x: -x["away"])
        new = [[x[f] for f in features] for x in far[: k - len(means)]]
        if not new and not any(r["moved"] for r in rows):
            return means
        before, centroids = (centroids if len(means) == len(centroids) and not new else None), means + new


def _assign(rows: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """What ``rows`` (features by rows) add to each centroid of ``starts`` (runs, k, features): count, squared distances, sums."""
    runs, k, _ = starts.shape
    least, near = np.full((runs, rows.shape[1]), np.inf), np.zeros((runs, rows.shape[1]), np.int64)
    for c in range(k):
        away = sum((x - starts[:, c, j, None]) ** 2 for j, x in enumerate(rows))
        np.copyto(near, c, where=away < least)
        np.minimum(least, away, out=least)
    sums = [[np.bincount(n, w, k) for w in (None, d, *rows)] for n, d in zip(near, least, strict=True)]
    return np.array(sums, float).transpose(0, 2, 1)


def _step(points: DataFrame, features: list[str], groups: list[np.ndarray]) -> list[np.ndarray]:
    """The sums of ``_assign`` over all rows, for every group of runs, from one pass; a task returns its sums alone."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = [np.zeros((*g.shape[:2], 2 + len(features))) for g in groups]
        for batch in batches:
            rows = np.array([c.to_numpy(zero_copy_only=False) for c in batch.columns])
            for whole, g in zip(total, groups, strict=True):
                whole += _assign(rows, g)
        yield pa.RecordBatch.from_arrays([pa.array([np.concatenate([t.ravel() for t in total]).tobytes()])], names=["sums"])

    parts = points.select(*features).mapInArrow(run, "sums binary").collect()
    flat = np.sum([np.frombuffer(r["sums"]) for r in parts], axis=0)
    shapes = [(*g.shape[:2], 2 + len(features)) for g in groups]
    ends = np.cumsum([np.prod(x) for x in shapes])[:-1]
    return [x.reshape(shape) for x, shape in zip(np.split(flat, ends), shapes, strict=True)]


def best_centroids(
    points: DataFrame, features: list[str], ks: Sequence[int], seeds: int = 10, base_seed: int = 1, max_steps: int = 300
) -> dict[int, list[list[float]]]:
    """For each k the centroids of the run with the least cost, of one run per seed.

    All runs of all k take their Lloyd steps together, so a step is one pass over ``points`` whatever
    the number of runs. A run leaves when its centroids stand still.
    """
    # Steps are short and many: as many tasks as cores, however many partitions there were.
    dealt = points.repartition(points.sparkSession.sparkContext.defaultParallelism).persist()
    vec = VectorAssembler(inputCols=features, outputCol="__v").transform(points).select("__v").persist()
    try:
        def start(run):
            centers = KMeans(k=run[0], seed=run[1], maxIter=0, featuresCol="__v").fit(vec).clusterCenters()
            return np.array(centers, float).reshape(-1, len(features))

        runs = [(k, base_seed + i) for k in ks for i in range(seeds)]
        with ThreadPoolExecutor(max_workers=8) as pool:
            moving = list(zip([k for k, _ in runs], pool.map(start, runs), strict=True))
    finally:
        vec.unpersist()
    best: dict[int, tuple[float, list[list[float]]]] = {}
    step = 0
    while moving:
        # Runs with equally many centroids are worked out as one array.
        alike = [[m for m in moving if len(m[1]) == n] for n in sorted({len(c) for _, c in moving})]
        sums = _step(dealt, features, [np.stack([c for _, c in group]) for group in alike])
        moving = []
        for (k, now), s in ((m, s) for group, made in zip(alike, sums, strict=True) for m, s in zip(group, made, strict=True)):
            new = np.where(s[:, :1] > 0, s[:, 2:] / np.maximum(s[:, :1], 1), now)
            if step < max_steps and not np.array_equal(new, now):
                moving.append((k, new))
            elif k not in best or s[:, 1].sum() < best[k][0]:
                best[k] = s[:, 1].sum(), now.tolist()
        step += 1
    dealt.unpersist()
    return {k: centroids for k, (_, centroids) in best.items()}


def partitions(points: DataFrame, features: list[str], ks: Sequence[int], seeds: int) -> dict[int, list[list[float]]]:
    """Centroids of the best partition for each k, in ascending order; each is the mean of the rows nearest to it."""
    complete = points.dropna(subset=features).select(*[F.col(f).cast("double").alias(f) for f in features]).persist()
    try:
        return {k: sorted(polish(complete, features, c)) for k, c in best_centroids(complete, features, ks, seeds).items()}
    finally:
        complete.unpersist()


def segment(points: DataFrame, features: list[str], k: int = 5, seeds: int = 10) -> tuple[DataFrame, list[list[float]]]:
    """Assignments (cluster 0..k-1, numbered by centroid ascending) and centroids.

    Rows with a missing feature are kept, with a NULL cluster; they take no part in fitting.
    """
    cents = partitions(points, features, [k], seeds)[k]
    return points.withColumn("cluster", _nearest(features, cents)), cents


def save_centroids(spark: SparkSession, centroids: list[list[float]], features: list[str], name: str, key: str) -> None:
    """Save centroids as a small table, so that later points can be placed without fitting again."""
    path = new_model_dir(spark, name, key)
    fields = ", ".join(["cluster int", *(f"`{f}` double" for f in features)])
    spark.createDataFrame([(i, *c) for i, c in enumerate(centroids)], fields).write.parquet(f"{path}/centroids")
    mark_complete(spark, path)


def load_centroids(spark: SparkSession, features: list[str], name: str, key: str) -> list[list[float]] | None:
    """The newest saved centroids in cluster order, or None."""
    path = latest_model(spark, name, key)
    if path is None:
        return None
    rows = spark.read.parquet(f"{path}/centroids").orderBy("cluster").collect()
    return [[r[f] for f in features] for r in rows]


def place(points: DataFrame, features: list[str], centroids: list[list[float]]) -> DataFrame:
    """Add each point's nearest cluster, its distance and that centroid; NULL where a feature is missing."""
    placed = points.withColumn("cluster", _nearest(features, centroids))
    own = {f: F.get(F.array(*[F.lit(c[j]) for c in centroids]), F.col("cluster")) for j, f in enumerate(features)}
    distance = F.sqrt(sum((F.col(f) - own[f]) ** 2 for f in features))
    return placed.withColumns({"distance": distance, **{f"centroid_{f}": own[f] for f in features}})


def elbow(points: DataFrame, features: list[str], ks=range(1, 11), seeds: int = 10) -> DataFrame:
    """Within-cluster sum of squares per k; k = 1 is exact: the sum of n * var_pop."""
    one = points.dropna(subset=features).agg(*[(F.count(f) * F.var_pop(f)).alias(f) for f in features]).collect()[0]

    found = partitions(points, features, [k for k in ks if k > 1], seeds)
    # A row counts for its nearest centroid; all k are summed in one pass.
    costs = [F.sum(F.array_min(_squares(features, c))).alias(str(k)) for k, c in found.items()]
    cost = points.dropna(subset=features).agg(F.sum(F.lit(0.0)), *costs).first().asDict()
    cost["1"] = sum(one[f] or 0.0 for f in features)
    rows = [(k, float(cost[str(k)] or 0.0)) for k in ks]
    return points.sparkSession.createDataFrame(rows, "k int, wcss double")


def profile(assigned: DataFrame, features: list[str]) -> DataFrame:
    return assigned.filter(F.col("cluster").isNotNull()).groupBy("cluster").agg(
        F.count(F.lit(1)).alias("n"), *[F.avg(f).alias(f"mean_{f}") for f in features]
    )
