"""Model helpers: cache training rows in few partitions, persist fitted pipelines, and
read split statistics of saved tree ensembles."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewise.session import latest_model, mark_complete, new_model_dir

#: Rows that make a task of a fit worth starting, and rows that one task should not exceed.
LEAST_TASK_ROWS, MOST_TASK_ROWS = 4_000, 500_000


def training_tasks(n_rows: int, cores: int) -> int:
    """Partitions for ``n_rows`` training rows: one a core, fewer for few rows, more for very many."""
    return max(1, min(cores, n_rows // LEAST_TASK_ROWS), -(-n_rows // MOST_TASK_ROWS))


@contextmanager
def training_rows(df: DataFrame) -> Iterator[DataFrame]:
    """All rows of ``df``, cached in even partitions, about one a core.

    Tree models pass over the rows once a level, hundreds of times a fit, with a task per partition. Over
    the many small partitions that a shuffle leaves, starting tasks takes longer than the work in them.
    """
    made = df.persist()
    try:
        rows = made.repartition(training_tasks(made.count(), df.sparkSession.sparkContext.defaultParallelism)).persist()
        rows.count()
    finally:
        made.unpersist()
    try:
        yield rows
    finally:
        rows.unpersist()


def save_pipeline(spark: SparkSession, model: PipelineModel, name: str, key: str) -> str:
    """Save a whole fitted pipeline (preparation and models) to a fresh folder."""
    path = new_model_dir(spark, name, key)
    model.write().save(path)
    mark_complete(spark, path)
    return path


def load_latest(spark: SparkSession, name: str, key: str) -> tuple[PipelineModel, str] | None:
    path = latest_model(spark, name, key)
    if path is None:
        return None
    return PipelineModel.load(path), path


def tree_split_stats(spark: SparkSession, model_path: str, feature_names: Sequence[str]) -> DataFrame:
    """Per feature of a saved tree ensemble: split count, total and mean gain, mean
    rows reached, and total gain weighted by rows reached.

    Reads the node table Spark writes with every tree model (``data`` Parquet:
    ``treeID``, ``nodeData`` with ``gain``, ``rawCount`` and ``split.featureIndex``)
    and aggregates it like any other table.
    """
    nodes = spark.read.parquet(f"{model_path}/data").select("nodeData.*")
    inner = nodes.filter(F.col("leftChild") >= 0)
    names = F.array(*[F.lit(n) for n in feature_names])
    return (
        inner.groupBy(F.col("split.featureIndex").alias("feature_index"))
        .agg(
            F.count(F.lit(1)).alias("splits"),
            F.sum("gain").alias("total_gain"),
            F.avg("gain").alias("mean_gain"),
            F.avg("rawCount").alias("mean_cover"),
            F.sum(F.col("gain") * F.col("rawCount")).alias("weighted_gain"),
        )
        .select(F.get(names, F.col("feature_index")).alias("feature"), "*")
    )


def stage_path(pipeline_path: str, model: PipelineModel, stage) -> str:
    """Folder of one stage inside a saved PipelineModel."""
    idx = model.stages.index(stage)
    width = len(str(len(model.stages)))
    return f"{pipeline_path}/stages/{idx:0{width}d}_{stage.uid}"
