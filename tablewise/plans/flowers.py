"""Species from four measurements: least squares on the class number, with the score
truncated toward zero and named (0 setosa, 1 versicolor, anything else virginica)."""

from __future__ import annotations

import json

from pyspark.ml import PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewise.functions.columns import truncate_to_label
from tablewise.operators import metrics
from tablewise.operators.models import save_pipeline
from tablewise.operators.split import contiguous_fold, row_index, train_test_split

# Class names by class number, as the species decoder reads them.
SPECIES = ["setosa", "versicolor"]
OTHER_SPECIES = "virginica"


def _pipeline(features: list[str], label: str) -> tuple[VectorAssembler, LinearRegression]:
    return (
        VectorAssembler(inputCols=features, outputCol="features"),
        LinearRegression(featuresCol="features", labelCol=label, predictionCol="score", regParam=0.0, solver="normal"),
    )


def classify(
    df: DataFrame, id_col: str, features: list[str], label: str, key: str = "", seed: int = 42, folds: int = 5
) -> tuple[DataFrame, list[float]]:
    """Returns the test predictions and the cross-validated r2 of each fold of the training rows.

    The model is saved under ``key``, with these scores and their mean beside it. Folds are contiguous in ``id_col`` order, the first n mod k one row larger.
    """
    data = df.withColumn(label, F.col(label).cast("double"))
    split = train_test_split(data, [id_col], 0.2, seed).persist()
    complete = F.lit(True)
    for f in features + [label]:
        complete = complete & F.col(f).isNotNull() & ~F.isnan(F.col(f))
    # Rows with a missing measurement or label are not fitted on; test rows keep a NULL score.
    train = split.filter(~F.col("is_test") & complete)
    test = split.filter(F.col("is_test"))
    assembler, reg = _pipeline(features, label)
    model = PipelineModel(stages=[assembler.setHandleInvalid("keep"), reg.fit(assembler.transform(train))])
    score = F.when(complete, F.col("score"))
    scored = model.transform(test).select(
        id_col, F.col(label).cast("int").alias(label), score.alias("score"),
        truncate_to_label(score, SPECIES, OTHER_SPECIES).alias("species"),
    )
    n = train.count()
    indexed = row_index(train, id_col).withColumn("fold", contiguous_fold(F.col("row_index"), n, folds))
    indexed = indexed.filter(complete).persist()

    def fold_r2(k):
        fit_rows = indexed.filter(F.col("fold") != k)
        held = indexed.filter(F.col("fold") == k)
        m = reg.fit(assembler.transform(fit_rows))
        return metrics.regression_scores(m.transform(assembler.transform(held)), label, "score")["r2"]

    from concurrent.futures import ThreadPoolExecutor

    # Folds are independent fits: run them as concurrent jobs.
    with ThreadPoolExecutor(max_workers=folds) as pool:
        r2 = list(pool.map(fold_r2, range(1, folds + 1)))
    indexed.unpersist()
    split.unpersist()
    path = save_pipeline(df.sparkSession, model, "flower_classifier", key)
    report = json.dumps({"fold_r2": r2, "mean_r2": sum(r2) / folds})
    df.sparkSession.createDataFrame([(report,)], "value string").write.text(f"{path}/metrics")
    return scored, r2
