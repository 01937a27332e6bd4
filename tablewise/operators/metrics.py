"""Evaluation as aggregates over (label, prediction) tables: errors, class metrics,
confusion counts and reports. Each metric is one pass with partial aggregation."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _c(name: str) -> Column:
    return F.col(f"`{name}`")


def mse_expr(label: str, prediction: str) -> Column:
    return F.avg(F.pow(_c(label).cast("double") - _c(prediction).cast("double"), 2))


def regression_scores(df: DataFrame, label: str, prediction: str) -> dict:
    """n, rmse, mse, r2 (1 - mse / population variance of labels) and mean label."""
    row = df.agg(
        F.count(F.lit(1)).alias("n"),
        mse_expr(label, prediction).alias("mse"),
        F.var_pop(_c(label).cast("double")).alias("var"),
        F.avg(_c(label).cast("double")).alias("mean"),
    ).collect()[0]
    mse = row["mse"]
    return {
        "n": row["n"],
        "mse": mse,
        "rmse": None if mse is None else mse**0.5,
        "r2": None if (mse is None or not row["var"]) else 1 - mse / row["var"],
        "mean": row["mean"],
    }


def multi_target_mse(df: DataFrame, pairs: list[tuple[str, str]]) -> Column:
    """Plain mean over targets of each target's mean squared error (an aggregate)."""
    return reduce(lambda a, b: a + b, [mse_expr(l, p) for l, p in pairs]) / F.lit(len(pairs))


def confusion_counts(df: DataFrame, label: str, prediction: str, positive=1) -> dict:
    row = df.agg(
        F.count_if((_c(label) != positive) & (_c(prediction) != positive)).alias("tn"),
        F.count_if((_c(label) != positive) & (_c(prediction) == positive)).alias("fp"),
        F.count_if((_c(label) == positive) & (_c(prediction) != positive)).alias("fn"),
        F.count_if((_c(label) == positive) & (_c(prediction) == positive)).alias("tp"),
    ).collect()[0]
    return row.asDict()


def binary_summary(counts: dict) -> dict:
    tn, fp, fn, tp = counts["tn"], counts["fp"], counts["fn"], counts["tp"]
    n = tn + fp + fn + tp
    return {
        "accuracy": (tp + tn) / n if n else None,
        "precision": tp / (tp + fp) if (tp + fp) else 0.0,
        **counts,
    }


def classification_report(df: DataFrame, label: str, prediction: str) -> DataFrame:
    """Per class precision, recall, f1 and support; accuracy; macro and weighted means.

    Class statistics are one aggregate over the union of label and prediction
    values; the summary rows are computed from those few rows.
    """
    y, p = _c(label).cast("string"), _c(prediction).cast("string")
    events = df.select(
        F.explode(
            F.array(
                F.struct(y.alias("cls"), F.lit(1).alias("sup"), (y == p).cast("int").alias("tp"), F.lit(0).alias("pred")),
                F.struct(p.alias("cls"), F.lit(0).alias("sup"), F.lit(0).alias("tp"), F.lit(1).alias("pred")),
            )
        ).alias("e")
    ).select("e.*")
    per = events.groupBy("cls").agg(
        F.sum("sup").alias("support"), F.sum("tp").alias("tp"), F.sum("pred").alias("predicted")
    )
    prec = F.coalesce(F.try_divide(F.col("tp").cast("double"), F.col("predicted")), F.lit(0.0))
    rec = F.coalesce(F.try_divide(F.col("tp").cast("double"), F.col("support")), F.lit(0.0))
    f1 = F.coalesce(F.try_divide(2 * prec * rec, prec + rec), F.lit(0.0))
    per = per.select(
        F.col("cls").alias("class"), prec.alias("precision"), rec.alias("recall"), f1.alias("f1"),
        F.col("support").cast("long").alias("support"), F.col("tp"),
    )
    total = per.agg(
        F.sum("support").alias("n"),
        F.sum("tp").alias("tp"),
        F.avg("precision").alias("mp"), F.avg("recall").alias("mr"), F.avg("f1").alias("mf"),
        F.sum(F.col("precision") * F.col("support")).alias("wp"),
        F.sum(F.col("recall") * F.col("support")).alias("wr"),
        F.sum(F.col("f1") * F.col("support")).alias("wf"),
    )
    acc = F.col("tp") / F.col("n")

    def row(name, p_, r_, f_):
        return F.struct(
            F.lit(name).alias("class"), p_.alias("precision"), r_.alias("recall"), f_.alias("f1"),
            F.col("n").cast("long").alias("support"),
        )

    summary = total.select(
        F.explode(
            F.array(
                row("accuracy", acc, F.lit(None).cast("double"), acc),
                row("macro avg", F.col("mp"), F.col("mr"), F.col("mf")),
                row("weighted avg", F.col("wp") / F.col("n"), F.col("wr") / F.col("n"), F.col("wf") / F.col("n")),
            )
        ).alias("s")
    ).select("s.*")
    return per.drop("tp").unionByName(summary)
