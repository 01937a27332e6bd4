"""Joins and row selection: size-checked broadcasts, dedupe, anti/semi joins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# A side is broadcast only when its row count is at or under this bound.
BROADCAST_MAX_ROWS = 2_000_000


def _c(name: str) -> Column:
    return F.col(f"`{name}`")


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Broadcast hint for a side proven small by counting it; otherwise leave the
    choice to the planner (shuffle join, with adaptive skew handling)."""
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def left_join_small(big: DataFrame, small: DataFrame, on: list[str]) -> DataFrame:
    """Left join keeping fan-out; the small side is broadcast when its size allows."""
    return big.join(broadcast_if_small(small), on=on, how="left")


def full_join_dimension(facts: DataFrame, dim: DataFrame, key: str) -> DataFrame:
    """Full outer join of a fact table with a dimension keyed by ``key``.

    Planned as a broadcast left join plus the dimension rows whose key never occurs
    in the facts, so the fact table is not shuffled on a key that may be skewed.
    """
    joined = facts.join(broadcast_if_small(dim), on=key, how="left")
    seen = facts.select(_c(key)).distinct()
    unmatched = dim.join(seen, on=key, how="left_anti")
    return joined.unionByName(unmatched, allowMissingColumns=True)


def dedupe_first(df: DataFrame, cols: Sequence[str], order_by: str) -> DataFrame:
    """Keep the row with the smallest ``order_by`` of each group of equal ``cols``
    (NULL equal to NULL); an aggregate of ``min(struct(order_by, row))``, so a
    hot group is combined map-side instead of sorted in one task."""
    others = [c for c in df.columns if c not in cols]
    agg = df.groupBy(*[_c(c) for c in cols]).agg(
        F.min(F.struct(_c(order_by).alias("__o"), *[_c(c) for c in others if c != order_by])).alias("__m")
    )
    return agg.select(
        *[_c(c) for c in cols],
        F.col("__m.__o").alias(order_by),
        *[F.col(f"__m.`{c}`").alias(c) for c in others if c != order_by],
    ).select([_c(c) for c in df.columns])


def exclude(df: DataFrame, rows: DataFrame, key: list[str]) -> DataFrame:
    return df.join(rows.select(key), on=key, how="left_anti")


def keep(df: DataFrame, rows: DataFrame, key: list[str]) -> DataFrame:
    return df.join(rows.select(key), on=key, how="left_semi")


def first_in_group(df: DataFrame, partition: list[str], order: list[Column]) -> DataFrame:
    w = Window.partitionBy(*[_c(p) for p in partition]).orderBy(*order)
    return df.withColumn("__rn", F.row_number().over(w)).filter("__rn = 1").drop("__rn")
