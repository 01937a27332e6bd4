"""Repeatable splits, dense row numbers and contiguous folds without a global sort.

Randomness is a hash of ``seed:key`` (the first 60 bits of an MD5), so a row's side
depends only on its key and the seed, never on partitioning or row order, and the
same hash is reproducible in SQL engines that have ``md5``.

Exact sizes (``ceil(0.2 n)`` test rows, quotas per stratum) come from hash-range
buckets: per-bucket counts are small (at most 4096 per stratum per level) and are
the only thing collected; each stratum's boundary bucket is refined once more, and
only the rows of the final boundary sub-bucket are ranked with a window. No window
ever spans a whole table or a whole stratum, so a stratum holding a third of all
rows still splits across many tasks.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablewise.session import cut_lineage

HASH_BITS = 60
LEVEL_BITS = 12
SMALL_BUCKET = 1_000_000


def _c(name: str) -> Column:
    return F.col(f"`{name}`")


def hash60(seed: int | str, cols: Sequence[str]) -> Column:
    """First 60 bits of md5('seed:k1:k2...') as a non-negative BIGINT.

    SQL equivalent: ``('0x' || substr(md5(s), 1, 15))::BIGINT`` with
    ``s = seed || ':' || k1 || ':' || ...``; NULL parts are written as empty text.
    """
    parts = [F.lit(str(seed))] + [F.coalesce(_c(c).cast("string"), F.lit("")) for c in cols]
    text = F.concat_ws(":", *parts)
    return F.conv(F.substring(F.md5(text), 1, 15), 16, 10).cast("long")


def _quota(n: int, size: float, rounding: str) -> int:
    raw = n * size
    if rounding == "ceil":
        return int(math.ceil(raw - 1e-9))
    if rounding == "floor":
        return int(math.floor(raw + 1e-9))
    raise ValueError("rounding must be 'ceil' or 'floor'")


def _bucket_counts(df: DataFrame, strata: list[str], bucket: Column) -> dict:
    rows = df.groupBy(*[_c(s) for s in strata], bucket.alias("__b")).count().collect()
    out: dict = {}
    for r in rows:
        key = tuple(r[s] for s in strata)
        out.setdefault(key, {})[r["__b"]] = r["count"]
    return out


def _boundary(counts: dict, need: int) -> tuple[int, int]:
    """Bucket holding the need-th row (0-based) and how many of its rows are still needed."""
    seen = 0
    for b in sorted(counts):
        if seen + counts[b] > need:
            return b, need - seen
        seen += counts[b]
    return (max(counts) + 1 if counts else 0), 0


def _key_literal(strata: list[str], key: tuple) -> Column:
    cond = F.lit(True)
    for s, v in zip(strata, key):
        cond = cond & _c(s).eqNullSafe(F.lit(v))
    return cond


def split_by_quota(
    df: DataFrame,
    quotas: dict,
    strata: list[str],
    key_cols: Sequence[str],
    seed: int | str,
    flag: str = "is_test",
) -> DataFrame:
    """Mark, per stratum, the ``quotas[stratum]`` rows with the smallest hash as test.

    Ties in the hash (identical keys) are broken by the key itself.
    """
    h = hash60(seed, key_cols)
    work = df.withColumn("__h", h)
    lvl1 = F.shiftright(F.col("__h"), HASH_BITS - LEVEL_BITS)
    counts1 = _bucket_counts(work, strata, lvl1)
    plan = {}
    for key, cnt in counts1.items():
        b1, rem = _boundary(cnt, quotas.get(key, 0))
        plan[key] = [b1, cnt.get(b1, 0), rem, None]

    # Refine boundary buckets that are still large.
    big = [k for k, p in plan.items() if p[1] > SMALL_BUCKET]
    if big:
        lvl2 = F.shiftright(F.col("__h"), HASH_BITS - 2 * LEVEL_BITS) % (1 << LEVEL_BITS)
        cond = F.lit(False)
        for k in big:
            cond = cond | (_key_literal(strata, k) & (lvl1 == plan[k][0]))
        counts2 = _bucket_counts(work.filter(cond), strata, lvl2)
        for k in big:
            b2, rem2 = _boundary(counts2.get(k, {}), plan[k][2])
            plan[k][2], plan[k][3] = rem2, b2

    # Per-row decision from the small plan, encoded as literals.
    decide_before = F.lit(False)
    in_boundary = F.lit(False)
    remaining = F.lit(0)
    for key, (b1, _n, rem, b2) in plan.items():
        same = _key_literal(strata, key)
        if b2 is None:
            lvl2_expr = None
            before = lvl1 < b1
            at = lvl1 == b1
        else:
            lvl2_expr = F.shiftright(F.col("__h"), HASH_BITS - 2 * LEVEL_BITS) % (1 << LEVEL_BITS)
            before = (lvl1 < b1) | ((lvl1 == b1) & (lvl2_expr < b2))
            at = (lvl1 == b1) & (lvl2_expr == b2)
        decide_before = F.when(same, before).otherwise(decide_before)
        in_boundary = F.when(same, at).otherwise(in_boundary)
        remaining = F.when(same, F.lit(rem)).otherwise(remaining)

    work = work.withColumn("__at", in_boundary).withColumn("__rem", remaining)
    outside = work.filter(~F.col("__at")).withColumn(flag, decide_before)
    # Inside rows of one stratum all share its boundary bucket, so this window sees
    # at most one (small) bucket per stratum.
    w = Window.partitionBy(*[_c(s) for s in strata], lvl1).orderBy(F.col("__h"), *[_c(k) for k in key_cols])
    inside = (
        work.filter(F.col("__at"))
        .withColumn("__rn", F.row_number().over(w))
        .withColumn(flag, F.col("__rn") <= F.col("__rem"))
        .drop("__rn")
    )
    return outside.unionByName(inside).drop("__h", "__at", "__rem")


def train_test_split(
    df: DataFrame,
    key_cols: Sequence[str],
    test_size: float = 0.2,
    seed: int | str = 42,
    rounding: str = "ceil",
    flag: str = "is_test",
) -> DataFrame:
    """Shuffled split with exactly ceil (or floor) of ``test_size * n`` test rows."""
    n = df.count()
    return split_by_quota(df, {(): _quota(n, test_size, rounding)}, [], key_cols, seed, flag)


def stratified_quotas(counts: dict, test_size: float, total_rounding: str = "ceil") -> dict:
    """Largest-remainder quotas: floor per stratum, then the remaining slots one each to
    the largest fractional parts, ties to the larger stratum, then the smaller value."""
    n = sum(counts.values())
    total = _quota(n, test_size, total_rounding)
    base = {k: int(math.floor(c * test_size + 1e-9)) for k, c in counts.items()}
    left = total - sum(base.values())

    def order(item):
        k, c = item
        frac = c * test_size - math.floor(c * test_size + 1e-9)
        return (-round(frac, 9), -c, tuple("" if v is None else v for v in k))

    for k, _c_ in sorted(counts.items(), key=order)[: max(left, 0)]:
        base[k] += 1
    return base


def stratified_split(
    df: DataFrame,
    strata: list[str],
    key_cols: Sequence[str],
    test_size: float = 0.2,
    seed: int | str = 42,
    flag: str = "is_test",
) -> DataFrame:
    """Split that keeps each stratum's share; per-stratum counts (one row per stratum)
    are the only thing collected."""
    rows = df.groupBy(*[_c(s) for s in strata]).count().collect()
    counts = {tuple(r[s] for s in strata): r["count"] for r in rows}
    return split_by_quota(df, stratified_quotas(counts, test_size), strata, key_cols, seed, flag)


def row_index(df: DataFrame, *order: str | Column, out: str = "row_index") -> DataFrame:
    """Dense 0-based row numbers by any sort keys, NULL first; ties follow the other columns.

    Ranges of the keys are numbered apart and shifted by the rows before them, so no window grows with
    the table. The checkpoint keeps the ranges the same for both steps; their sizes are all that is shared.
    """
    keys = {f"__key{i}": F.col(f"`{c}`") if isinstance(c, str) else c for i, c in enumerate(order)}
    ties = [F.col(f"`{f.name}`") for f in df.schema.fields if not isinstance(f.dataType, (T.MapType, T.VariantType))]
    by = [*keys, *ties]
    dealt = cut_lineage(df.withColumns(keys).repartitionByRange(*by).withColumn("__range", F.spark_partition_id()))
    before = Window.orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)
    shifts = dealt.groupBy("__range").agg(F.count("*").alias("__n")).select("__range", F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__shift"))
    place = F.row_number().over(Window.partitionBy("__range").orderBy(*by)) - 1
    return dealt.join(F.broadcast(shifts), "__range").withColumn(out, place + F.col("__shift")).drop("__range", "__shift", *keys)


def contiguous_fold(index: Column, n: int, k: int) -> Column:
    """Fold 1..k of a 0-based row index: contiguous, the first n mod k folds one row larger."""
    base, extra = divmod(n, k)
    big = extra * (base + 1)
    return F.when(index < big, F.floor(index / (base + 1))).otherwise(
        F.lit(extra) + F.floor((index - big) / F.lit(max(base, 1)))
    ).cast("int") + 1
