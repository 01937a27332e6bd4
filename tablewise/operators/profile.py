"""Table profiling: shapes, null counts, duplicates, distinct counts, frequencies,
summaries, correlations, histograms and scaling statistics.

Each profile is one aggregate pass over its input (partial aggregation on every
task, a small final merge), reshaped with ``unpivot``/``explode`` afterwards. Global
statistics needed per row (min, max, mean, deviation) are one struct-valued scalar
subquery, which Spark computes once and inlines, instead of a join.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablewise.operators.quantiles import exact_quantiles, value_grid


def _c(name: str) -> Column:
    return F.col(f"`{name}`")


def type_name(dt: T.DataType) -> str:
    """Lower-case simple Spark type name, e.g. bigint, double, string, timestamp_ntz."""
    return dt.simpleString().lower()


def column_profile(df: DataFrame, table_name: str) -> DataFrame:
    """Per column: position, type, row count, column count, non-null and null counts."""
    fields = df.schema.fields
    agg = df.agg(
        F.count(F.lit(1)).alias("__n"),
        *[F.count(_c(f.name)).alias(f"__nn{i}") for i, f in enumerate(fields)],
    )
    entries = [
        F.struct(
            F.lit(f.name).alias("column_name"),
            F.lit(i + 1).alias("position"),
            F.lit(type_name(f.dataType)).alias("data_type"),
            F.col(f"__nn{i}").alias("non_null"),
        )
        for i, f in enumerate(fields)
    ]
    return agg.select(F.col("__n").alias("n_rows"), F.explode(F.array(*entries)).alias("e")).select(
        F.lit(table_name).alias("table_name"),
        "e.column_name",
        F.col("e.position").cast("int").alias("position"),
        "e.data_type",
        "n_rows",
        F.lit(len(fields)).cast("int").alias("n_columns"),
        F.col("e.non_null").alias("non_null"),
        (F.col("n_rows") - F.col("e.non_null")).alias("nulls"),
    )


def duplicate_count(df: DataFrame, table_name: str, cols: Sequence[str] | None = None) -> DataFrame:
    """Rows beyond the first of each set of equal rows (NULL equal to NULL)."""
    keys = [_c(c) for c in (cols or df.columns)]
    groups = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("__c"))
    return groups.agg(
        F.sum("__c").alias("n_rows"), F.count(F.lit(1)).alias("n_distinct")
    ).select(
        F.lit(table_name).alias("table_name"),
        F.coalesce("n_rows", F.lit(0)).cast("long").alias("n_rows"),
        F.col("n_distinct").cast("long"),
        (F.coalesce("n_rows", F.lit(0)) - F.col("n_distinct")).cast("long").alias("duplicate_rows"),
    )


def distinct_profile(df: DataFrame, cols: Sequence[str], prefix: str) -> DataFrame:
    """Exact distinct non-NULL count and NULL presence per column, as rows."""
    agg = df.agg(
        *[F.count_distinct(_c(c)).alias(f"__d{i}") for i, c in enumerate(cols)],
        *[F.bool_or(_c(c).isNull()).alias(f"__h{i}") for i, c in enumerate(cols)],
    )
    entries = [
        F.struct(
            F.lit(f"{prefix}.{c}").alias("source"),
            F.col(f"__d{i}").alias("n_distinct"),
            F.coalesce(F.col(f"__h{i}"), F.lit(False)).alias("has_null"),
        )
        for i, c in enumerate(cols)
    ]
    return agg.select(F.explode(F.array(*entries)).alias("e")).select("e.*")


def value_counts(df: DataFrame, col: str, source: str) -> DataFrame:
    """Frequency and percentage share of each non-NULL value of one column."""
    counts = df.filter(_c(col).isNotNull()).groupBy(_c(col).cast("string").alias("value")).agg(
        F.count(F.lit(1)).alias("n")
    )
    total = df.select(F.count(_c(col))).scalar()
    return counts.select(
        F.lit(source).alias("source"), "value", "n", (F.lit(100.0) * F.col("n") / total).alias("share")
    )


def describe(df: DataFrame, cols: Sequence[str], exact: bool = True, accuracy: int = 10000) -> DataFrame:
    """n, mean, sample std, min, quartiles (interpolated), max for each column.

    ``exact=True`` finds the order statistics by bracket narrowing
    (``operators.quantiles``), which never holds a column in one task and
    starts from the pass that makes the other statistics;
    ``exact=False`` uses the mergeable ``percentile_approx`` sketch (rank error
    1/accuracy) in the same single pass as the other statistics.
    """
    probs = [0.25, 0.5, 0.75]
    aggs = []
    for i, c in enumerate(cols):
        x = _c(c).cast("double")
        aggs.append(
            F.struct(
                F.lit(c).alias("column_name"),
                F.count(x).alias("n"),
                F.avg(x).alias("mean"),
                F.stddev_samp(x).alias("std"),
                F.min(x).alias("min"),
                F.max(x).alias("max"),
                (value_grid(c) if exact else F.percentile_approx(x, probs, accuracy)).alias("q"),
            ).alias(f"s{i}")
        )
    one = df.agg(*aggs)
    if exact:
        stats = one.first()
        quartiles = exact_quantiles(df, cols, probs, [s["q"] for s in stats])
        rows = df.sparkSession.createDataFrame(
            [(*s[:-1], quartiles[s["column_name"]]) for s in stats],
            "column_name string, n long, mean double, std double, min double, max double, q array<double>",
        )
    else:
        rows = one.select(F.inline(F.array(*[F.col(f"s{i}") for i in range(len(cols))])))
    return rows.select(
        "column_name",
        "n",
        "mean",
        F.when(F.col("n") >= 2, F.col("std")).alias("std"),
        "min",
        F.get(F.col("q"), 0).alias("p25"),
        F.get(F.col("q"), 1).alias("median"),
        F.get(F.col("q"), 2).alias("p75"),
        "max",
    )


def pearson_expr(a: Column, b: Column) -> tuple[Column, Column]:
    """(n, r) over rows where both are non-NULL; r NULL for a constant side or n < 2."""
    n = F.regr_count(a, b)
    sxx = F.regr_sxx(a, b)
    syy = F.regr_syy(a, b)
    sxy = F.regr_sxy(a, b)
    r = F.when((n >= 2) & (sxx > 0) & (syy > 0), sxy / F.sqrt(sxx * syy))
    return n, r


def correlation_pairs(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Pearson r of every ordered pair, diagonal included, from one aggregate."""
    aggs, entries = [], []
    for i, a in enumerate(cols):
        for j, b in enumerate(cols):
            if j < i:
                continue
            n, r = pearson_expr(_c(a).cast("double"), _c(b).cast("double"))
            if i == j:
                r = F.when(r.isNotNull(), F.lit(1.0))
            aggs += [n.alias(f"n{i}_{j}"), r.alias(f"r{i}_{j}")]
    one = df.agg(*aggs)
    for i, a in enumerate(cols):
        for j, b in enumerate(cols):
            lo, hi = min(i, j), max(i, j)
            entries.append(
                F.struct(
                    F.lit(a).alias("col_a"),
                    F.lit(b).alias("col_b"),
                    F.col(f"n{lo}_{hi}").cast("long").alias("n"),
                    F.col(f"r{lo}_{hi}").alias("r"),
                )
            )
    return one.select(F.explode(F.array(*entries)).alias("e")).select("e.*")


def target_correlations(df: DataFrame, cols: Sequence[str], target: str) -> DataFrame:
    """Each column's r with the target.

    Computed in long form, (column, x, y) rows grouped by column, so the aggregate has
    four functions however many columns there are; a wide encoded table does not turn
    into thousands of aggregation buffers.
    """
    y = _c(target).cast("double")
    long = df.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), _c(c).cast("double").alias("x"), y.alias("y")) for c in cols])).alias("e")
    ).select("e.*")
    _, r = pearson_expr(F.col("x"), F.col("y"))
    found = long.groupBy("column_name").agg(r.alias("r"))
    names = df.sparkSession.createDataFrame([(c,) for c in cols], "column_name string")
    return names.join(F.broadcast(found), "column_name", "left").select("column_name", "r")


def column_stats(df: DataFrame, cols: Sequence[str]) -> Column:
    """One scalar subquery holding min, max, mean and population deviation of each column.

    Fields are named ``<col>_min``, ``<col>_max``, ``<col>_mean`` and ``<col>_sd``.
    """
    fields = []
    for c in cols:
        x = _c(c).cast("double")
        fields += [
            F.min(x).alias(f"{c}_min"),
            F.max(x).alias(f"{c}_max"),
            F.avg(x).alias(f"{c}_mean"),
            F.stddev_pop(x).alias(f"{c}_sd"),
        ]
    return df.select(F.struct(*fields)).scalar()


def min_max_scaled(x: Column, lo: Column, hi: Column) -> Column:
    """(x - min) / (max - min), not clipped; 0 when max = min; NULL stays NULL."""
    return F.when(x.isNull(), None).when(hi == lo, F.lit(0.0)).otherwise((x - lo) / (hi - lo))


def standard_scaled(x: Column, mean: Column, sd: Column) -> Column:
    """(x - mean) / population deviation; 0 when the deviation is 0; NULL stays NULL."""
    return F.when(x.isNull(), None).when(sd == 0, F.lit(0.0)).otherwise((x - mean) / sd)


def equal_width_bin(x: Column, lo: Column, hi: Column, bins: int) -> Column:
    """Bin 1..bins of [lo, hi], last bin closed; a constant range puts everything in bin 1."""
    raw = F.floor(F.lit(bins) * (x - lo) / (hi - lo)) + 1
    return F.when(x.isNull(), None).when(hi == lo, F.lit(1)).otherwise(F.least(raw, F.lit(bins))).cast("int")


def pair_grid(df: DataFrame, cols: Sequence[str], bins: int = 10) -> DataFrame:
    """2-D equal-width bin counts of each unordered column pair, non-empty cells only."""
    stats = column_stats(df, cols)
    binned = df.select(
        *[
            equal_width_bin(_c(c).cast("double"), stats[f"{c}_min"], stats[f"{c}_max"], bins).alias(f"b{i}")
            for i, c in enumerate(cols)
        ]
    )
    pairs = []
    for i, a in enumerate(cols):
        for j, b in enumerate(cols):
            if j > i:
                pairs.append(
                    F.when(
                        F.col(f"b{i}").isNotNull() & F.col(f"b{j}").isNotNull(),
                        F.struct(
                            F.lit(a).alias("col_a"),
                            F.lit(b).alias("col_b"),
                            F.col(f"b{i}").alias("bin_a"),
                            F.col(f"b{j}").alias("bin_b"),
                        ),
                    )
                )
    cells = binned.select(F.explode(F.array_compact(F.array(*pairs))).alias("p")).select("p.*")
    return cells.groupBy("col_a", "col_b", "bin_a", "bin_b").agg(F.count(F.lit(1)).alias("n"))


def zscore_outliers(
    df: DataFrame, cols: Sequence[str], keep: Sequence[str], threshold: float = 3.0
) -> DataFrame:
    """One row per (input row, column) whose population z-score exceeds the threshold."""
    stats = column_stats(df, cols)
    entries = []
    for c in cols:
        x = _c(c).cast("double")
        sd = stats[f"{c}_sd"]
        z = F.when(x.isNotNull() & (sd != 0), (x - stats[f"{c}_mean"]) / sd)
        entries.append(
            F.when(F.abs(z) > threshold, F.struct(F.lit(c).alias("sensor"), x.alias("value"), z.alias("z")))
        )
    flagged = F.array_compact(F.array(*entries))
    return (
        df.select(*[_c(k) for k in keep], flagged.alias("__o"))
        .filter(F.size("__o") > 0)
        .select(*[_c(k) for k in keep], F.explode("__o").alias("o"))
        .select(*[_c(k) for k in keep], "o.sensor", "o.value", "o.z")
    )


def histogram(df: DataFrame, col: str, bins: int, by: str | None = None) -> DataFrame:
    """Equal-width bins over the whole column's [min, max]; rows per (class, bin)."""
    x = _c(col).cast("double")
    stats = df.select(F.struct(F.min(x).alias("lo"), F.max(x).alias("hi"))).scalar()
    lo, hi = stats["lo"], stats["hi"]
    width = (hi - lo) / F.lit(float(bins))
    b = equal_width_bin(x, lo, hi, bins)
    keys = ([_c(by)] if by else []) + [b.alias("bin")]
    counts = df.filter(x.isNotNull()).groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
    return counts.select(
        *([_c(by)] if by else []),
        "bin",
        (lo + (F.col("bin") - 1) * width).alias("lo"),
        F.when(hi == lo, hi).otherwise(lo + F.col("bin") * width).alias("hi"),
        "n",
    )


def gaussian_density(
    df: DataFrame, cols: Sequence[str], by: str, points: int = 200
) -> DataFrame:
    """Gaussian kernel density per (column, class) on an evenly spaced grid.

    Bandwidth h = s * n^(-1/5) (Scott's rule, sample deviation); the grid runs from
    min - 3h to max + 3h. Per-class statistics are a small aggregate; the grid
    (points per class) is broadcast to every task and each task sums kernels over its
    own rows, so the data is never gathered.
    """
    long = df.select(
        _c(by).alias("__by"),
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), _c(c).cast("double").alias("x")) for c in cols])
        ).alias("e"),
    ).select("__by", "e.column_name", F.col("e.x").alias("xi")).filter(F.col("xi").isNotNull())
    stats = long.groupBy("column_name", "__by").agg(
        F.count(F.lit(1)).alias("n"),
        F.stddev_samp("xi").alias("s"),
        F.min("xi").alias("lo"),
        F.max("xi").alias("hi"),
    ).filter((F.col("n") >= 2) & (F.col("s") > 0))
    h = F.col("s") * F.pow(F.col("n"), F.lit(-0.2))
    grid = stats.select(
        "column_name",
        "__by",
        "n",
        h.alias("h"),
        F.posexplode(F.sequence(F.lit(0), F.lit(points - 1))).alias("point", "__p"),
        (F.col("lo") - 3 * h).alias("g0"),
        (F.col("hi") + 3 * h).alias("g1"),
    ).select(
        "column_name",
        "__by",
        "n",
        "h",
        F.col("point").cast("int").alias("point"),
        (F.col("g0") + (F.col("g1") - F.col("g0")) * F.col("point") / F.lit(points - 1)).alias("x"),
    )
    # The grid has points x (columns x classes) rows: bounded by parameters, not data.
    pairs = long.join(F.broadcast(grid), on=["column_name", "__by"], how="inner")
    u = (F.col("x") - F.col("xi")) / F.col("h")
    dens = pairs.groupBy("column_name", "__by", "point", "x", "n", "h").agg(
        F.sum(F.exp(-u * u / 2)).alias("k")
    )
    return dens.select(
        "column_name",
        F.col("__by").alias(by),
        "point",
        "x",
        (F.col("k") / (F.col("n") * F.col("h") * F.lit(math.sqrt(2 * math.pi)))).alias("density"),
    )


def box_stats(df: DataFrame, value: str, by: str) -> DataFrame:
    """Quartiles (interpolated), whiskers at the last points within 1.5 IQR, outlier count."""
    from tablewise.operators.quantiles import grouped_quantiles

    x = _c(value)
    sizes = df.groupBy(_c(by)).agg(F.count(F.lit(1)).alias("n"))
    q = sizes.join(grouped_quantiles(df, by, value, [0.25, 0.5, 0.75]), by, "left")
    q = q.select(
        _c(by),
        "n",
        F.get("q", 0).alias("q1"),
        F.get("q", 1).alias("median"),
        F.get("q", 2).alias("q3"),
    ).withColumn("iqr", F.col("q3") - F.col("q1"))
    joined = df.select(_c(by), x.alias("__x")).join(q, on=by, how="inner")
    lo_fence = F.col("q1") - 1.5 * F.col("iqr")
    hi_fence = F.col("q3") + 1.5 * F.col("iqr")
    inside = (F.col("__x") >= lo_fence) & (F.col("__x") <= hi_fence)
    return joined.groupBy(_c(by), "n", "q1", "median", "q3", "iqr").agg(
        F.min(F.when(inside, F.col("__x"))).alias("lower_whisker"),
        F.max(F.when(inside, F.col("__x"))).alias("upper_whisker"),
        F.count_if(~inside).alias("n_outliers"),
    )
