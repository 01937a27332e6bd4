"""Exact quantiles (linear interpolation between order statistics) at any scale.

Spark's exact ``percentile`` keeps every distinct value of a group in one
aggregation buffer. Here a first pass counts each column's values and takes a 1001-point
``percentile_approx`` grid of them (rank error 1e-4, well inside the two-step margin on a 1e-3 grid).
The grid gives a bracket around each needed order statistic, with about 0.5% of the rows strictly between
its ends. While more than ``final_rows`` values could lie there, a further pass counts the rows up to the
lower end and takes a grid of those between the ends. The last pass counts rows per value inside the
brackets and per gap outside of them, and running sums of these counts lead to each rank. Only
grids, counts and the selected values come back to the driver.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

GRID = [i / 1000 for i in range(1001)]


#: Share of the rows that can lie strictly between the ends of a bracket: five steps of the grid and its error.
BRACKET_SHARE = 0.006


def _value(col: str) -> Column:
    """The column as a double; NaN counts as missing."""
    v = F.col(f"`{col}`").cast("double")
    return F.when(~F.isnan(v), v)


def _grid(v: Column, below: Column, inside: Column, accuracy: int) -> Column:
    return F.struct(
        F.count_if(below).alias("below"), F.count_if(inside).alias("inside"), F.percentile_approx(F.when(inside, v), GRID, accuracy).alias("grid")
    )


def value_grid(col: str, accuracy: int = 10_000) -> Column:
    """Aggregate with the number of a column's values and a grid of them, from which ``exact_quantiles`` can start."""
    return _grid(_value(col), F.lit(False), _value(col).isNotNull(), accuracy)


def _blurred(v: Column, brackets: list[tuple[float, float]]) -> Column:
    """Values as they are inside the brackets, and between them the last end before: the ranks inside stay the same."""
    ends = sorted({end for bracket in brackets for end in bracket})
    out = F.when(v < ends[0], F.lit(ends[0]))
    for lo, hi in zip(ends, ends[1:]):
        out = out.when(v < hi, v if any(b[0] <= lo and hi <= b[1] for b in brackets) else F.lit(lo))
    return out.when(v.isNotNull(), F.lit(ends[-1]))


def _between(v: Column, lo: Column, hi: Column) -> Column:
    """Strictly between the ends; infinite ends leave nothing out."""
    return ((v > lo) | (lo == -math.inf)) & ((v < hi) | (hi == math.inf))


def _below(v: Column, lo: Column) -> Column:
    """Up to the lower end, itself included; nothing lies below minus infinity."""
    return (v <= lo) & (lo != -math.inf)


def order_statistics(df: DataFrame, cols: Sequence[str], ranks: dict[int, list[int]],
                     final_rows: int = 1_000_000, accuracy: int = 10_000,
                     grids: Sequence[Row] | None = None) -> dict[tuple[int, int], float]:
    """Values at 0-based ranks among the non-NULL values of each column.

    ``ranks`` maps a column index to the ranks wanted; returns {(column index, rank): value}.
    ``grids`` (a ``value_grid`` per column), when known, save the first pass.
    """
    if not any(ranks.values()):
        return {}
    grids = grids or df.agg(*[value_grid(c, accuracy).alias(f"g{i}") for i, c in enumerate(cols)]).first()
    known = {(i, None): grid for i, grid in enumerate(grids)}
    brackets: dict[tuple[int, int], tuple[float, float] | None] = {(c, r): None for c, rs in ranks.items() for r in rs}
    found: dict[tuple[int, int], float] = {}
    pending = list(brackets)
    # Every pass leaves out at least the ends of the last bracket, so the search comes to an end.
    while pending:
        # Targets of one column share a bracket until they diverge: one grid per bracket.
        if new := sorted({(c, brackets[c, r]) for c, r in pending} - known.keys()):
            aggs = []
            for j, (c, (lo, hi)) in enumerate(new):
                v = _value(cols[c])
                aggs.append(_grid(v, v <= lo, (v > lo) & (v < hi), accuracy).alias(f"g{j}"))
            known |= dict(zip(new, df.agg(*aggs).first()))
        wide = []
        for c, r in pending:
            below, inside, grid = known[c, brackets[c, r]]
            if r < below:
                found[c, r] = brackets[c, r][0]
            elif r >= below + inside:
                found[c, r] = brackets[c, r][1]
            else:
                i = min(int((r - below) / max(inside - 1, 1) * 1000), 1000)
                lo, hi = brackets[c, r] = grid[max(i - 2, 0)], grid[min(i + 3, 1000)]
                if lo == hi:
                    found[c, r] = lo
                elif inside * BRACKET_SHARE > final_rows / len(ranks[c]):
                    wide.append((c, r))
        pending = wide
    if left := [k for k in brackets if k not in found]:
        columns = sorted({c for c, _ in left})
        values = [F.struct(F.lit(c).alias("c"), _blurred(_value(cols[c]), [brackets[k] for k in left if k[0] == c]).alias("v")) for c in columns]
        counts = df.select(F.inline(F.array(*values))).where("v IS NOT NULL").groupBy("c", "v").agg(F.count("*").alias("n"))
        # Few values of a column lie inside its brackets, whatever the number of rows.
        counts = counts.withColumn("end", F.sum("n").over(Window.partitionBy("c").orderBy("v")))
        has_rank = [(F.col("c") == c) & (F.col("end") > r) & (F.col("end") - F.col("n") <= r) for c, r in left]
        for row in counts.where(reduce(lambda a, b: a | b, has_rank)).collect():
            found |= {(c, r): row["v"] for c, r in left if c == row["c"] and row["end"] - row["n"] <= r < row["end"]}
    return found


def exact_quantiles(df: DataFrame, cols: Sequence[str], probs: Sequence[float], grids: Sequence[Row] | None = None) -> dict[str, list[float | None]]:
    """Interpolated quantiles, position (n - 1) * q from 0, of each column's non-NULL values.

    ``grids`` (a ``value_grid`` per column), when known, save a pass.
    """
    grids = grids or df.agg(*[value_grid(c).alias(f"g{i}") for i, c in enumerate(cols)]).first()
    n = [grid["inside"] for grid in grids]
    ranks: dict[int, list[int]] = {}
    for i in range(len(cols)):
        if n[i]:
            ranks[i] = sorted({math.floor((n[i] - 1) * q) for q in probs} | {math.ceil((n[i] - 1) * q) for q in probs})
    vals = order_statistics(df, cols, ranks, grids=grids)
    out: dict[str, list[float | None]] = {}
    for i, c in enumerate(cols):
        if not n[i]:
            out[c] = [None] * len(probs)
            continue
        res = []
        for q in probs:
            pos = (n[i] - 1) * q
            lo, hi = math.floor(pos), math.ceil(pos)
            a, b = vals[(i, lo)], vals[(i, hi)]
            res.append(a + (b - a) * (pos - lo))
        out[c] = res
    return out


def grouped_quantiles(df: DataFrame, group: str, value: str, probs: Sequence[float],
                      final_rows: int = 200_000, accuracy: int = 10_000) -> DataFrame:
    """Interpolated quantiles of ``value`` per group, as (group, q: array<double>).

    The same bracket narrowing as ``order_statistics``, driven by DataFrames so the
    number of groups is not limited: the per-(group, rank) brackets are a small
    table joined to the rows each pass, and every statistic is a grouped aggregate
    with map-side combining, so one group holding most rows is still spread over
    all tasks. Only the count of unsettled targets is brought to the driver.
    """
    from pyspark.sql import functions as F

    from tablewise.operators.relational import broadcast_if_small
    from tablewise.session import cut_lineage

    g = F.col(f"`{group}`")
    rows = df.select(g.alias("g"), F.col(f"`{value}`").cast("double").alias("v")).filter(
        F.col("v").isNotNull() & ~F.isnan("v")
    )
    counts = rows.groupBy("g").agg(F.count(F.lit(1)).alias("n"))
    rank_exprs = []
    for q in probs:
        pos = (F.col("n") - 1) * F.lit(q)
        rank_exprs += [F.floor(pos), F.ceil(pos)]
    targets = counts.select("g", "n", F.explode(F.array_distinct(F.array(*[e.cast("long") for e in rank_exprs]))).alias("r"))
    state = cut_lineage(targets.select(
        "g", "r", F.lit(-math.inf).alias("lo"), F.lit(math.inf).alias("hi"),
        F.lit(None).cast("double").alias("value"), F.lit(False).alias("small"),
    ))
    grid = F.array(*[F.lit(x) for x in GRID])
    v, lo, hi, r = (F.col(c) for c in ("v", "lo", "hi", "r"))
    while not (open_ := state.filter(F.col("value").isNull() & ~F.col("small"))).isEmpty():
        joined = rows.join(broadcast_if_small(open_.select("g", "r", "lo", "hi")), "g")
        stats = joined.groupBy("g", "r", "lo", "hi").agg(
            F.count_if(_below(v, lo)).alias("below"),
            F.count_if(_between(v, lo, hi)).alias("inside"),
            F.percentile_approx(F.when(_between(v, lo, hi), v), grid, accuracy).alias("grid"),
        )
        below, inside = F.col("below"), F.col("inside")
        i = F.least(F.floor((r - below) / F.greatest(inside - 1, F.lit(1)) * 1000), F.lit(1000)).cast("int")
        new_lo = F.get(F.col("grid"), F.greatest(i - 2, F.lit(0)))
        new_hi = F.get(F.col("grid"), F.least(i + 3, F.lit(1000)))
        small = inside <= final_rows
        stepped = stats.select(
            "g", "r",
            F.when(small, lo).otherwise(new_lo).alias("lo"),
            F.when(small, hi).otherwise(new_hi).alias("hi"),
            F.when(r < below, lo).when(r >= below + inside, hi).when(~small & (new_lo == new_hi), new_lo).alias("value"),
            small.alias("small"),
        )
        done = state.join(stepped.select("g", "r"), ["g", "r"], "left_anti")
        state = cut_lineage(done.unionByName(stepped))
    # Final brackets: rank their few rows per (group, rank) and pick the wanted one.
    final = state.filter(F.col("value").isNull())
    joined = rows.join(broadcast_if_small(final.select("g", "r", "lo", "hi")), "g").filter(_between(v, lo, hi))
    below = rows.join(broadcast_if_small(final.select("g", "r", "lo")), "g").groupBy("g", "r").agg(
        F.count_if(_below(v, lo)).alias("below")
    )
    w = Window.partitionBy("g", "r").orderBy("v")
    picked = (
        joined.withColumn("rn", F.row_number().over(w) - 1)
        .join(below, ["g", "r"])
        .filter(F.col("rn") == F.col("r") - F.col("below"))
        .select("g", "r", F.col("v").alias("value"))
    )
    values = state.filter(F.col("value").isNotNull()).select("g", "r", "value").unionByName(picked)
    by_rank = values.groupBy("g").agg(F.map_from_entries(F.collect_list(F.struct("r", "value"))).alias("m"))
    out = counts.join(by_rank, "g")
    qs = []
    for q in probs:
        pos = (F.col("n") - 1) * F.lit(q)
        lo_v = F.element_at("m", F.floor(pos).cast("long"))
        hi_v = F.element_at("m", F.ceil(pos).cast("long"))
        qs.append(lo_v + (hi_v - lo_v) * (pos - F.floor(pos)))
    return out.select(F.col("g").alias(group), F.array(*qs).alias("q"))
