"""Exact k-nearest neighbours in any number of dimensions, without all pairs.

Equal points are one location, searched once. A sample of the locations serves as pivots, and each location
belongs to the cell of its nearest pivot. A search in its own cell tells how far a location's neighbours can be
at most. By the triangle inequality, only some other cells can hold a point that close, and only those are
searched. Cells are dealt in parts of bounded size, so no task holds all points of a dense region.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablewise.session import cut_lineage

MAX_PIVOTS = 1 << 13
#: Locations that one task compares at once, on either side.
PART_ROWS = 1 << 13
SAMPLE_BITS = 30
#: Distances that are held at once.
BLOCK = 1 << 21


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def _pieces(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    """The batches, cut so that a piece has at most ``BLOCK`` distances to ``width`` others."""
    step = max(1, BLOCK // max(width, 1))
    for batch in batches:
        for start in range(0, batch.num_rows, step):
            yield batch.slice(start, step)


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Distances of all rows of ``a`` to all of ``b``, up to rounding (see ``_slack``)."""
    squares = (a * a).sum(1)[:, None] + (b * b).sum(1) - 2 * (a @ b.T)
    return np.sqrt(np.maximum(squares, 0))


def _slack(a: np.ndarray, b: np.ndarray) -> float:
    """More than ``_distances`` can be off."""
    return 1e-6 * (1 + np.abs(a).max(initial=0) + np.abs(b).max(initial=0)) * math.sqrt(a.shape[1])


def _locations(points: DataFrame, id_col: str, features: Sequence[str], k: int, keep: Sequence[str]) -> DataFrame:
    """Distinct points: vector, loc (the least id there) and rows, the k + 1 least ids with their ``keep`` columns.

    No more are needed: a row has its k neighbours besides itself among them.
    """
    vector = F.array(*[F.col(f"`{f}`").cast("double") for f in features])
    held = points.select(vector.alias("vector"), F.struct(F.col(f"`{id_col}`").alias("id"), *[F.col(f"`{c}`") for c in keep]).alias("row"))
    held = held.where(F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x)))
    least = Window.partitionBy("vector").orderBy("row.id")
    few = held.withColumn("_place", F.row_number().over(least)).where(F.col("_place") <= k + 1)
    return few.groupBy("vector").agg(F.array_sort(F.collect_list("row")).alias("rows")).withColumn("loc", F.col("rows")[0]["id"])


def _pivots(locations: DataFrame) -> np.ndarray:
    """About as many locations as the root of their number, chosen by hash."""
    n = locations.count()
    wanted = min(MAX_PIVOTS, math.isqrt(n) + 1)
    drawn = F.pmod(F.xxhash64("vector"), F.lit(1 << SAMPLE_BITS))
    share = min(1 << SAMPLE_BITS, (2 * wanted << SAMPLE_BITS) // max(n, 1) + 1)
    rows = locations.where(drawn < share).select("vector").orderBy(F.xxhash64("vector")).limit(wanted).collect()
    if not rows:
        rows = locations.select("vector").limit(1).collect()
    return np.array([r["vector"] for r in rows])


def _assign(locations: DataFrame, pivots) -> DataFrame:
    """Each location's cell (number of its nearest pivot) and reach (distance to it)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _pieces(batches, len(pivots.value)):
            away = _distances(_matrix(batch.column(1), pivots.value.shape[1]), pivots.value)
            cell = away.argmin(1)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(cell), pa.array(away[np.arange(len(cell)), cell])], names=["loc", "vector", "n", "cell", "reach"]
            )

    slim = locations.select("loc", "vector", F.size("rows").alias("n"))
    kind = slim.schema["loc"].dataType.simpleString()
    return cut_lineage(slim.mapInArrow(run, f"loc {kind}, vector array<double>, n int, cell long, reach double"))


def _best_of(asking: pa.RecordBatch, near: np.ndarray, k: int) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """The first ``k`` rows of ``near`` for each location (loc, vector): loc, distance and row; ties by row."""
    own = _matrix(asking.column(1), near.shape[1])
    rough = _distances(own, near)
    last = np.partition(rough, k - 1, axis=1)[:, k - 1] if len(near) > k else rough.max(1)
    who, what = np.nonzero(rough <= (last + _slack(own, near))[:, None])
    squares = np.zeros(len(who))
    for f in range(near.shape[1]):
        squares += (own[who, f] - near[what, f]) ** 2
    exact = np.sqrt(squares)
    order = np.lexsort((what, exact, who))
    best = order[np.arange(len(who)) - np.searchsorted(who[order], who[order]) < k]
    return asking.column(0).take(pa.array(who[best])), exact[best], what[best]


def _search(visits: DataFrame, held: DataFrame, k: int) -> DataFrame:
    """The k best locations (loc, distance, near) for every location, among those of the cells it visits."""
    kind = held.schema["loc"].dataType.simpleString()

    def parts(rows: DataFrame, name: str) -> DataFrame:
        return rows.groupBy("cell").agg(F.ceil(F.count("*") / PART_ROWS).cast("int").alias(name))

    held = held.select(*(F.col(c).alias(c) for c in held.columns))
    # One row per pivot.
    grid = F.broadcast(parts(visits, "asking").join(parts(held, "asked"), "cell"))
    part = lambda total: F.pmod(F.xxhash64("vector"), F.col(total)).cast("int")
    every = lambda total: F.explode(F.sequence(F.lit(0), F.col(total) - 1))
    left = visits.join(grid, "cell").select("cell", part("asking").alias("p"), every("asked").alias("q"), "loc", "vector")
    right = held.join(grid, "cell").select("cell", every("asking").alias("p"), part("asked").alias("q"), F.col("loc").alias("near"), "vector", "n")

    def compare(asking: pa.Table, asked: pa.Table) -> pa.Table:
        names = ["loc", "distance", "near", "n"]
        if not asking.num_rows or not asked.num_rows:
            return pa.Table.from_arrays([asking["loc"][:0], pa.array([], pa.float64()), asked["near"][:0], pa.array([], pa.int32())], names=names)
        asked = asked.sort_by("near")
        near = _matrix(asked["vector"].combine_chunks(), len(asked["vector"][0]))
        made = [_best_of(piece, near, k) for piece in _pieces(asking.select(["loc", "vector"]).to_batches(), len(near))]
        loc, what = pa.chunked_array([m[0] for m in made]), pa.array(np.concatenate([m[2] for m in made]))
        return pa.Table.from_arrays([loc, pa.array(np.concatenate([m[1] for m in made])), asked["near"].take(what), asked["n"].take(what)], names=names)

    keys = ("cell", "p", "q")
    return left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(compare, f"loc {kind}, distance double, near {kind}, n int")


def _other_cells(placed: DataFrame, bounds: DataFrame, pivots) -> DataFrame:
    """The cells besides its own that can hold a neighbour of a location: loc, vector, cell."""
    spark = placed.sparkSession
    reach = np.full(len(pivots.value), -np.inf)
    for row in placed.groupBy("cell").agg(F.max("reach").alias("reach")).toLocalIterator():
        reach[row["cell"]] = row["reach"]
    shared = spark.sparkContext.broadcast(reach)
    kind = placed.schema["loc"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        points = pivots.value
        for batch in _pieces(batches, len(points)):
            vectors = _matrix(batch.column(1), points.shape[1])
            own, bound = batch.column(2).to_numpy(), batch.column(3).fill_null(np.inf).to_numpy(zero_copy_only=False)
            away = _distances(vectors, points)
            to_own = away[np.arange(len(own)), own][:, None]
            with np.errstate(divide="ignore", invalid="ignore"):
                # Points of another cell lie beyond the plane between both pivots.
                beyond = np.nan_to_num((away**2 - to_own**2) / (2 * _distances(points[own], points)), nan=0.0, posinf=0.0, neginf=0.0)
            nearest = np.maximum(away - shared.value, beyond)
            near = (nearest <= (bound + _slack(vectors, points))[:, None]) & np.isfinite(shared.value)
            near[np.arange(len(own)), own] = False
            who, cell = np.nonzero(near)
            yield pa.RecordBatch.from_arrays([*(batch.column(i).take(pa.array(who)) for i in (0, 1)), pa.array(cell)], names=["loc", "vector", "cell"])

    asked = placed.join(bounds, "loc", "left").select("loc", "vector", "cell", "bound")
    return cut_lineage(asked.mapInArrow(run, f"loc {kind}, vector array<double>, cell long"))


def nearest_neighbors(points: DataFrame, id_col: str, features: Sequence[str], k: int, keep: Sequence[str] = ()) -> DataFrame:
    """For each row, its k nearest other rows by Euclidean distance over ``features``, ties by id.

    Returns id_col, rank (from 1), neighbor_id, distance, and the ``keep`` columns of the neighbour. Ids
    must be unique. Rows with a missing feature neither have neighbours nor are any.
    """
    locations = cut_lineage(_locations(points, id_col, features, k, keep))
    if locations.isEmpty():
        pivots = np.zeros((1, len(features)))
    else:
        pivots = _pivots(locations)
    shared = points.sparkSession.sparkContext.broadcast(pivots)
    placed = _assign(locations, shared)
    best = Window.partitionBy("loc").orderBy("distance", "near")

    def merge(found: DataFrame) -> DataFrame:
        return found.withColumn("_place", F.row_number().over(best)).where(F.col("_place") <= k + 1).drop("_place")

    first = cut_lineage(merge(_search(placed, placed, k + 1)))
    # The distance within which k + 1 rows lie.
    so_far = first.withColumn("rows", F.sum("n").over(best.rowsBetween(Window.unboundedPreceding, 0)))
    bounds = so_far.where(F.col("rows") >= k + 1).groupBy("loc").agg(F.min("distance").alias("bound"))
    rest = _search(_other_cells(placed, bounds, shared), placed, k + 1)
    found = merge(first.union(rest)).join(locations.select(F.col("loc").alias("near"), "rows"), "near")
    row = F.transform("rows", lambda r: F.struct(F.col("distance"), r["id"].alias("id"), r.alias("row")))
    lists = found.groupBy("loc").agg(F.slice(F.array_sort(F.flatten(F.collect_list(row))), 1, k + 1).alias("found"))
    lists = locations.select("loc", "vector").join(lists, "loc").select("vector", "found")
    vector = F.array(*[F.col(f"`{f}`").cast("double") for f in features])
    asking = points.select(F.col(f"`{id_col}`").alias("_id"), vector.alias("vector")).join(lists, "vector")
    others = F.slice(F.filter("found", lambda x: x["id"] != F.col("_id")), 1, k)
    return asking.select("_id", F.posexplode(others).alias("place", "x")).select(
        F.col("_id").alias(id_col), (F.col("place") + 1).alias("rank"), F.col("x.id").alias("neighbor_id"), "x.distance",
        *[F.col("x.row")[c].alias(c) for c in keep],
    )
