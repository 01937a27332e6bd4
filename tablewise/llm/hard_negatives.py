"""Hard negatives for contrastive training: rows of another label that come close to an anchor.

Exact search by the threshold algorithm. Rows lie in blocks; a block keeps a list of its rows per
dimension, sorted by that component. The lists are read from their ends inwards. At each depth, an anchor's
threshold is the score that a row would have if every component were as good, for the sign of the anchor's
component, as the last one read: no unread row scores higher. Rows met for the first time are fetched and
scored in whole numbers. An anchor is done once its threshold lies strictly below the last score that each
of its windows would return. Anchors of a batch read the lists together, from both ends.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablewise.session import cut_lineage

#: Whole steps per unit of a component, and the largest component that is told apart.
SCALE = 256
LARGEST = 1 << 24
POSITIVES = 5
NEGATIVES = 10
#: A negative scores between these percentages of the positive.
WINDOW = (30, 90)
BLOCK_ROWS = 1 << 15
ANCHOR_ROWS = 1 << 16
BATCH_ANCHORS = 128

LEAST, MOST = np.iinfo(np.int64).min, np.iinfo(np.int64).max
FOUND = "anchor_id long, positive_id long, positive_score long, id long, score long"


def whole_vector(vector: Column) -> Column:
    """floor(256 * x) per component; NULL if the vector or a component is NULL or not finite."""

    def finite(x: Column) -> Column:
        return x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))

    def whole(x: Column) -> Column:
        scaled = F.least(F.greatest(x.cast("double") * SCALE, F.lit(-float(LARGEST))), F.lit(float(LARGEST)))
        return F.floor(scaled).cast("int")

    return F.when(F.forall(vector, finite), F.transform(vector, whole))


@dataclass
class Rows:
    """Ids, labels and vectors of some rows, ordered by id."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray

    def padded(self, width: int) -> np.ndarray:
        return np.pad(self.vectors, ((0, 0), (0, width - self.vectors.shape[1])))


def read_rows(table: pa.Table) -> tuple[Rows, np.ndarray]:
    """The rows of a table, one per id, and their places in it; of differing rows with one id, the least counts."""
    column = table.column("vector").combine_chunks()
    lengths = column.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    row = np.repeat(np.arange(len(lengths)), lengths)
    vectors = np.zeros((len(lengths), int(lengths.max(initial=0))))
    vectors[row, np.arange(len(row)) - np.repeat(np.cumsum(lengths) - lengths, lengths)] = column.flatten().to_numpy()
    ids, labels = table.column("id").to_numpy(), table.column("label").to_numpy()
    order = np.argsort(ids, kind="stable")
    if (ids[order][1:] == ids[order][:-1]).any():
        order = np.lexsort((*vectors.T[::-1], labels, ids))
    first = order[np.concatenate([[True], ids[order][1:] != ids[order][:-1]])]
    return Rows(ids[first], labels[first], vectors[first]), first


def scores_of(vectors: np.ndarray, anchors: np.ndarray) -> np.ndarray:
    """Whole-number inner products of every row with every anchor."""
    most = vectors.shape[1] * np.abs(vectors).max(initial=0) * np.abs(anchors).max(initial=0)
    if most < 2**53:
        return (vectors @ anchors.T).astype(np.int64)
    return vectors.astype(np.int64) @ anchors.astype(np.int64).T


def keep_best(found: np.ndarray, windows: int, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` best of each window among rows (window, score, row), and every window's last score once it is full."""
    found = found[np.lexsort((found[:, 2], -found[:, 1], found[:, 0]))]
    starts = np.searchsorted(found[:, 0], np.arange(windows))
    place = np.arange(len(found)) - starts[found[:, 0]]
    last = np.full(windows, LEAST)
    last[found[place == k - 1, 0]] = found[place == k - 1, 1]
    return found[place < k], last


def search(block: Rows, anchors: Rows, low: np.ndarray, high: np.ndarray, same_label: bool, k: int) -> np.ndarray:
    """The best ``k`` rows of the block for each window of each anchor, as rows (window, score, row).

    ``low`` and ``high`` bound the scores, per anchor and window; windows are numbered through. Higher scores
    come first, then lower ids. A row never matches an anchor of its own id.
    """
    width = max(block.vectors.shape[1], anchors.vectors.shape[1], 1)
    vectors, asked, n = block.padded(width), anchors.padded(width), len(block.ids)
    lists = np.argsort(vectors, axis=0, kind="stable")
    place = np.empty_like(lists)
    np.put_along_axis(place, lists, np.arange(n)[:, None], axis=0)
    # A row is met at the depth where it first stands in some list, from either end.
    depths = np.minimum(place, n - 1 - place).min(axis=1)
    met = np.argsort(depths, kind="stable")
    until = np.searchsorted(depths[met], np.arange(n + 1))
    windows, results = low.shape[1], [np.zeros((0, 3), np.int64)]
    for start in range(0, len(asked), BATCH_ANCHORS):
        batch = slice(start, start + BATCH_ANCHORS)
        floor, ceiling = low[batch], high[batch]
        best, need = results[0], floor
        live = np.arange(len(floor))
        depth, reach = 0, 1
        while len(live) and until[depth] < n:
            rows, who = met[until[depth] : until[reach]], live + start
            scores = scores_of(vectors[rows], asked[who])
            fits = (scores >= need[live].min(axis=1)) & ((block.labels[rows, None] == anchors.labels[who]) == same_label)
            at, which = np.nonzero(fits & (block.ids[rows, None] != anchors.ids[who]))
            score, anchor = scores[at, which], live[which]
            found = [best]
            for w in range(windows):
                inside = (score >= need[anchor, w]) & (score <= ceiling[anchor, w])
                found.append(np.stack([anchor[inside] * windows + w, score[inside], rows[at[inside]]], axis=1))
            best, last = keep_best(np.concatenate(found), floor.size, k)
            need = np.maximum(floor, last.reshape(floor.shape))
            top, bottom = (vectors[lists[i], np.arange(width)][None] for i in (n - reach, reach - 1))
            threshold = scores_of(top, np.maximum(asked[who], 0))[0] + scores_of(bottom, np.minimum(asked[who], 0))[0]
            live = live[(threshold[:, None] >= need[live]).any(axis=1)]
            depth, reach = reach, min(2 * reach, n)
        results.append(best + [start * windows, 0, 0])
    return np.concatenate(results)


def _answer(anchors: pa.Table, rows: pa.Table, k: int, window: tuple[int, int] | None) -> dict[str, np.ndarray]:
    """Search one block for one part of the anchors: rows of their label, or of others within each positive's window."""
    block, _ = read_rows(rows)
    asked, kept = read_rows(anchors)
    positives = [[{"id": -1, "score": 0}]] * len(kept)
    if window:
        positives = anchors.column("positives").take(pa.array(kept)).to_pylist()
    shape = (len(kept), max(map(len, positives)))
    low, high, ids, scores = np.full(shape, MOST), np.full(shape, LEAST), np.zeros(shape, np.int64), np.zeros(shape, np.int64)
    for i, given in enumerate(positives):
        for w, positive in enumerate(given):
            ids[i, w], scores[i, w] = positive["id"], positive["score"]
            low[i, w], high[i, w] = LEAST, MOST
            if window:
                low[i, w], high[i, w] = -(-window[0] * positive["score"] // 100), window[1] * positive["score"] // 100
    low[low > high] = MOST
    best = search(block, asked, low, high, window is None, k)
    return {
        "anchor_id": asked.ids[best[:, 0] // shape[1]],
        "positive_id": ids.reshape(-1)[best[:, 0]],
        "positive_score": scores.reshape(-1)[best[:, 0]],
        "id": block.ids[best[:, 2]],
        "score": best[:, 1],
    }


def _best_of_blocks(anchors: DataFrame, rows: DataFrame, grid: tuple[int, int], k: int, window: tuple[int, int] | None) -> DataFrame:
    """Every part of the anchors meets every block of the rows; the best of all blocks are ranked."""
    parts, blocks = grid
    own = anchors.select(*(F.col(c).alias(c) for c in anchors.columns))
    asked = own.withColumns({"part": F.pmod(F.xxhash64("id"), F.lit(parts)), "block": F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))})
    held = rows.withColumns({"block": F.pmod(F.xxhash64("id"), F.lit(blocks)), "part": F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))})

    def answer(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        if anchors.num_rows and rows.num_rows:
            return pa.table(_answer(anchors, rows, k, window))
        return pa.table({name: pa.array([], pa.int64()) for name in ("anchor_id", "positive_id", "positive_score", "id", "score")})

    found = asked.groupBy("part", "block").cogroup(held.groupBy("part", "block")).applyInArrow(answer, FOUND)
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def mine_hard_negatives(
    rows: DataFrame, anchors: Column, positives: int = POSITIVES, negatives: int = NEGATIVES, window: tuple[int, int] = WINDOW
) -> DataFrame:
    """For each anchor and each of its positives, the rows of other labels that score best within the window.

    ``rows`` have vec_id, label and embedding; ``anchors`` says which are anchors. Scores are inner products of
    the vectors in whole steps of 1/256. An anchor's positives are the best rows of its label; a negative scores
    between the ``window`` percentages of the positive. Returns anchor_id, positive_id, rank (from 1),
    negative_id, positive_score and negative_score; equal scores rank by id.

    Rows without id, label or vector, and those with a NULL or infinite component or NaN, take no part. Of rows
    that share an id, the least counts; equal vectors with ids of their own all count. Shorter vectors are
    filled up with zeros; components beyond 65536 count as that. Anchors without positives or with none above 0
    give no rows, and neither does an empty table. Other columns are ignored.
    """
    named = rows.select(
        F.col("vec_id").cast("long").alias("id"), F.col("label").cast("long").alias("label"), whole_vector(F.col("embedding")).alias("vector"), anchors.alias("asked")
    )
    usable = named.where("id IS NOT NULL AND label IS NOT NULL AND vector IS NOT NULL")
    asked, held = usable.where("asked").drop("asked"), usable.drop("asked")
    grid = (-(-asked.count() // ANCHOR_ROWS) or 1, -(-held.count() // BLOCK_ROWS) or 1)
    near = cut_lineage(_best_of_blocks(asked, held, grid, positives, None))
    given = near.groupBy(F.col("anchor_id").alias("id")).agg(F.collect_list(F.struct("id", "score")).alias("positives"))
    found = _best_of_blocks(asked.join(given, "id"), held, grid, negatives, window)
    return found.select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
