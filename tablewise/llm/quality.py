"""Graded quality of texts by ordinal regression on hashed words.

One set of word weights scores a text; ordered thresholds on the score separate the grades. The model
gives the chance of each grade or better, the expected grade, and so a choice of texts to keep.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewise.llm.columns import describe_texts, keep_rows
from tablewise.llm.words import LOWER, NOT_SPACE, TextSlice, byte_set, find_words, hash_words, text_slices
from tablewise.sources.tables import read_table

#: Labelled texts that the model is fitted on at most, chosen by a checksum of their ids.
MAX_TRAINING_ROWS = 12_000
HASH_BITS = 20
#: A hashed word must stand in this many training texts to get a weight.
MIN_TEXTS = 5
#: Strength of the pull of word weights to zero; it leaves most at exactly zero.
SPARSITY = 2e-4
STEPS = 300
#: Training texts that one piece of a step works on.
BLOCK_TEXTS = 500
#: Chance of the best grade that a kept text has at least.
MIN_CHANCE = 0.5

TOXIC, POOR, GOOD = 0, 1, 2

_WORD = byte_set((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF))
_UPPER = byte_set((0x41, 0x5A))
_SIGNS = NOT_SPACE & ~_WORD
_WORD_BEGINNINGS = (4, 5)
#: Bins of each measure of a text's shape.
_SHAPES, _BINS = 4, 16

Block = tuple[np.ndarray, np.ndarray]


def hashed_features(text: TextSlice, bits: int = HASH_BITS) -> tuple[np.ndarray, np.ndarray]:
    """(row, feature) pairs, sorted and distinct.

    Features are the hashes of a text's words and of their first four and five bytes, in lower case,
    and bins of the shares of capitals, of signs and of repeated words and of the mean word length.
    """
    starts, ends, first = find_words(text, _WORD)
    row = np.repeat(np.arange(text.rows, dtype=np.int64), np.diff(first))
    words = hash_words(text, starts, _WORD)
    found = [(row, words)]
    for length in _WORD_BEGINNINGS:
        long = np.flatnonzero(ends - starts > length)
        key = np.full(len(long), length, np.uint64)
        for k in range(length):
            key = (key << np.uint64(8)) | LOWER[text.data[starts[long] + k]]
        found.append((row[long], key * np.uint64(0x9E3779B97F4A7C15)))
    shift = np.uint64(64 - bits)
    pairs = np.concatenate([(r << bits) | (h >> shift).astype(np.int64) for r, h in found])
    pairs = np.unique(pairs)
    count = np.maximum(np.diff(first), 1)
    distinct = np.bincount(np.unique((row << 40) | (words >> np.uint64(24)).astype(np.int64)) >> 40, minlength=text.rows)
    size = np.maximum(np.diff(text.offsets), 1)

    def sums(flags: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate([[0], np.cumsum(flags[text.data])])[text.offsets])

    shapes = (
        np.sqrt(sums(_UPPER) / size),
        np.sqrt(sums(_SIGNS) / size),
        1 - distinct / count,
        np.minimum(sums(_WORD) / count / 16, 1),
    )
    rows = np.arange(text.rows)
    own = np.concatenate(
        [(1 << bits) + k * _BINS + np.minimum((share * _BINS).astype(np.int64), _BINS - 1) for k, share in enumerate(shapes)]
    )
    all_rows = np.concatenate([pairs >> bits, np.tile(rows, _SHAPES)])
    all_features = np.concatenate([pairs & ((1 << bits) - 1), own])
    by = np.argsort(all_rows, kind="stable")
    return all_rows[by], all_features[by]


@dataclass
class GradeModel:
    """Weights of hashed features, and the thresholds between grades in ascending order."""

    weights: np.ndarray
    thresholds: np.ndarray
    bits: int

    def chances(self, texts: pa.Array) -> np.ndarray:
        """Chance of each grade from the second up, or better: one row per text."""
        out = [np.zeros((0, len(self.thresholds)))]
        for text in text_slices(texts):
            row, feature = hashed_features(text, self.bits)
            score = np.bincount(row, self.weights[feature], text.rows)
            out.append(1 / (1 + np.exp(np.clip(self.thresholds - score[:, None], -500, 500))))
        return np.concatenate(out)


def frequent_features(texts: list[np.ndarray], size: int) -> tuple[np.ndarray, list[Block]]:
    """The features, of ``size`` possible ones, that stand in ``MIN_TEXTS`` texts or more, and the texts in blocks.

    ``texts`` has the distinct features of each text. A block has them as places in the returned list,
    one text after the other, and how many each text has.
    """
    parts = [texts[a : a + BLOCK_TEXTS] for a in range(0, len(texts), BLOCK_TEXTS)]
    count = np.zeros(size, np.int64)
    for part in parts:
        count += np.bincount(np.concatenate(part), minlength=size)
    used = np.flatnonzero(count >= MIN_TEXTS)
    place = np.full(size, -1, np.int32)
    place[used] = np.arange(len(used))
    blocks = []
    for part in parts:
        own = place[np.concatenate(part)]
        row = np.repeat(np.arange(len(part)), [len(features) for features in part])
        blocks.append((own[own >= 0], np.bincount(row[own >= 0], minlength=len(part))))
    return used, blocks


def fit_grades(
    used: np.ndarray, blocks: list[Block], grades: np.ndarray, bits: int = HASH_BITS, sparsity: float = SPARSITY, steps: int = STEPS
) -> GradeModel:
    """Cumulative-link regression with an L1 penalty, by accelerated proximal gradient steps.

    ``used`` and ``blocks`` come from ``frequent_features``; ``grades`` are 0 to the highest grade, one per
    text. Every text has weight one, whatever its grade. Steps go block by block to save memory.
    """
    n, cuts = len(grades), max(1, int(grades.max(initial=1)))
    above = grades[:, None] > np.arange(cuts)
    share = np.clip(above.mean(0) if n else np.full(cuts, 0.5), 1e-3, 1 - 1e-3)

    def scores(values: np.ndarray) -> np.ndarray:
        out = []
        for features, sizes in blocks:
            sums = np.zeros(len(sizes))
            if len(features):
                sums[sizes > 0] = np.add.reduceat(values[features], (np.cumsum(sizes) - sizes)[sizes > 0])
            out.append(sums)
        return np.concatenate([np.zeros(0), *out])

    def pull(errors: np.ndarray) -> np.ndarray:
        out, at = np.zeros(len(used)), 0
        for features, sizes in blocks:
            out += np.bincount(features, np.repeat(errors[at : at + len(sizes)], sizes), len(used))
            at += len(sizes)
        return out

    # Frequent features are scaled down, so that one step length suits all.
    scale = np.minimum(1 / np.sqrt(np.maximum(pull(np.ones(n)), 1) / max(n, 1)), 20.0)
    weights, theta = np.zeros(len(used)), np.log((1 - share) / share)
    look, theta_look, pace = weights.copy(), theta.copy(), 1.0
    norm, length = np.ones(len(used)) / np.sqrt(max(len(used), 1)), 1.0
    for _ in range(12):
        norm = scale * pull(scores(scale * norm))
        length = np.linalg.norm(norm) or 1.0
        norm /= length
    step = 1 / (0.25 * cuts * (length / max(n, 1) + 1))
    for _ in range(steps if n else 0):
        score = scores(scale * look)
        wrong = 1 / (1 + np.exp(np.clip(theta_look - score[:, None], -500, 500))) - above
        slope = scale * pull(wrong.sum(1)) / n
        moved = look - step * slope
        new = np.sign(moved) * np.maximum(np.abs(moved) - step * sparsity * scale, 0)
        new_theta = np.sort(theta_look + step * wrong.mean(0))
        faster = (1 + np.sqrt(1 + 4 * pace * pace)) / 2
        momentum = (pace - 1) / faster
        look, theta_look = new + momentum * (new - weights), new_theta + momentum * (new_theta - theta)
        weights, theta, pace = new, new_theta, faster
    full = np.zeros((1 << bits) + _SHAPES * _BINS)
    full[used] = weights * scale
    return GradeModel(full, theta, bits)


def rating(quality: str = "quality", toxic: str = "toxic") -> Column:
    """Grade of a labelled text: toxic, then poor, then good; NULL where the labels do not tell."""
    return (
        F.when(F.col(toxic) == 1, TOXIC)
        .when(F.col(quality) == 0, POOR)
        .when((F.col(quality) == 1) & (F.col(toxic) == 0), GOOD)
        .cast("int")
    )


def train_quality(docs: DataFrame, graded: DataFrame, max_rows: int = MAX_TRAINING_ROWS, bits: int = HASH_BITS) -> GradeModel:
    """Fit grades (doc_id, grade) of documents, on ``max_rows`` of them at most.

    The rows are those with the lowest checksum of doc_id, so the choice does not depend on the order
    or place of the data. Ids that are null, and grades that are null, are passed over; of several
    grades or texts for one id the least counts. Without graded documents, all texts get the same chances.
    """
    chosen = (
        graded.where(F.col("doc_id").isNotNull() & F.col("grade").isNotNull())
        .groupBy("doc_id")
        .agg(F.min("grade").alias("grade"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_rows)
    )
    labelled = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").groupBy("doc_id", "grade").agg(F.min("text").alias("text"))

    def describe(batch: pa.RecordBatch) -> dict:
        lists: list[np.ndarray] = []
        for text in text_slices(batch.column("text")):
            row, feature = hashed_features(text, bits)
            lists += np.split(feature.astype(np.int32), np.searchsorted(row, np.arange(1, text.rows)))
        return {"features": pa.array(lists, pa.list_(pa.int32()))}

    table = describe_texts(labelled, "features array<int>", describe, ("doc_id", "grade")).toArrow()
    # Rows arrive in any order; sorting makes the fit the same each time.
    order = np.argsort(table["doc_id"].to_numpy(), kind="stable")
    grades = table["grade"].to_numpy()[order].astype(np.int64)
    texts = [
        chunk.values.to_numpy()[start:end]
        for chunk in table["features"].chunks
        for start, end in pairwise(chunk.offsets.to_numpy().tolist())
    ]
    used, blocks = frequent_features([texts[i] for i in order], (1 << bits) + _SHAPES * _BINS)
    # The fit needs the blocks alone; the collected rows would double its memory.
    del table, texts
    pa.default_memory_pool().release_unused()
    return fit_grades(used, blocks, grades, bits)


def grade_texts(docs: DataFrame, model: GradeModel, min_chance: float = MIN_CHANCE) -> DataFrame:
    """doc_id, expected_grade, p_good (chance of the best grade), p_bad (of the worst) and kept.

    A text is kept if its chance of the best grade reaches ``min_chance``. Null and empty texts are
    judged as texts without words; repeated rows are judged each.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def describe(batch: pa.RecordBatch) -> dict:
        chances = shared.value.chances(batch.column("text"))
        return {
            "expected_grade": chances.sum(1),
            "p_good": chances[:, -1],
            "p_bad": 1 - chances[:, 0],
            "kept": chances[:, -1] >= min_chance,
        }

    return describe_texts(docs, "expected_grade double, p_good double, p_bad double, kept boolean", describe)


def keep_good_texts(docs: DataFrame, model: GradeModel, min_chance: float = MIN_CHANCE) -> DataFrame:
    """The documents that ``grade_texts`` keeps, with all their columns."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return keep_rows(docs, lambda texts: shared.value.chances(texts)[:, -1] >= min_chance)


def train_on_labels(docs: DataFrame, labels: DataFrame) -> GradeModel:
    """The quality model of a corpus from its labels (doc_id, quality, toxic)."""
    return train_quality(docs, labels.select("doc_id", rating().alias("grade")))


def document_quality_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Grade and verdict of every document, learned from the labelled ones."""
    docs = read_table(spark, sf_dir, "documents")
    return grade_texts(docs, train_on_labels(docs, read_table(spark, sf_dir, "labels")))
