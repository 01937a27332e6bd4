"""The best documents for each item by matching words: exact ranking with document masks.

Documents are read twice: first to count how many hold each of the items' terms, then to rank. Each task
keeps the best documents it has met for each item. Of a slice of texts, it puts the documents that hold the
same of an item's terms into one group, by a bit mask over these terms. A group's documents score at most
the sum of the terms' highest scores in the slice. Groups are scored in falling order of that bound, until
it lies below the last of the best documents so far.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewise.llm.words import ALPHANUMERIC, find_words, hash_words, text_slices
from tablewise.sources.tables import read_table

BENCHMARK_SEARCH_SQL = r"""
WITH terms AS (
  SELECT doc_id, unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
  FROM documents
), wanted AS (
  SELECT DISTINCT item_id, unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
  FROM benchmark
), held AS (SELECT doc_id, term, count(*) AS tf FROM terms GROUP BY ALL),
lengths AS (SELECT doc_id, count(*) AS n FROM terms GROUP BY doc_id),
totals AS (SELECT count(*) AS docs, sum(n)::BIGINT AS words FROM lengths),
weights AS (
  SELECT term, floor(1000 * ln((2 * any_value(docs) + 2) / (2 * count(*) + 1)))::BIGINT AS w FROM held, totals GROUP BY term
), scores AS (
  SELECT item_id, doc_id, sum(w * (1000000000 * tf // (1000 * tf + 8 * (10 + 90 * n * docs // words))))::BIGINT AS score
  FROM wanted JOIN held USING (term) JOIN weights USING (term) JOIN lengths USING (doc_id), totals GROUP BY ALL
)
SELECT item_id, (row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id))::INT AS rank, doc_id, score
FROM scores WHERE score > 0 QUALIFY rank <= 10
"""

RESULTS = 10
#: Terms of the items that are searched for at once; more items take further passes.
BLOCK_TERMS = 1 << 19
SLICE_BYTES = 4 << 20
NO_ID = np.iinfo(np.int64).max


@dataclass
class Terms:
    """The distinct terms of a block of items: sorted hashes, and where each item's terms stand among them."""

    hashes: np.ndarray
    items: list[np.ndarray]


@dataclass
class Postings:
    """How often the terms occur in each document of a slice, ordered by term and document."""

    lengths: np.ndarray
    term: np.ndarray
    row: np.ndarray
    times: np.ndarray


def item_blocks(items: DataFrame, block_terms: int) -> Iterator[tuple[list, Terms]]:
    """Item ids and terms, in blocks of bounded size; all texts of one id are one item."""
    texts = items.groupBy("item_id").agg(F.concat_ws("\n", F.collect_set("text")).alias("text"))
    ids, terms, size = [], [], 0
    for row in texts.toLocalIterator():
        for text in text_slices(pa.array([row["text"]])):
            ids.append(row["item_id"])
            terms.append(np.unique(hash_words(text, find_words(text, ALPHANUMERIC)[0], ALPHANUMERIC)))
            size += len(terms[-1])
        if size >= block_terms:
            yield ids, _number_terms(terms)
            ids, terms, size = [], [], 0
    if ids:
        yield ids, _number_terms(terms)


def _number_terms(terms: list[np.ndarray]) -> Terms:
    hashes = np.unique(np.concatenate(terms))
    return Terms(hashes, [np.searchsorted(hashes, t) for t in terms])


def postings(texts: pa.Array, hashes: np.ndarray) -> Iterator[tuple[int, Postings]]:
    """Each slice's first row and postings, for the terms with these hashes."""
    for text in text_slices(texts, SLICE_BYTES):
        starts, _, first = find_words(text, ALPHANUMERIC)
        words = hash_words(text, starts, ALPHANUMERIC)
        at = np.minimum(np.searchsorted(hashes, words), max(len(hashes) - 1, 0))
        known = hashes[at] == words if len(hashes) else np.zeros(len(words), bool)
        row = np.repeat(np.arange(text.rows), np.diff(first))[known]
        keys, times = np.unique(at[known] * text.rows + row, return_counts=True)
        yield text.first, Postings(np.diff(first), keys // text.rows, keys % text.rows, times)


def count_terms(docs: DataFrame, terms) -> tuple[int, int, np.ndarray]:
    """Documents with terms, terms of all documents, and how many documents hold each of the items' terms."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size = len(terms.value.hashes)
        counts = np.zeros(size + 2, np.int64)
        for batch in batches:
            for _, held in postings(batch.column(0), terms.value.hashes):
                counts[:size] += np.bincount(held.term, minlength=size)
                counts[size:] += [np.count_nonzero(held.lengths), held.lengths.sum()]
        some = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(counts[some])], names=["term", "n"])

    totals = docs.select("text").mapInArrow(run, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(len(terms.value.hashes) + 2, np.int64)
    counts[totals["term"]] = totals["n"]
    return int(counts[-2]), int(counts[-1]), counts[:-2]


def term_weights(documents: int, holding: np.ndarray) -> np.ndarray:
    return np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for n in holding.tolist()], np.int64)


def term_scores(held: Postings, weights: np.ndarray, documents: int, words: int) -> np.ndarray:
    """What each posting adds to its document's score: rare terms and short documents count more."""
    length = 10 + 90 * held.lengths * documents // max(words, 1)
    return weights[held.term] * (1_000_000_000 * held.times // (1000 * held.times + 8 * length[held.row]))


def group_rows(bit: np.ndarray, row: np.ndarray, rows: int, bits: int) -> np.ndarray:
    """The group of each row: rows have the same number if the same bits are set for them."""
    group = np.zeros(rows, np.int64)
    for low in range(0, bits, 64):
        here = (bit >= low) & (bit < low + 64)
        present = np.zeros((64, rows), bool)
        present[bit[here] - low, row[here]] = True
        masks = np.ascontiguousarray(np.packbits(present, axis=0).T).view(np.uint64)[:, 0]
        _, masks = np.unique(masks, return_inverse=True)
        _, group = np.unique(group * rows + masks, return_inverse=True)
    return group


def best_rows(bit: np.ndarray, row: np.ndarray, score: np.ndarray, k: int, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows, with their scores, among which are the ``k`` best of those that score ``least`` or more.

    ``bit``, ``row`` and ``score`` tell which of an item's terms stand in which row, and what they add.
    """
    rows, row = np.unique(row, return_inverse=True)
    highest = np.zeros(int(bit.max(initial=-1)) + 1, np.int64)
    np.maximum.at(highest, bit, score)
    group = group_rows(bit, row, len(rows), len(highest))
    sizes = np.bincount(group)
    # Rows of one group hold the same terms, so any of them has the group's bound.
    bounds = np.zeros(len(sizes), np.int64)
    bounds[group] = np.bincount(row, weights=highest[bit], minlength=len(rows)).astype(np.int64)
    order = np.argsort(-bounds, kind="stable")
    met, scores = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    done, step = 0, max(1, int(np.searchsorted(np.cumsum(sizes[order]), k)) + 1)
    while done < len(order) and bounds[order[done]] >= least:
        chosen = np.zeros(len(sizes), bool)
        now = order[done : done + step]
        chosen[now[bounds[now] >= least]] = True
        here = chosen[group]
        mine = here[row]
        met.append(rows[here])
        scores.append(np.bincount(row[mine], weights=score[mine], minlength=len(rows))[here].astype(np.int64))
        so_far = np.concatenate(scores)
        if len(so_far) >= k:
            least = max(least, int(np.partition(so_far, -k)[-k]))
        done, step = done + step, 2 * step
    return np.concatenate(met), np.concatenate(scores)


class Ranking:
    """The best ``k`` documents so far for each item."""

    def __init__(self, items: int, k: int):
        self.k = k
        self.ids = [np.zeros(0, np.int64)] * items
        self.scores = [np.zeros(0, np.int64)] * items

    def least(self, item: int) -> int:
        """The score that a document needs to have a place."""
        return int(self.scores[item][-1]) if len(self.scores[item]) == self.k else 1

    def add(self, item: int, ids: np.ndarray, scores: np.ndarray) -> None:
        ids, scores = np.concatenate([self.ids[item], ids]), np.concatenate([self.scores[item], scores])
        best = np.lexsort((ids, -scores))[: self.k]
        best = best[scores[best] > 0]
        self.ids[item], self.scores[item] = ids[best], scores[best]

    def rows(self) -> pa.RecordBatch:
        item = np.repeat(np.arange(len(self.ids)), [len(x) for x in self.ids])
        ids = np.concatenate([*self.ids, np.zeros(0, np.int64)])
        arrays = [pa.array(item), pa.array(ids, mask=ids == NO_ID), pa.array(np.concatenate([*self.scores, np.zeros(0, np.int64)]))]
        return pa.RecordBatch.from_arrays(arrays, names=["item", "doc_id", "score"])


def rank_documents(docs: DataFrame, terms, k: int) -> DataFrame:
    """Per task, the best ``k`` documents for each item of the block: item (its number), doc_id, score."""
    documents, words, holding = count_terms(docs, terms)
    weights = docs.sparkSession.sparkContext.broadcast(term_weights(documents, holding))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items = terms.value.items
        ranking = Ranking(len(items), k)
        for batch in batches:
            ids = batch.column(0).fill_null(NO_ID).to_numpy()
            for first, held in postings(batch.column(1), terms.value.hashes):
                score = term_scores(held, weights.value, documents, words)
                starts = np.searchsorted(held.term, np.arange(len(weights.value) + 1))
                for i, own in enumerate(items):
                    size = starts[own + 1] - starts[own]
                    bit = np.repeat(np.arange(len(own)), size)
                    at = np.arange(len(bit)) + np.repeat(starts[own] - np.cumsum(size) + size, size)
                    row, scores = best_rows(bit, held.row[at], score[at], k, ranking.least(i))
                    if len(row):
                        ranking.add(i, ids[first + row], scores)
        yield ranking.rows()

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "item long, doc_id long, score long")


def search_documents(docs: DataFrame, items: DataFrame, k: int = RESULTS, block_terms: int = BLOCK_TERMS) -> DataFrame:
    """The ``k`` documents that match each item's text best: item_id, rank (from 1), doc_id, score.

    A term is a run of letters and digits, in any case of A-Z, and counts once per item. It adds more to
    a document's score if few documents hold it, if it is frequent in the document, and if the document
    is short. Equal scores rank by doc_id, missing ids last. Only documents with a score above 0 are
    returned. NULL and empty texts have no terms; repeated documents rank each; rows that share an
    item_id are one item with all their terms; other columns are ignored; an empty table gives no rows.
    """
    spark = docs.sparkSession
    found = []
    for ids, terms in item_blocks(items, block_terms):
        names = spark.createDataFrame(list(enumerate(ids)), f"item long, item_id {items.schema['item_id'].dataType.simpleString()}")
        order = Window.partitionBy("item").orderBy(F.desc("score"), F.col("doc_id").asc_nulls_last())
        best = rank_documents(docs, spark.sparkContext.broadcast(terms), k).withColumn("rank", F.row_number().over(order))
        found.append(best.where(F.col("rank") <= k).join(F.broadcast(names), "item").select("item_id", "rank", "doc_id", "score"))
    if not found:
        return items.select("item_id", F.lit(0).alias("rank"), F.lit(0).cast("long").alias("doc_id"), F.lit(0).cast("long").alias("score")).where("false")
    return reduce(DataFrame.union, found)


def benchmark_search_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten documents most like each benchmark item."""
    return search_documents(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark"))
