"""Batches of documents of like token length, with the least padding that a few lengths allow."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewise.llm.columns import describe_texts, number_rows
from tablewise.llm.tokens import count_tokens, rank_path
from tablewise.session import cut_lineage
from tablewise.sources.tables import read_table

BUCKETS = 16
BATCH_TOKENS = 65_536


def bucket_lengths(histogram: dict[int, int], buckets: int) -> list[int]:
    """Up to ``buckets`` padded lengths that minimise total padding over a histogram of lengths.

    Dynamic programming over the distinct lengths: the best cost of the first j lengths in b buckets
    is the least over i of the best cost of the first i in b - 1 plus that of padding lengths i+1..j
    to the j-th. In i these are lines evaluated at growing lengths, so their lower envelope gives each
    bucket's pass in linear time.
    """
    lengths = sorted(histogram)
    n = len(lengths)
    if n <= buckets:
        return lengths
    rows = [0] * (n + 1)
    for j, length in enumerate(lengths):
        rows[j + 1] = rows[j] + histogram[length]
    # Padded size stands in for padding: they differ by the tokens themselves, which are given.
    best = [0] + [lengths[j] * rows[j + 1] for j in range(n)]
    cuts = [[0] * (n + 1)]
    for _ in range(1, min(buckets, n)):
        now, cut = best[:], [0] * (n + 1)
        hull: list[int] = []
        head = 0
        for j in range(1, n + 1):
            i = j - 1
            while len(hull) - head >= 2:
                a, b = hull[-2], hull[-1]
                if (best[i] - best[a]) * (rows[b] - rows[a]) <= (best[b] - best[a]) * (rows[i] - rows[a]):
                    hull.pop()
                else:
                    break
            hull.append(i)
            x = lengths[j - 1]
            while len(hull) - head >= 2 and best[hull[head + 1]] - x * rows[hull[head + 1]] <= best[hull[head]] - x * rows[hull[head]]:
                head += 1
            i = hull[head]
            now[j], cut[j] = best[i] + x * (rows[j] - rows[i]), i
        best = now
        cuts.append(cut)
    ends, j = [], n
    for cut in reversed(cuts):
        ends.append(lengths[j - 1])
        j = cut[j]
        if j == 0:
            break
    return ends[::-1]


def pack_by_length(
    docs: DataFrame, buckets: int = BUCKETS, batch_tokens: int = BATCH_TOKENS, vocabulary: str | None = None
) -> DataFrame:
    """Put every document into a batch of one length bucket holding ``batch_tokens`` padded tokens at most.

    Returns doc_id, n_tokens, bucket, padded_length, batch (gapless per bucket) and place in the
    batch. A document longer than the budget has a batch to itself; null and empty texts have 0 tokens;
    repeated rows each get a place; an empty table gives no rows. The driver sees one count per
    distinct length.
    """
    path = rank_path(vocabulary)
    counted = cut_lineage(
        describe_texts(docs, "n_tokens long", lambda batch: {"n_tokens": pa.array(count_tokens(batch.column("text"), path))})
    )
    histogram = {int(r["n_tokens"]): int(r["count"]) for r in counted.groupBy("n_tokens").count().toLocalIterator()}
    ends = bucket_lengths(histogram, buckets)
    if not ends:
        ends = [0]
    bucket = sum((F.when(F.col("n_tokens") > end, 1).otherwise(0) for end in ends[:-1]), F.lit(0))
    placed = number_rows(counted, bucket, F.col("n_tokens"))
    padded = F.element_at(F.lit(ends), F.col("_group") + 1).cast("long")
    rows = F.greatest(F.lit(1), F.floor(F.lit(batch_tokens) / F.greatest(padded, F.lit(1)))).cast("long")
    return placed.select(
        "doc_id",
        "n_tokens",
        F.col("_group").alias("bucket"),
        padded.alias("padded_length"),
        F.floor(F.col("_position") / rows).cast("long").alias("batch"),
        (F.col("_position") % rows).cast("int").alias("place"),
    )


def training_batches_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's length bucket, batch and place."""
    return pack_by_length(read_table(spark, sf_dir, "documents"))
