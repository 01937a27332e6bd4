"""Contiguous shards of near-equal byte size for distributed training readers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewise.llm.columns import number_rows
from tablewise.sources.tables import read_table

SHARDS = 8


def shard_by_bytes(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Cut the documents, in order of doc_id, into ``shards`` runs of near-equal byte size.

    Returns doc_id, size (UTF-8 bytes plus 1), text_crc32, law ('bytes'), shard, slot (position in
    the shard, from 0) and grown_shard (NULL: a cut by size moves rows when a shard is added). A
    document goes where its middle byte falls, so a shard misses its target by one document at most.
    Null texts have size 1 and no checksum; null ids come first; repeated rows stay; an empty table
    gives no rows.
    """
    text = F.encode(F.col("text"), "UTF-8")
    slim = docs.select(
        F.col("doc_id"),
        (F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 1).alias("size"),
        F.crc32(text).alias("text_crc32"),
    )
    ordered = slim.repartitionByRange("doc_id", "text_crc32").sortWithinPartitions("doc_id", "text_crc32", "size")
    rows = number_rows(ordered, F.lit(0), F.col("size"))
    total = rows.agg(F.max(F.col("_before") + F.col("size"))).first()[0] or 1
    middle = F.col("_before").cast("decimal(38,0)") * 2 + F.col("size")
    cut = rows.withColumn("shard", F.floor(middle * shards / F.lit(2 * total).cast("decimal(38,0)")).cast("int"))
    first = {r["shard"]: r["first"] for r in cut.groupBy("shard").agg(F.min("_position").alias("first")).collect()}
    starts = F.create_map(*[F.lit(x) for pair in first.items() for x in pair]) if first else F.lit(None)
    slot = F.col("_position") - (starts[F.col("shard")] if first else F.lit(0))
    return cut.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        slot.cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
    )


def document_shards_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's shard and place in it."""
    return shard_by_bytes(read_table(spark, sf_dir, "documents"))
