"""Schema-checked ingest of raw readings: quarantine bad rows, drop exact repeats
across all batches, and append a clean table that survives restarts.

The source is read with Structured Streaming and a declared schema, so the same job
handles a folder loaded once (``availableNow``) and files that keep arriving. Each
micro-batch is processed in ``foreachBatch``:

* bad rows (a NULL required key) go to a folder of the quarantine table that is the batch's own, so
  a replayed batch finds it written and does not repeat them;
* good rows are deduplicated within the batch, then anti-joined (NULL-safe, all
  columns) against the clean table already written, so a repeat that arrives in a
  later batch, however late, is still dropped; the clean table is partitioned by
  date, so that anti-join only reads the dates present in the batch;
* a marker per batch id is written after both appends; a batch replayed after a
  failure finds its marker and is skipped, and the anti-join makes a replay of a
  half-finished batch add nothing twice.

Deduplication state is the clean table itself, not streaming state, so it does not
grow in executor memory with the number of distinct rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablewise.sources.tables import require_columns
from tablewise.streaming.scoring import stream_reader


#: Files that a batch adds to a date at most, so that a busy date is written by several tasks.
FILES_PER_DATE = 4


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def _touch(spark: SparkSession, path: str) -> None:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(p, True).close()


def _null_safe_match(cols: Sequence[str]) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(f"new.`{c}`").eqNullSafe(F.col(f"old.`{c}`"))
    return cond


def ingest(
    spark: SparkSession,
    source: str,
    schema: T.StructType,
    required: Sequence[str],
    clean_path: str,
    quarantine_path: str,
    checkpoint_path: str,
    time_col: str,
    fmt: str = "parquet",
    max_files_per_trigger: int | None = None,
) -> None:
    """Run the ingest until the source is drained (``availableNow``) and return."""
    found = spark.read.format(fmt).load(source)
    require_columns(found, [f.name for f in schema.fields], "source")
    cols = [f.name for f in schema.fields]
    stream = stream_reader(spark, source, schema, fmt, max_files_per_trigger)

    def process(batch: DataFrame, batch_id: int) -> None:
        marker = f"{clean_path}/_batches/{batch_id}"
        if _exists(spark, marker):
            return
        bad = F.lit(False)
        for c in required:
            bad = bad | F.col(f"`{c}`").isNull()
        batch = batch.select(*cols).withColumn("__bad", bad)
        set_aside = f"{quarantine_path}/batch={batch_id}"
        if not _exists(spark, f"{set_aside}/_SUCCESS"):
            batch.filter("__bad").drop("__bad").write.mode("append").parquet(set_aside)
        good = batch.filter(~F.col("__bad")).drop("__bad").dropDuplicates()
        good = good.withColumn("date", F.to_date(F.col(f"`{time_col}`")))
        if _exists(spark, f"{clean_path}/_SUCCESS") or _exists(spark, f"{clean_path}/_batches"):
            old = spark.read.schema(T.StructType(schema.fields + [T.StructField("date", T.DateType())])).parquet(clean_path)
            dates = good.select("date").distinct()
            old = old.join(F.broadcast(dates), "date", "left_semi")
            good = good.alias("new").join(old.alias("old"), _null_safe_match(cols + ["date"]), "left_anti")
        # A few files per date, however many tasks found new rows.
        dealt = good.repartition("date", F.pmod(F.xxhash64(*[F.col(f"`{c}`") for c in cols]), F.lit(FILES_PER_DATE)))
        dealt.write.mode("append").partitionBy("date").parquet(clean_path)
        _touch(spark, marker)

    query = (
        stream.writeStream.foreachBatch(process)
        .option("checkpointLocation", checkpoint_path)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def read_clean(spark: SparkSession, clean_path: str, schema: T.StructType) -> DataFrame:
    full = T.StructType(schema.fields + [T.StructField("date", T.DateType())])
    return spark.read.schema(full).parquet(clean_path).select(*[f.name for f in schema.fields])
