"""Removal of passages that repeat an earlier document, by winnowed hashes of lines.

The shortest run of lines with ``min_words`` words from a line on is a window, and so is the shortest one
of two lines or more up to a line. The lowest line hash of a window is its fingerprint, whichever text the
window stands in. Windows with equal fingerprint and equal lines are copies of the first such window of the
corpus. Those that start at a line reach the beginning of every repeated run, those that end at one reach
its end, and together they cover it, blank lines between long ones too. So every repeated run of
``min_words`` words or more goes as a whole, and no shorter one is touched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewise.llm.columns import quoted
from tablewise.session import cut_lineage
from tablewise.sources.tables import read_table

MIN_WORDS = 50

_KEY = ("_doc", "_text_hash")


def _keyed(docs: DataFrame) -> DataFrame:
    return docs.withColumns({"_doc": F.col("doc_id"), "_text_hash": F.xxhash64("text")})


def line_windows(docs: DataFrame, min_words: int) -> DataFrame:
    """Every window of ``min_words`` words, once: its document, first and last line, fingerprint and hash."""
    lines = (
        _keyed(docs.select("doc_id", "text").where(F.col("text").isNotNull()))
        .select(*_KEY, F.posexplode(F.split("text", "\n", -1)).alias("line", "_content"))
        .select(
            *_KEY,
            "line",
            F.xxhash64("_content").alias("hash"),
            F.regexp_count("_content", F.lit(r"[^\x20\x09-\x0D]+")).cast("long").alias("words"),
        )
        .where(F.col("words") > 0)
        .repartition(*_KEY)
        .dropDuplicates([*_KEY, "line"])
    )
    so_far = Window.partitionBy(*_KEY).orderBy("line").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*_KEY)
    ahead = Window.partitionBy(*_KEY).orderBy("before").rangeBetween(0, min_words - 1)
    # Counting fewer words than a window needs for each line, windows up to a line have two lines or more.
    most = max(min_words - 1, 1)
    up_to = Window.partitionBy(*_KEY).orderBy("line").rowsBetween(Window.unboundedPreceding, 0)
    behind = Window.partitionBy(*_KEY).orderBy("after").rangeBetween(-most, 0)

    def window(over):
        return F.struct(
            F.min("line").over(over).alias("first"),
            F.max("line").over(over).alias("last"),
            F.min("hash").over(over).alias("fingerprint"),
            F.xxhash64(F.collect_list("hash").over(over)).alias("window"),
        )

    # A window that has enough words without its last line is not the shortest from its first line on.
    ends_later = F.col("before") - F.min("before").over(behind) >= min_words
    return (
        lines.withColumn("before", F.coalesce(F.sum("words").over(so_far), F.lit(0)))
        .withColumns({"after": F.sum(F.least("words", F.lit(most))).over(up_to), "total": F.sum("words").over(whole)})
        .select(
            *_KEY,
            F.when(F.col("total") - F.col("before") >= min_words, window(ahead)).alias("_from"),
            F.when(ends_later, window(behind)).alias("_to"),
        )
        .select(*_KEY, F.inline(F.array_compact(F.array("_from", "_to"))))
    )


def repeated_runs(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Runs of lines that stand earlier in the corpus: _doc, _text_hash, and runs (first and last line)."""
    windows = cut_lineage(line_windows(docs, min_words))
    place = F.struct(*_KEY, "first")
    earliest = (
        windows.groupBy("fingerprint", "window")
        .agg(F.min(place).alias("origin"), F.count("*").alias("copies"))
        .where(F.col("copies") > 1)
        .drop("copies")
    )
    copies = windows.join(earliest, ["fingerprint", "window"]).where(~place.eqNullSafe(F.col("origin")))
    order = Window.partitionBy(*_KEY).orderBy("first", "last")
    apart = F.col("first") > F.coalesce(F.lag("last").over(order), F.lit(-2)) + 1
    return (
        copies.select(*_KEY, "first", "last")
        .withColumn("_apart", apart.cast("int"))
        .withColumn("_run", F.sum("_apart").over(order))
        .groupBy(*_KEY, "_run")
        .agg(F.min("first").alias("first"), F.max("last").alias("last"))
        .groupBy(*_KEY)
        .agg(F.collect_list(F.struct("first", "last")).alias("_runs"))
    )


def _without_repeats(docs: DataFrame, min_words: int) -> DataFrame:
    """The rows of ``docs`` as _row, with the _text that is left of each and the number of lines _removed."""
    runs = repeated_runs(docs, min_words).withColumnsRenamed({"_doc": "_run_doc", "_text_hash": "_run_hash"})
    keyed = docs.select(F.struct(*quoted(docs.columns)).alias("_row"), F.col("doc_id"), F.col("text"))
    joined = _keyed(keyed).join(
        runs, F.col("_doc").eqNullSafe(F.col("_run_doc")) & (F.col("_text_hash") == F.col("_run_hash")), "left"
    )
    lines = F.split("text", "\n", -1)
    left = F.filter(lines, lambda _, i: ~F.exists("_runs", lambda run: i.between(run["first"], run["last"])))
    made = joined.withColumn("_left", F.when(F.col("_runs").isNotNull(), left))
    return made.select(
        "_row",
        F.when(F.col("_left").isNull(), F.col("text")).otherwise(F.array_join("_left", "\n")).alias("_text"),
        F.when(F.col("_left").isNull(), 0).otherwise(F.size(lines) - F.size("_left")).cast("long").alias("_removed"),
    )


def remove_repeated_passages(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Delete from every document the runs of lines, ``min_words`` words or longer, that came earlier.

    Earlier means a lower doc_id (null first), or further up in the same text. Returns the columns of
    ``docs`` with the text that is left, then n_removed_lines, which takes the place of a column of that
    name. Texts without such runs stay exactly as they are, null ones too; a text that repeats throughout
    becomes empty. Rows equal in doc_id and text count as one document and get the same text. Lines
    without words never count and go only with the lines around them. Texts of any length are compared
    whole, and an empty table gives no rows.
    """
    made = _without_repeats(docs, min_words)
    kept = [F.col("_text").alias(c) if c == "text" else F.col("_row")[c].alias(c) for c in docs.columns if c != "n_removed_lines"]
    return made.select(*kept, F.col("_removed").alias("n_removed_lines"))


def drop_repeated_passages(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """The columns of ``docs``, without repeated passages and without documents left empty by that.

    What is repeated is told as by ``remove_repeated_passages``. A column n_chars follows the new text.
    """
    made = _without_repeats(docs, min_words).where((F.col("_removed") == 0) | F.col("_text").rlike(r"[^\x20\x09-\x0D]"))
    new = {"text": F.col("_text")}
    if "n_chars" in docs.columns:
        size = F.char_length("_text").cast(docs.schema["n_chars"].dataType)
        new["n_chars"] = F.when(F.col("_removed") > 0, size).otherwise(F.col("_row")["n_chars"])
    return made.select(*(new.get(c, F.col("_row")[c]).alias(c) for c in docs.columns))


def document_passages_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document without the passages that an earlier one has."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    return remove_repeated_passages(docs)
