"""File sources and sinks: CSV in and out, whitespace-aligned text, saved web pages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablewise.session import empty_files

# Cell texts that stand for a missing value.
MISSING_TOKENS = ["", "NA", "None"]


def read_csv(
    spark: SparkSession,
    path: str,
    schema: T.StructType | str | None = None,
    encoding: str = "UTF-8",
    multi_line: bool = False,
) -> DataFrame:
    """Header CSV. With a schema, bad cells become NULL; without one, types are inferred.

    Texts that stand for a missing value (``MISSING_TOKENS``) become NULL. Set ``multi_line`` if cells
    hold line breaks; each file is then read by one task.
    """
    reader = spark.read.option("header", True).option("escape", '"').option("encoding", encoding)
    reader = reader.option("multiLine", multi_line).option("mode", "PERMISSIVE")
    if schema is not None:
        rows = reader.schema(schema).csv(path)
    else:
        rows = reader.option("inferSchema", True).option("nullValue", "NA").csv(path)
    texts = {f.name for f in rows.schema.fields if isinstance(f.dataType, T.StringType)}
    return rows.select([missing_as_null(F.col(f"`{c}`")).alias(c) if c in texts else F.col(f"`{c}`") for c in rows.columns])


def missing_as_null(c: Column, tokens: list[str] = MISSING_TOKENS) -> Column:
    """NULL for texts that are exactly one of ``tokens``; all other text stays as it is."""
    return F.when(c.isin(tokens), F.lit(None)).otherwise(c)


def read_whitespace(spark: SparkSession, path: str, columns: dict[str, str]) -> DataFrame:
    """Headerless, space-aligned text, one record per line; ``columns`` maps names to types, in order.

    A field that is no value of its type, such as ``NA`` for a number, is NULL.
    """
    fields = F.regexp_extract_all(F.col("value"), F.lit(r"\S+"), 0)
    return (
        spark.read.text(path)
        .filter(F.size(fields) > 0)
        .select([F.get(fields, i).try_cast(kind).alias(n) for i, (n, kind) in enumerate(columns.items())])
    )


def read_pages(spark: SparkSession, path: str) -> DataFrame:
    """A folder of saved HTML pages as rows (page_id, url, html), one per file, with every text unchanged.

    A file named by a number, such as ``17.html``, has it as page_id; others get a hash of their path.
    """
    filled = spark.read.format("binaryFile").load(path).select("path", F.col("content").cast("string").alias("html"))
    empty = spark.createDataFrame([(name, "") for name in empty_files(spark, path)], "path string, html string")
    number = F.regexp_extract("path", r"(?:^|/)([0-9]+)\.html?$", 1).try_cast("long")
    return filled.union(empty).select(F.coalesce(number, F.xxhash64("path")).alias("page_id"), F.col("path").alias("url"), "html")


def write_csv(df: DataFrame, path: str) -> str:
    """CSV with a header; array and struct cells are written as JSON text."""
    cols = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, (T.ArrayType, T.StructType, T.MapType)):
            c = F.to_json(c)
        cols.append(c.alias(f.name))
    df.select(cols).write.option("header", True).option("escape", '"').mode("errorifexists").csv(path)
    return path


def save_table(df: DataFrame, path: str) -> str:
    """Typed snapshot of a table as Parquet."""
    df.write.mode("errorifexists").parquet(path)
    return path


def load_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)
