"""Reading the input tables and checking their columns before a job starts."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Declared schemas of the raw inputs, used for streams and for schema-checked reads.
TELEMETRY_SCHEMA = T.StructType(
    [
        T.StructField("datetime", T.TimestampNTZType()),
        T.StructField("machine_id", T.LongType()),
        T.StructField("volt", T.DoubleType()),
        T.StructField("rotate", T.DoubleType()),
        T.StructField("pressure", T.DoubleType()),
        T.StructField("vibration", T.DoubleType()),
    ]
)

SMS_SCHEMA = T.StructType(
    [
        T.StructField("msg_id", T.LongType()),
        T.StructField("v1", T.StringType()),
        T.StructField("v2", T.StringType()),
        T.StructField("_c2", T.StringType()),
        T.StructField("_c3", T.StringType()),
        T.StructField("_c4", T.StringType()),
    ]
)

FORECAST_REQUEST_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("date", T.DateType()),
        T.StructField("store", T.LongType()),
        T.StructField("item", T.LongType()),
    ]
)


class MissingColumnsError(ValueError):
    """Raised before any work when an input lacks required columns."""

    def __init__(self, table: str, missing: list[str]):
        self.table = table
        self.missing = missing
        super().__init__(f"{table} is missing required columns: {', '.join(missing)}")


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One Parquet table of a data folder; Catalyst prunes columns and pushes filters."""
    return spark.read.parquet(table_path(data_dir, name))


def require_columns(df: DataFrame, required: Iterable[str], table: str = "input") -> DataFrame:
    """Refuse input that lacks any required column, naming every missing one."""
    have = set(df.columns)
    missing = [c for c in required if c not in have]
    if missing:
        raise MissingColumnsError(table, missing)
    dup = sorted({c for c in df.columns if df.columns.count(c) > 1})
    if dup:
        raise ValueError(f"{table} has repeated column names: {', '.join(dup)}")
    return df


def align_schema(df: DataFrame, expected: list[str], fill=0) -> DataFrame:
    """Keep the expected columns in order, adding absent ones as ``fill``; extras are dropped."""
    from pyspark.sql import functions as F

    have = set(df.columns)
    return df.select(
        [F.col(f"`{c}`") if c in have else F.lit(fill).alias(c) for c in expected]
    )
