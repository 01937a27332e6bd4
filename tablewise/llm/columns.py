"""Running a function over whole text columns, batch by batch, inside Spark tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablewise.session import cut_lineage

Columns = dict[str, object]


def describe_texts(
    df: DataFrame, fields: str, describe: Callable[[pa.RecordBatch], Columns], keep: tuple[str, ...] = ("doc_id",),
    using: tuple[str, ...] = ("text",),
) -> DataFrame:
    """One row per input row: the ``keep`` columns, then the ``fields`` that ``describe`` computes.

    ``describe`` gets an Arrow batch with the ``keep`` and ``using`` columns. All other columns of
    ``df`` are pruned, so none of them can clash with a computed one.
    """
    wanted = df.select(*dict.fromkeys([*keep, *using]))
    schema = T.StructType([wanted.schema[c] for c in keep] + T._parse_datatype_string(fields).fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = describe(batch)
            yield pa.RecordBatch.from_arrays(
                [batch.column(c) for c in keep] + [x if isinstance(x, pa.Array) else pa.array(x) for x in made.values()],
                names=[*keep, *made],
            )

    return wanted.mapInArrow(run, schema)


def keep_rows(df: DataFrame, accept: Callable[[pa.Array], np.ndarray], text: str = "text") -> DataFrame:
    """The rows whose text ``accept`` marks true, with every column as it was."""
    at = df.columns.index(text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(accept(batch.column(at)), pa.bool_()))

    # Spark's Arrow functions take no column names with dots.
    plain = df.toDF(*(f"_column_{i}" for i in range(len(df.columns))))
    return plain.mapInArrow(run, plain.schema).toDF(*df.columns)


def quoted(names: list[str]) -> list[Column]:
    """Columns by name, whatever characters the names hold."""
    return [F.col("`" + name.replace("`", "``") + "`") for name in names]


def number_rows(df: DataFrame, group: Column, weight: Column) -> DataFrame:
    """Gapless position and running weight of each row within its group, without a sort or a big window.

    Rows count in the order of the partitions and of the rows inside them. The result has the columns
    of ``df`` plus ``_group`` (int), ``_position`` (rows of the group before this one) and ``_before``
    (weight of the group before this row). ``df`` is checkpointed first, with the partition of each row,
    so that numbers stay the same if executors are lost or partitions are merged later on. Only one
    total per partition and group reaches the driver.
    """
    fixed = cut_lineage(df.withColumns({"_group": group.cast("int"), "_weight": weight.cast("long"), "_part": F.spark_partition_id()}))
    totals = (
        fixed.groupBy("_part", "_group")
        .agg(F.count("*").alias("rows"), F.sum("_weight").alias("weight"))
        .toPandas()
        .sort_values(["_group", "_part"])
    )
    sums = totals.groupby("_group")[["rows", "weight"]].cumsum() - totals[["rows", "weight"]]
    keys = zip(totals["_part"].tolist(), totals["_group"].tolist(), strict=True)
    offsets = dict(zip(keys, zip(sums["rows"].tolist(), sums["weight"].tolist(), strict=True), strict=True))
    shared = df.sparkSession.sparkContext.broadcast(offsets)
    dropped = ("_weight", "_part")
    schema = T.StructType(
        [f for f in fixed.schema.fields if f.name not in dropped]
        + [T.StructField("_position", T.LongType()), T.StructField("_before", T.LongType())]
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reached: dict[tuple[int, int], tuple[int, int]] = {}
        for batch in batches:
            parts, groups, weights = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("_part", "_group", "_weight"))
            position, before = np.zeros(len(groups), np.int64), np.zeros(len(groups), np.int64)
            for key in set(zip(parts.tolist(), groups.tolist(), strict=True)):
                at = np.flatnonzero((parts == key[0]) & (groups == key[1]))
                rows, total = reached.get(key) or shared.value[key]
                sums = np.cumsum(weights[at])
                position[at] = rows + np.arange(len(at))
                before[at] = total + sums - weights[at]
                reached[key] = (rows + len(at), total + int(sums[-1]))
            names = [n for n in batch.schema.names if n not in dropped]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(n) for n in names), pa.array(position), pa.array(before)],
                names=[*names, "_position", "_before"],
            )

    return fixed.mapInArrow(run, schema)
