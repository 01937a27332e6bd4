"""Streams fed in pieces, stopped and restarted, must equal the batch result."""

import os

import pytest

from pyspark.sql import functions as F
from tablewise.sources.tables import TELEMETRY_SCHEMA
from tablewise.streaming import ingest as ingest_module
from tablewise.streaming.ingest import ingest, read_clean


def _pieces(spark, sf001, table, scratch, n):
    """Write the table as n separate Parquet folders; returns their paths."""
    parts = spark.read.parquet(f"{sf001}/{table}.parquet").randomSplit([1.0] * n, seed=11)
    paths = []
    for i, p in enumerate(parts):
        path = os.path.join(scratch, f"part{i}")
        p.write.parquet(path)
        paths.append(path)
    return paths


def _feed(paths, landing, upto):
    os.makedirs(landing, exist_ok=True)
    for i, p in enumerate(paths[:upto]):
        for f in os.listdir(p):
            if f.endswith(".parquet"):
                dst = os.path.join(landing, f"p{i}-{f}")
                if not os.path.exists(dst):
                    os.link(os.path.join(p, f), dst)


def test_ingest_in_pieces_with_restart_equals_batch(spark, sf001, scratch):
    paths = _pieces(spark, sf001, "telemetry", scratch, 4)
    landing = os.path.join(scratch, "landing")
    out = os.path.join(scratch, "out")
    args = (TELEMETRY_SCHEMA, ["datetime", "machine_id"], f"{out}/clean", f"{out}/quarantine", f"{out}/ckpt", "datetime")
    _feed(paths, landing, 2)
    ingest(spark, landing, *args, max_files_per_trigger=1)
    _feed(paths, landing, 4)
    ingest(spark, landing, *args, max_files_per_trigger=1)
    got = read_clean(spark, f"{out}/clean", TELEMETRY_SCHEMA)
    raw = spark.read.parquet(f"{sf001}/telemetry.parquet")
    want = raw.filter(F.col("datetime").isNotNull() & F.col("machine_id").isNotNull()).distinct()
    assert got.count() == want.count() == got.distinct().count()
    assert got.exceptAll(want).count() == 0
    bad = raw.filter(F.col("datetime").isNull() | F.col("machine_id").isNull()).count()
    assert spark.read.parquet(f"{out}/quarantine").count() == bad


def test_replayed_batch_repeats_no_row(spark, scratch, monkeypatch):
    rows = [(None, 1), (None, 1), ("a", None), ("a", 1), ("a", 1), ("b", 2)]
    df = spark.createDataFrame(rows, "name string, machine_id long").selectExpr("name", "machine_id", "date'2015-01-01' AS day")
    df.write.parquet(f"{scratch}/in")
    args = (spark, f"{scratch}/in", df.schema, ["name", "machine_id"], f"{scratch}/clean", f"{scratch}/bad", f"{scratch}/ckpt", "day")
    with monkeypatch.context() as broken:
        broken.setattr(ingest_module, "_touch", lambda *_: 1 / 0)
        with pytest.raises(Exception, match="ZeroDivisionError"):
            ingest(*args)
    ingest(*args)
    assert spark.read.parquet(f"{scratch}/bad").count() == 3
    assert sorted(tuple(r)[:2] for r in read_clean(spark, f"{scratch}/clean", df.schema).collect()) == [("a", 1), ("b", 2)]
