import pytest
from pyspark.sql import functions as F

from tablewise.operators import profile


def test_describe_edge_values(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (4.0,), (None,)], "x double")
    r = profile.describe(df, ["x"]).collect()[0]
    assert r["n"] == 4 and r["mean"] == 2.5 and r["median"] == 2.5 and r["p25"] == 1.75
    assert abs(r["std"] - 1.2909944) < 1e-6


def test_exact_describe_reads_its_input_twice(spark):
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    df = spark.range(30_000).selectExpr("double(id * 7919 % 30000) AS x", "if(id % 3 = 0, null, double(id % 5)) AS y", "double(null) AS z")
    made = profile.describe(df.mapInArrow(counted, df.schema), ["x", "y", "z"]).collect()
    assert [tuple(r)[:2] + tuple(r)[4:] for r in made] == [
        ("x", 30_000, 0.0, 7499.75, 14999.5, 22499.25, 29999.0), ("y", 20_000, 0.0, 1.0, 2.0, 3.0, 4.0), ("z", 0, *[None] * 5),
    ]
    assert read.value == 2 * 30_000


def test_constant_column_has_null_correlation_and_zero_scale(spark):
    df = spark.createDataFrame([(1.0, 5.0), (2.0, 5.0), (3.0, 5.0)], "a double, b double")
    rows = {(r["col_a"], r["col_b"]): r["r"] for r in profile.correlation_pairs(df, ["a", "b"]).collect()}
    assert rows[("a", "b")] is None and rows[("b", "b")] is None and rows[("a", "a")] == 1.0
    stats = profile.column_stats(df, ["b"])
    out = df.select(profile.min_max_scaled(F.col("b"), stats["b_min"], stats["b_max"]).alias("s")).collect()
    assert {r["s"] for r in out} == {0.0}
