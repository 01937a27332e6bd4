"""Shared-storage locations for checkpoints and saved models.

Every job that cuts lineage or persists fitted state writes under the folder the
cluster names in ``spark.checkpoint.dir``. That folder must be shared by all
executors (HDFS, S3, a network mount), so a lost executor never takes a
checkpoint or a model with it. Only a session that runs in one process may leave it unset.
"""

from __future__ import annotations

import hashlib
import re
import tempfile
import time
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``; an error when unset on a cluster."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root and re.fullmatch(r"local(\[[^]]*\])?", spark.sparkContext.master):
        root = tempfile.mkdtemp(prefix="tablewise-")
        spark.sparkContext.setCheckpointDir(root)
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
        )
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def run_dir(spark: SparkSession, kind: str, name: str) -> str:
    """A fresh folder for one run's output, never reused, so nothing is overwritten."""
    stamp = time.strftime("%Y%m%dT%H%M%S")
    return f"{checkpoint_root(spark)}/tablewise/{kind}/{name}/{stamp}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Reliable checkpoint to shared storage; survives executor loss, unlike a local one."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def fingerprint(*parts: object) -> str:
    """Short stable hash of the inputs and settings a saved model was fitted on."""
    return hashlib.sha1("|".join(map(str, parts)).encode()).hexdigest()[:16]


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def empty_files(spark: SparkSession, folder: str) -> list[str]:
    """Paths of the files in ``folder`` that hold nothing; Spark's readers pass over them."""
    path, fs = _fs(spark, folder)
    return [s.getPath().toString() for s in fs.listStatus(path) if s.isFile() and s.getLen() == 0]


def model_home(spark: SparkSession, name: str, key: str) -> str:
    return f"{checkpoint_root(spark)}/tablewise/models/{name}-{key}"


def new_model_dir(spark: SparkSession, name: str, key: str) -> str:
    return f"{model_home(spark, name, key)}/{time.strftime('%Y%m%dT%H%M%S')}-{uuid.uuid4().hex[:12]}"


def mark_complete(spark: SparkSession, path: str) -> None:
    """Write the marker that makes a saved model visible to ``latest_model``."""
    p, fs = _fs(spark, f"{path}/_COMPLETE")
    fs.create(p, True).close()


def latest_model(spark: SparkSession, name: str, key: str) -> str | None:
    """Newest completely written model folder for (name, key), or None."""
    home, fs = _fs(spark, model_home(spark, name, key))
    if not fs.exists(home):
        return None
    done = []
    for status in fs.listStatus(home):
        child = status.getPath()
        if status.isDirectory() and fs.exists(
            spark.sparkContext._jvm.org.apache.hadoop.fs.Path(child, "_COMPLETE")
        ):
            done.append(child.toString())
    return sorted(done)[-1] if done else None
