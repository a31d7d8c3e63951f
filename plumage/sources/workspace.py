"""Shared working folder for written tables, models and stream checkpoints.

Intermediate tables and models go under the folder the cluster names in
``spark.checkpoint.dir``: it is shared storage every executor can reach, so a
job that loses an executor re-reads what was written instead of recomputing a
long lineage.  Only a local session without that setting gets a fresh
temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, set to a temporary one only for local runs."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if root:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a shared folder for written tables"
        )
    root = tempfile.mkdtemp(prefix="plumage-")
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir().rstrip("/")


def _file_system(spark: SparkSession, path: str):
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def path_exists(spark: SparkSession, path: str) -> bool:
    files, hadoop_path = _file_system(spark, path)
    return files.exists(hadoop_path)


def publish(spark: SparkSession, written: str, path: str) -> None:
    """Move a finished folder to ``path`` in one step, so readers never see half of it."""
    files, target = _file_system(spark, path)
    files.mkdirs(target.getParent())
    if not files.rename(_file_system(spark, written)[1], target):
        raise RuntimeError(f"cannot move {written} to {path}")


def new_folder(spark: SparkSession, name: str) -> str:
    """A fresh, unused path under the checkpoint folder for one run's output."""
    return f"{checkpoint_root(spark)}/plumage/{name}-{uuid.uuid4().hex[:12]}"
