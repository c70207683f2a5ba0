"""Where jobs keep intermediate state.

Iterative and incremental jobs cut their lineage by writing to the shared folder named
by ``spark.checkpoint.dir``. That folder must be visible to every executor; on a cluster
it lives on the distributed file system. Only in local mode, when no folder is
configured, is a fresh temporary folder used.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder; local sessions without one get a fresh temp folder."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; set it to a folder shared by all executors"
            )
        configured = tempfile.mkdtemp(prefix="sketchrank-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused path under the checkpoint folder for a job's working tables."""
    return f"{checkpoint_dir(spark).rstrip('/')}/sketchrank/{name}-{uuid.uuid4().hex}"


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def remove_scratch(spark: SparkSession, path: str) -> None:
    """Delete a working table that the calling job itself wrote under its ``scratch_path``."""
    hpath, fs = _fs_path(spark, path)
    fs.delete(hpath, True)


def is_file(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists and is a file."""
    hpath, fs = _fs_path(spark, path)
    return fs.exists(hpath) and fs.getFileStatus(hpath).isFile()


def child_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty when it does not exist)."""
    hpath, fs = _fs_path(spark, path)
    if not fs.exists(hpath):
        return []
    return [st.getPath().getName() for st in fs.listStatus(hpath)]
