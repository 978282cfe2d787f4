"""Where jobs write their outputs and streaming checkpoints.

Output folders live under the shared folder the cluster names in
``spark.checkpoint.dir``.  Only a local-mode session without that setting gets
a fresh temporary folder, registered as its checkpoint directory.

Only folders that this process made can be removed again (``discard``).
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session (set in local mode when missing)."""
    conf = spark.sparkContext.getConf()
    configured = conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    folder = tempfile.mkdtemp(prefix="reelstats-")
    spark.sparkContext.setCheckpointDir(folder)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


_made: set[str] = set()


def made(folder: str) -> str:
    """Note that this process makes ``folder``, so that it may remove it."""
    _made.add(folder)
    return folder


def run_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of job ``name``."""
    return made(f"{shared_root(spark)}/reelstats/{name}/{uuid.uuid4().hex}")


def discard(spark: SparkSession, path: str) -> bool:
    """Remove a folder that this process made, or a part of one; False, and nothing removed, for any other."""
    if not any(path == folder or path.startswith(f"{folder}/") for folder in _made):
        return False
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(target, True)
    _made.discard(path)
    return True
