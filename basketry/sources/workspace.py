"""Shared scratch space for jobs that write intermediate folders.

Jobs write their intermediate and round-trip outputs under the session's
checkpoint folder: the one set with ``setCheckpointDir`` or named in
``spark.checkpoint.dir``, a shared filesystem on a cluster.  Only when neither
is set and Spark runs in local mode does this module choose a folder itself.
"""

from __future__ import annotations

import gc
import re
import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder (see module docstring)."""
    context = spark.sparkContext
    root = context.getCheckpointDir()
    if root:
        return root
    root = context.getConf().get("spark.checkpoint.dir", None)
    if not root:
        if not context.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        root = tempfile.mkdtemp(prefix="basketry-")
    context.setCheckpointDir(root)
    return context.getCheckpointDir() or root


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder path under the shared root (not yet created).

    A folder on the local file system, which a shared mount is too, comes as a plain
    path: embedded databases and Python's file functions don't take ``file:`` addresses.
    """
    root = re.sub(r"^file:/+", "/", shared_root(spark)).rstrip("/")
    return f"{root}/basketry-{purpose}-{uuid.uuid4().hex[:12]}"


def free_shuffle_files(spark: SparkSession) -> None:
    """Have Spark delete the shuffle files of finished rounds.

    Executors keep them until the driver's garbage collector finds that no query refers
    to them, which on a driver with much free memory may take longer than the job.
    """
    gc.collect()
    spark.sparkContext._jvm.System.gc()
