"""Session helpers: where intermediate tables live and how a session is built.

Intermediate tables (the stored warehouse, numbering scratch data, published
marts when no location is given) are written under the folder the cluster names
in ``spark.checkpoint.dir``.  That folder is shared by all executors, so a lost
executor never takes a materialized table with it.  Only when the session names
no such folder (a laptop or a unit test) do we create one.
"""

from __future__ import annotations

import os
import re
import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for intermediate data, read from the session.

    Sets a fresh local folder as the checkpoint directory only when the session
    names none in a local run; on a cluster that is an error.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root and not re.match(r"local(\[|$)", spark.sparkContext.master):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    if not root:
        root = tempfile.mkdtemp(prefix="snowcart-ckpt-")
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the shared checkpoint root for one run."""
    return f"{checkpoint_root(spark)}/snowcart/{purpose}-{uuid.uuid4().hex[:12]}"


def build_session(master: str | None = None, app_name: str = "snowcart",
                  shuffle_partitions: int | None = None) -> SparkSession:
    """A session with the settings the library expects.

    Adaptive execution re-plans joins and coalesces partitions at run time;
    the session time zone is pinned to UTC so dates never shift.  On a cluster,
    pass ``master=None`` and let spark-submit decide.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.sources.partitionColumnTypeInference.enabled", "false"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel(os.environ.get("SNOWCART_LOG_LEVEL", "WARN"))
    return spark
