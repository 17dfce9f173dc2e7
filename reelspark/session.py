"""Session settings and shared output folders.

Jobs write intermediate and final tables under the folder named by the
session setting ``spark.checkpoint.dir``, which on a cluster points at shared
storage. Nothing is written to a machine-local temporary folder.
"""

from __future__ import annotations

import gc
import os
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"

# Whether Spark deletes a query's shuffle files as soon as it ends.
_SHUFFLES_GO = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Settings the jobs rely on: UTC times, adaptive execution with skew-join
# splitting and partition coalescing, and Arrow for pandas exchange.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def apply_recommended_conf(spark: SparkSession) -> SparkSession:
    """Set the runtime SQL settings the jobs assume."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)
    return spark


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Also registers it as the RDD checkpoint folder when none is set, so
    ``DataFrame.checkpoint()`` and iterative MLlib fits can cut lineage."""
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set; point it at a folder every executor can reach"
        )
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root


def output_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the shared root for one job's output."""
    return os.path.join(shared_root(spark), "reelspark", f"{name}-{uuid.uuid4().hex}")


def settled(df: DataFrame) -> DataFrame:
    """`df`, computed once and stored in the session's checkpoint folder.

    Once it is stored, nothing needs the shuffles behind it. They go at once, so that the
    steps of a long job don't add up on the executors' disks."""
    shared_root(df.sparkSession)
    conf = df.sparkSession.conf
    before = conf.get(_SHUFFLES_GO, "false")
    conf.set(_SHUFFLES_GO, "true")
    try:
        return df.select("*").checkpoint()  # planned anew, under this setting
    finally:
        conf.set(_SHUFFLES_GO, before)


def let_go(spark: SparkSession) -> None:
    """Free what finished steps left on the executors.

    Spark deletes the shuffles and stored blocks of a model fit only when the driver has
    collected everything that refers to them, which may not happen before a long job ends."""
    gc.collect()
    spark.sparkContext._jvm.System.gc()
