"""Session settings and the shared working folder.

Jobs that must write intermediate or output tables without being told where
use the folder the cluster names in ``spark.checkpoint.dir``; that setting is
read from the session and never replaced when present.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

#: Settings the reports are tuned for. Adaptive execution re-plans joins from
#: measured sizes, coalesces small shuffle partitions and splits skewed ones.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.filterPushdown": "true",
    # Streaming state (seen item keys) outgrows memory at scale; RocksDB keeps
    # it on local disk with checkpointed snapshots.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str | None = "local[*]", shuffle_partitions: int | None = 8,
                  app_name: str = "marketlens", extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with :data:`RECOMMENDED_CONF` applied.

    Pass ``master=None`` and ``shuffle_partitions=None`` under spark-submit to
    keep the cluster's own master and partition count.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf["spark.ui.enabled"] = "false"
    conf["spark.ui.showConsoleProgress"] = "false"
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Raises when the cluster names no such folder: a machine-local temporary
    folder would not survive the loss of an executor.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a shared folder for job outputs")
    return root.rstrip("/")


def work_path(spark: SparkSession, *parts: str, unique: bool = False) -> str:
    """A path below the shared folder, optionally with a fresh run id."""
    pieces = [checkpoint_root(spark), "marketlens", *parts]
    if unique:
        pieces.append(uuid.uuid4().hex)
    return "/".join(pieces)


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared folder, under ``name``, and opened again.

    For rows that several later steps read: they are made once, and every step
    sees the same ones.
    """
    path = work_path(df.sparkSession, name, unique=True)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
