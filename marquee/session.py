"""Session helpers shared by jobs, tests and command-line use."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def build_session(master: str = "local[*]", app: str = "marquee", partitions: int = 8,
                  checkpoints: str | None = None) -> SparkSession:
    """A session tuned for these jobs: adaptive execution, skew splitting, UTC, RocksDB state for
    streams, no web UI.

    ``checkpoints`` names the shared folder for checkpoints and a run's own tables.
    """
    builder = SparkSession.builder
    if checkpoints:
        builder = builder.config("spark.checkpoint.dir", checkpoints)
    spark = (
        builder.master(master)
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        # Streaming state (one survivor per episode key) lives in RocksDB on local disk, not on the
        # executor heap, so it grows with the key count without memory pressure.
        .config("spark.sql.streaming.stateStore.providerClass",
                "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


_LOCAL_CHECKPOINTS: dict[int, str] = {}


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``, also set as the checkpoint folder.

    On a cluster the setting must point at shared storage. Only when it is unset, as in local runs
    and tests, a fresh local folder stands in for it.
    """
    sc = spark.sparkContext
    base = sc.getConf().get("spark.checkpoint.dir", None)
    if not base:
        if not sc.master.startswith("local"):
            raise ValueError("spark.checkpoint.dir must name a folder that all executors share")
        key = id(sc._jsc)
        if key not in _LOCAL_CHECKPOINTS:
            _LOCAL_CHECKPOINTS[key] = tempfile.mkdtemp(prefix="marquee-ckpt-")
        base = _LOCAL_CHECKPOINTS[key]
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(base)
    return base


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, not yet existing folder under the shared checkpoint folder for a run's own tables."""
    base = checkpoint_dir(spark)
    return f"{base.rstrip('/')}/tables/{name}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame to the reliable checkpoint folder and return it with a short plan."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
