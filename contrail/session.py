"""Session construction and the shared working folder for job outputs.

Jobs that publish tables, quarantine rejects or cut lineage write below one
shared root: the folder the cluster names in ``spark.checkpoint.dir``. Only a
local-mode session without that setting gets a private temporary root, which
keeps tests self-contained; on a cluster a missing setting is an error, never
a silent fall-back to a machine-local folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"


def local_session(cores: int = 8, shuffle_partitions: int | None = None,
                  app: str = "contrail") -> SparkSession:
    """A local-mode session configured the way the jobs expect.

    UTC session time, adaptive execution with skew-join splitting, Arrow
    transfer for pandas functions, streaming state kept in RocksDB (off the
    JVM heap, so large running aggregates and join state spill to disk) and
    no web UI.
    """
    parts = shuffle_partitions or cores
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(parts))
        .config("spark.default.parallelism", str(parts))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", "16g")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .config("spark.sql.streaming.stateStore.providerClass",
                "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
        .getOrCreate()
    )


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job outputs.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    When neither is set and the master is local, a fresh temporary folder is
    created and remembered by the context; on a cluster the setting is required.
    """
    context = spark.sparkContext._jsc.sc()
    root = spark.conf.get(_CHECKPOINT_KEY, None)
    if context.getCheckpointDir().isEmpty():
        if not root:
            if not spark.sparkContext.master.startswith("local"):
                raise RuntimeError(
                    "set spark.checkpoint.dir to a shared folder: jobs write their "
                    "outputs and checkpoints there")
            root = tempfile.mkdtemp(prefix="contrail-")
        spark.sparkContext.setCheckpointDir(root)
    return (root or context.getCheckpointDir().get()).rstrip("/")


def job_dir(spark: SparkSession, job: str) -> str:
    """A fresh, never reused folder for one run of ``job`` below the shared root."""
    return f"{checkpoint_root(spark)}/contrail/{job}/{uuid.uuid4().hex}"
