"""Session helpers: a configured local session for tests and tools, and the shared scratch folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def build_session(app_name: str = "opsflow", master: str | None = None, shuffle_partitions: int = 8,
                  partition_bytes: str = "128m") -> SparkSession:
    """Return a session tuned for these jobs: adaptive execution with skew handling, UTC session zone.

    ``partition_bytes`` sizes both scan splits and the partitions adaptive execution aims for after a shuffle;
    on a large cluster set ``shuffle_partitions`` high (for example a few per core) and let adaptive execution
    coalesce what is small and split what is skewed.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.adaptive.advisoryPartitionSizeInBytes", partition_bytes)
        .config("spark.sql.files.maxPartitionBytes", partition_bytes)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and written intermediate tables.

    Read from ``spark.checkpoint.dir`` or the context's checkpoint folder. Only a local-mode session with neither
    set gets a fresh private folder; on a cluster the setting is required, because a machine-local folder would
    not survive the loss of an executor.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running this job")
        root = tempfile.mkdtemp(prefix="opsflow-ckpt-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder below the checkpoint root for one run of one job."""
    return f"{checkpoint_root(spark)}/opsflow/{purpose}/{uuid.uuid4().hex}"


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so that driver-side Python can open a local path."""
    return path[5:] if path.startswith("file:") else path


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialize ``df`` into the shared checkpoint folder and return a frame reading it, so an iterative job's
    plan stays one round long and a lost executor never forces recomputing earlier rounds."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
