"""Session set-up and the shared folder for tables the jobs write.

Jobs that persist state (merged tables, streaming checkpoints, exported lines)
need a folder every executor can reach. On a cluster that is the folder named by
``spark.checkpoint.dir``; the jobs read it from the session. Only a local-mode
session without that setting gets a fresh folder of its own, since in local mode
the machine's disk is shared by all executor threads.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def build_session(
    master: str = "local[*]",
    shuffle_partitions: int = 8,
    app_name: str = "keytally",
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """A session tuned for the jobs: adaptive execution, skew handling, UTC, and
    the RocksDB state store for streaming.

    ``shuffle_partitions`` is the upper bound adaptive execution coalesces from;
    on a cluster set it to a few times the executor cores so each shuffle
    partition stays in the low hundreds of megabytes.
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        # Streaming state (record keys seen, running counts) in RocksDB on local
        # disk, checkpointed as change logs rather than full snapshots.
        .config("spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER)
        .config("spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled", "true")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def storage_root(spark: SparkSession) -> str:
    """The shared folder for job outputs: the session's checkpoint folder.

    The folder comes from ``spark.checkpoint.dir`` or the context's checkpoint
    folder, and is also made the context's checkpoint folder, so checkpoints
    and job outputs share it. A local-mode session without one gets a fresh
    folder; any other session must name one.
    """
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_CONF, None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_CONF} to a folder shared by all executors; "
                "the jobs keep their tables and streaming state there"
            )
        root = tempfile.mkdtemp(prefix="keytally-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Makes sure ``DataFrame.checkpoint`` has a shared folder to write to."""
    storage_root(spark)


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, not yet existing folder under the shared root for one job run."""
    root = storage_root(spark).rstrip("/")
    return f"{root}/{name}-{uuid.uuid4().hex[:12]}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, asked of the Hadoop file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))
