"""Session settings and the shared folder jobs write to."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Runtime SQL settings every job relies on.  Timestamps carry no zone, but
# ``date_format`` still passes them through the session zone, so the session
# must be pinned to UTC for time-of-day text to be unshifted.  ANSI mode keeps
# decimal overflow an error instead of a silent NULL.
SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # One subscriber may hold a tenth of all usage. Its partition is split before sorting it fills a task's memory, even
    # where the next step wants rows of a subscriber together and they have to be shuffled once more.
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.sql.parquet.compression.codec": "zstd",
    # Partitions that a shuffle is first cut into.  Small ones are merged afterwards, but a large one is
    # rarely split, so their number bounds what a single task has to hold.
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum": "400",
    # What a task reads of a file or, after merging, of a shuffle. Rows that are grouped or made distinct take many
    # times their stored size in memory.
    "spark.sql.files.maxPartitionBytes": "32m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32m",
    # Spark may take a union of tables dealt by one key to be dealt by it as a whole, although adaptive
    # execution has since dealt its parts differently; a grouping by that key then splits groups.
    "spark.sql.unionOutputPartitioning": "false",
    # Streams keep keyed state for all rows ever seen, so it lives on disk, and a commit writes only its changes.
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings the library depends on to ``spark``."""
    for key, value in SESSION_SETTINGS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def shared_root(spark: SparkSession) -> str:
    """Folder shared by all executors, taken from ``spark.checkpoint.dir``.

    On a cluster this names reliable storage that outlives any executor.  Only
    when the session names none (a local test) is a private temporary folder
    made and registered as the checkpoint folder.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    if not root:
        root = sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        root = tempfile.mkdtemp(prefix="meterwise-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_folder(spark: SparkSession, label: str) -> str:
    """A fresh folder under the shared root for one run of a job."""
    return f"{shared_root(spark)}/meterwise/{label}-{uuid.uuid4().hex[:12]}"


class ScratchSpace:
    """Intermediate tables written once under the shared root and read back.

    Writing cuts the lineage, so a lost executor costs a re-read rather than a
    recomputation from the raw input, and each table is computed once, where
    ``checkpoint()`` without a cache would compute it twice.

    As a context manager it removes its tables at the end.  After an error they
    stay, since they may hold the only copy of rows that were being replaced.
    """

    def __init__(self, spark: SparkSession, label: str):
        self.spark = spark
        self.folder = new_run_folder(spark, label)
        self.n = 0

    def __call__(self, df: DataFrame, name: str | None = None) -> DataFrame:
        self.n += 1
        path = f"{self.folder}/{name or 'step'}{self.n:04d}"
        df.write.mode("overwrite").parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def remove(self) -> None:
        """Delete the tables written here; no DataFrame may read them afterwards."""
        delete_path(self.spark, self.folder)

    def __enter__(self) -> ScratchSpace:
        return self

    def __exit__(self, error: type[BaseException] | None, *_: object) -> None:
        if error is None:
            self.remove()


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on the file system Spark writes to."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def list_dir(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty if it is missing)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hpath)]


def delete_path(spark: SparkSession, path: str) -> None:
    """Recursively delete ``path``; callers pass only folders they created."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(hpath):
        fs.delete(hpath, True)


__all__ = [
    "SESSION_SETTINGS",
    "configure",
    "shared_root",
    "new_run_folder",
    "ScratchSpace",
    "path_exists",
    "list_dir",
    "delete_path",
]
