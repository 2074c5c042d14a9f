"""Session-level helpers shared by the jobs: table loading, size-checked
broadcasts, shared folders and output guards."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Largest side table (rows) that jobs broadcast to every task. Dictionaries,
# region plans and read-group tables stay far below it; anything larger is
# joined with a shuffle instead.
BROADCAST_ROW_LIMIT = 200_000


def load(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one Parquet table ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def small(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Broadcast ``df`` only when it provably holds at most ``limit`` rows.

    The row count is checked with a cheap, bounded action (``limit + 1`` rows
    at most are counted) on every call, as the data behind a plan may have
    grown. Beyond the bound the frame is returned unhinted and Spark plans a
    shuffle join.
    """
    return F.broadcast(df) if df.limit(limit + 1).count() <= limit else df


def shared_dir(spark: SparkSession) -> str:
    """Folder all executors can reach, taken from the session's checkpoint
    directory. A session without one must be local; there a
    fresh local folder created and registered as the checkpoint directory."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
    local = tempfile.mkdtemp(prefix="strandline-ckpt-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir() or local


def fresh_output(spark: SparkSession, label: str) -> str:
    """A new, not yet existing output path below the shared folder."""
    return f"{shared_dir(spark).rstrip('/')}/{label}-{uuid.uuid4().hex}"


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """Existence check through the Hadoop file system of ``path``, so it works
    the same for local, HDFS and object-store paths."""
    fs, jpath = _fs_path(spark, path)
    return bool(fs.exists(jpath))


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the direct sub-folders of ``path`` (empty when missing)."""
    fs, jpath = _fs_path(spark, path)
    if not fs.exists(jpath):
        return []
    return [s.getPath().getName() for s in fs.listStatus(jpath) if s.isDirectory()]


def refuse_existing(spark: SparkSession, path: str) -> None:
    """Fail before any work when an output path already exists."""
    if path_exists(spark, path):
        raise FileExistsError(f"output already exists: {path}")


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder so that a lost
    executor does not force recomputation of the whole upstream plan."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)
