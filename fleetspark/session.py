"""Session helpers: shared working folders, checkpointing and size-checked broadcasts."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Largest row count of a side that may be broadcast by ``join_small``.
BROADCAST_MAX_ROWS = 2_000_000


def use_utc(spark: SparkSession) -> None:
    """Calendar features and rendered times are defined in UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be set (a folder every executor can reach). Only a local-mode session
    without one gets a fresh private folder, so that tests and single-machine runs work.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; configure a shared folder for checkpoints"
            )
        configured = tempfile.mkdtemp(prefix="fleetspark-ckpt-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder for a job's outputs, beside the checkpoints."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/fleetspark-work/{name}-{uuid.uuid4().hex[:12]}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialise ``df`` as a Parquet table in a new folder under the shared checkpoint folder
    and read it back: lineage is cut, a lost executor costs no recomputation of the steps
    before, and later readers get column pruning and statistics."""
    spark = df.sparkSession
    path = f"{checkpoint_root(spark).rstrip('/')}/fleetspark-tables/{uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def complete_outputs(spark: SparkSession, pattern: str) -> list[str]:
    """The folders matching ``pattern`` (Hadoop globs) whose write has finished."""
    return [path.rpartition("/")[0] for path in found_files(spark, f"{pattern}/_SUCCESS")]


def found_files(spark: SparkSession, pattern: str) -> list[str]:
    """The files and folders matching ``pattern`` (Hadoop globs)."""
    path, fs = _file(spark, pattern)
    return [found.getPath().toString() for found in fs.globStatus(path) or []]


def _file(spark: SparkSession, path: str):
    """Hadoop's path object and the file system that holds it."""
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return found, found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def file_exists(spark: SparkSession, path: str) -> bool:
    found, fs = _file(spark, path)
    return fs.exists(found)


def read_text_file(spark: SparkSession, path: str) -> str:
    """A small file's whole text."""
    found, fs = _file(spark, path)
    stream = fs.open(found)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def write_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Write a small file that appears complete or not at all."""
    target, fs = _file(spark, path)
    part, _ = _file(spark, f"{path}.{uuid.uuid4().hex}.tmp")
    stream = fs.create(part)
    stream.write(bytearray(text.encode()))
    stream.close()
    if not fs.rename(part, target):
        raise OSError(f"cannot write {path}")


def join_small(big: DataFrame, small: DataFrame, on, how: str = "inner",
               max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Join ``big`` with ``small``, broadcasting ``small`` only when its row count is checked
    to be at most ``max_rows``; otherwise a shuffle join."""
    small = small.persist()
    n = small.count()
    side = F.broadcast(small) if n <= max_rows else small
    return big.join(side, on=on, how=how)
