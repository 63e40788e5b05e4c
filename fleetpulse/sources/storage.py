"""Where jobs keep the tables they write.

Jobs that persist results (curated tables, quarantine, streaming state) work
under the shared folder the cluster names in ``spark.checkpoint.dir``, never
in a machine-local temporary folder. Each job run writes into a fresh folder
it creates, and merges only append, so no job deletes data it did not write.
"""

from __future__ import annotations

import tempfile
import time
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, from the session settings."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    return root.rstrip("/")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder for one run of job ``name``."""
    return f"{shared_root(spark)}/fleetpulse/{name}/{uuid.uuid4().hex}"


def run_dir(spark: SparkSession, name: str, output_dir: str | None = None) -> str:
    """A new folder for one run's tables, under ``output_dir`` or the shared folder.

    Names sort by time, so a later run never meets an earlier one's files, and
    an unfinished run is no obstacle to the next.
    """
    home = output_dir.rstrip("/") if output_dir else f"{shared_root(spark)}/fleetpulse/{name}"
    return f"{home}/run-{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def latest_run(spark: SparkSession, output_dir: str, table: str) -> str | None:
    """Folder of ``table`` from the newest run under ``output_dir`` that finished writing it."""
    fs, home = _fs_path(spark, output_dir)
    runs = sorted((str(found.getPath()) for found in fs.listStatus(home)), reverse=True) if fs.exists(home) else []
    return next((f"{run}/{table}" for run in runs if is_complete_table(spark, f"{run}/{table}")), None)


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def folders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders in ``path``; none if it does not exist."""
    fs, p = _fs_path(spark, path)
    return [found.getPath().getName() for found in fs.listStatus(p) if found.isDirectory()] if fs.exists(p) else []


def size(spark: SparkSession, path: str) -> int:
    """Bytes of all files under ``path``; 0 if it does not exist."""
    fs, p = _fs_path(spark, path)
    return fs.getContentSummary(p).getLength() if fs.exists(p) else 0


def mark(spark: SparkSession, path: str) -> None:
    """Create an empty marker file at ``path``."""
    fs, p = _fs_path(spark, path)
    fs.create(p).close()


def is_complete_table(spark: SparkSession, path: str) -> bool:
    """True when a Spark write committed a table at ``path``."""
    return exists(spark, f"{path.rstrip('/')}/_SUCCESS")


# Marks a tree that ``replacing`` wrote, and only such a tree makes way for the next.
_TREE_MARK = "_TREE"


@contextmanager
def replacing(spark: SparkSession, path: str) -> Iterator[str]:
    """A new folder to write a tree of tables in, which takes the place of ``path`` once the block ends.

    The former tree moves to ``<path>.former-<time>``; nothing is deleted. If
    the block fails, ``path`` stays as it was. A folder that was not written
    this way is never moved: it raises an error before any work is done.
    """
    stamp = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    staged, former = f"{path}.next-{stamp}", f"{path}.former-{stamp}"
    if exists(spark, path) and not exists(spark, f"{path}/{_TREE_MARK}"):
        raise FileExistsError(f"{path} exists and is not the output of an earlier run")
    yield staged
    mark(spark, f"{staged}/{_TREE_MARK}")
    fs, _ = _fs_path(spark, staged)
    moves = [(path, former)] if exists(spark, path) else []
    for old, new in [*moves, (staged, path)]:
        if not fs.rename(_fs_path(spark, old)[1], _fs_path(spark, new)[1]):
            raise OSError(f"could not move {old} to {new}")


def laid_out(df: DataFrame, partition_by: list[str] | None, spread_by: list[str] | None) -> DataFrame:
    """Range-partition rows by the output partitions, then by ``spread_by``.

    Each write task then holds a contiguous slice of one or two partition
    values, so a date-partitioned table gets a few large files per date
    instead of one file per task and date. The ``spread_by`` key (a row key
    of high cardinality) lets one busy date span several tasks.
    """
    if not partition_by:
        return df
    return df.repartitionByRange(*partition_by, *(spread_by or []))


def write_new(
    df: DataFrame,
    path: str,
    partition_by: list[str] | None = None,
    spread_by: list[str] | None = None,
    laid_out_already: bool = False,
) -> None:
    """Write ``df`` as Parquet at ``path``, which must be new.

    ``laid_out_already`` skips the range layout for a DataFrame its producer
    already partitioned by ``partition_by``.
    """
    ready = df if laid_out_already else laid_out(df, partition_by, spread_by)
    writer = ready.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def append(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Append ``df`` as Parquet files to the table at ``path``.

    Rows are gathered by output partition, and Spark splits the large ones over
    several tasks. Unlike a range layout this computes ``df`` only once.
    """
    if partition_by:
        df = df.hint("rebalance", *partition_by)
    writer = df.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def read(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a table written by these helpers with its known schema."""
    return spark.read.schema(schema).parquet(path)


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and cut its lineage.

    Uses a reliable ``checkpoint()`` into the session's checkpoint folder, so
    later stages read the same rows even if an executor is lost. The copy
    belongs to this call alone: unlike a cached table it never answers a later
    query. A local trial session without a checkpoint folder gets a temporary one.
    """
    context = df.sparkSession.sparkContext
    if not context.getCheckpointDir():
        folder = df.sparkSession.conf.get("spark.checkpoint.dir", None)
        context.setCheckpointDir(folder or tempfile.mkdtemp(prefix="fleetpulse-checkpoints-"))
    return df.checkpoint()
