"""Helpers shared by the text operators: appending computed columns, checkpoints and output folders."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Texts are handed to Python code in slices of about this many bytes, which
# bounds a task's memory whatever the length of single texts.
SLICE_BYTES = 4 << 20


def shared_folder(spark: SparkSession) -> str:
    """The folder that all executors share, from ``spark.checkpoint.dir``.

    A session without that setting (a local trial) gets a temporary folder.
    """
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not folder:
        folder = tempfile.mkdtemp(prefix="llm-shared-")
    if not context.getCheckpointDir():
        context.setCheckpointDir(folder)
    return folder.rstrip("/")


def settle(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the shared checkpoint folder and cut its lineage."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def fresh_folder(spark: SparkSession, name: str) -> str:
    """A new folder name for one run's files in the shared folder."""
    return f"{shared_folder(spark)}/{name}-{uuid.uuid4().hex}"


def without(df: DataFrame, names: list[str]) -> list[str]:
    """Columns of ``df`` that no name in ``names`` replaces, ignoring case."""
    taken = {name.lower() for name in names}
    return [c for c in df.columns if c.lower() not in taken]


def slices(batch: pa.RecordBatch, text: str) -> Iterator[pa.RecordBatch]:
    """Parts of ``batch`` with about ``SLICE_BYTES`` of text each, one row at least."""
    sizes = np.array(batch.column(text).fill_null("").cast(pa.large_string()).buffers()[1], copy=False)
    ends = sizes.view(np.int64)[1 : batch.num_rows + 1]
    start = 0
    while start < batch.num_rows:
        base = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, base + SLICE_BYTES, side="right")))
        yield batch.slice(start, stop - start)
        start = stop


def append_columns(
    df: DataFrame, added: str, start: Callable[[], Callable[[pa.RecordBatch], list]], text: str = "text"
) -> DataFrame:
    """``df`` with the columns of DDL ``added``, computed in Arrow batches.

    ``start`` runs once per task and returns the function that maps a slice of
    rows to one array (or list) for each added column. An input column with
    the name of an added one is replaced.
    """
    new = StructType.fromDDL(added)
    kept = without(df, new.names)
    schema = StructType([df.schema[c] for c in kept] + new.fields)

    def run(batches):
        from pyspark.sql.pandas.types import to_arrow_schema

        types = [field.type for field in to_arrow_schema(new)]
        compute = start()
        for batch in batches:
            for part in slices(batch, text) if batch.num_rows else [batch]:
                made = [
                    a if isinstance(a, pa.Array) else pa.array(a, t)
                    for a, t in zip(compute(part), types, strict=True)
                ]
                yield pa.RecordBatch.from_arrays([part.column(c) for c in kept] + made, schema.names)

    return df.mapInArrow(run, schema)
