"""What the corpus operators share: staging, joins on hot keys, bounded batches."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import wraps

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketframe.session import new_work_dir

SLICE_BYTES = 4 << 20
"""Text that one call of a Python function sees at once, but for longer single texts."""

HOT_KEYS = 1000
"""A key is hot when it holds more than this fraction of all rows, so there are fewer hot keys."""


def read(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """The table ``name`` of a dataset folder."""
    return spark.read.parquet(f"{base_dir}/{name}.parquet")


_folder: ContextVar[str | None] = ContextVar("folder", default=None)
"""The innermost :func:`scratch` folder."""


def new_path(spark: SparkSession, name: str) -> str:
    """A new path in the open :func:`scratch` folder, or a lasting one where none is open."""
    folder = _folder.get()
    return f"{folder}/{name}-{uuid.uuid4().hex[:12]}" if folder else new_work_dir(spark, name)


@contextmanager
def scratch(spark: SparkSession, name: str) -> Iterator[str]:
    """A new folder in the session's shared work folder, for what is staged meanwhile.

    It is removed in the end, so a result must be stored elsewhere or read before.
    """
    folder = new_work_dir(spark, name)
    outer = _folder.set(folder)
    try:
        yield folder
    finally:
        _folder.reset(outer)
        path = spark._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def staged(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a :func:`new_path` and read back.

    Later steps then neither compute it again nor depend on the executors that made it.
    """
    path = new_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def result_only(function: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Make a function store the table it returns and remove all that it staged on the way."""
    @wraps(function)
    def run(*args: object, **options: object) -> DataFrame:
        spark = SparkSession.active()
        path = new_path(spark, function.__name__)
        with scratch(spark, f"{function.__name__}-steps"):
            found = function(*args, **options)
            found.write.parquet(path)
        return spark.read.schema(found.schema).parquet(path)

    return run


def unique_documents(docs: DataFrame) -> DataFrame:
    """``doc_id`` (as long) and ``text`` with each id once, for operators that follow documents.

    Rows without an id are left out, and of rows that share an id the one with the smallest text
    stays (NULL is smallest).  Where no id is missing or repeated, only the ids are read for this.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    odd = docs.groupBy("doc_id").count().where("count > 1 OR doc_id IS NULL")
    if odd.isEmpty():
        return docs
    first = F.row_number().over(Window.partitionBy("doc_id").orderBy("text"))
    return docs.where("doc_id IS NOT NULL").withColumn("n", first).where("n = 1").drop("n")


def join_groups(rows: DataFrame, groups: DataFrame, key: str, count: str = "n_rows") -> DataFrame:
    """Left join of ``rows`` with ``groups``, one row per ``key``, whatever the keys' sizes.

    ``groups[count]`` says how many rows hold the key.  Fewer than :data:`HOT_KEYS` keys can hold
    over 1/HOT_KEYS of the rows each; these are broadcast, so their rows stay where they are.  The
    rest is joined by a shuffle on the key.  Both inputs are read twice: pass staged tables.
    ``key`` must not be NULL.
    """
    total = groups.agg(F.sum(count)).first()[0] or 0
    limit = max(total // HOT_KEYS, 1)
    hot = F.broadcast(groups.where(F.col(count) > limit))
    rest = rows.join(hot.select(key), key, "left_anti")
    return rows.join(hot, key).unionByName(
        rest.join(groups.where(F.col(count) <= limit), key, "left"))


def text_slices(batch: pa.RecordBatch, text: str = "text") -> Iterator[pa.RecordBatch]:
    """Cut a batch so that each part holds about :data:`SLICE_BYTES` of text or one row."""
    sizes = pc.fill_null(pc.binary_length(batch[text]), 0).to_numpy(zero_copy_only=False)
    ends = np.flatnonzero(np.diff(np.cumsum(sizes, dtype=np.int64) // SLICE_BYTES)) + 1
    for start, end in zip([0, *ends], [*ends, batch.num_rows], strict=True):
        if end > start:
            yield batch.slice(start, end - start)


def utf8(batch: pa.RecordBatch, text: str = "text") -> list[bytes]:
    """The UTF-8 bytes of each text, none for NULL."""
    return [t or b"" for t in batch[text].cast(pa.binary()).to_pylist()]


def map_texts(df: DataFrame, function: Callable[[pa.RecordBatch], dict], schema: str,
              text: str = "text") -> DataFrame:
    """Apply ``function`` to bounded slices of ``df``; it returns the output's columns."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, text):
                yield pa.RecordBatch.from_pydict(function(part))

    return df.mapInArrow(run, schema)
