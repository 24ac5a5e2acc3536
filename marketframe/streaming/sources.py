"""Streaming sources over landing folders or table files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketframe.schemas import TABLES


def table_stream_path(base_dir: str, name: str) -> str:
    """A path a file stream can follow for one table of a dataset folder.

    The pattern matches the table whether it is one Parquet file or a folder
    of them; a file stream needs a pattern or folder, not a single file.
    """
    return f"{base_dir.rstrip('/')}/{name}.parque[t]"


def table_stream(spark: SparkSession, path: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the rows of table ``name`` as files land under ``path``."""
    reader = spark.readStream.schema(TABLES[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)
