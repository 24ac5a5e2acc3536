"""Stage datasets: Parquet partitioned by symbol.

A stage is written with dynamic partition overwrite, so a run replaces the
partitions of the symbols it carries and leaves every other symbol as it
was.  Each write is one Spark job whose commit publishes whole partitions;
an interrupted write leaves the previous partitions in place and a rerun
redoes it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketframe.session import cut_lineage


def write_stage(df: DataFrame, path: str, partition_by: str = "symbol",
                compression: str = "snappy", clustered: bool = False) -> None:
    """Write ``df`` into the stage at ``path``, replacing only its symbols.

    Rows are clustered by symbol first so each symbol partition is written by
    one task, giving one file per symbol instead of one per task.  Pass
    ``clustered=True`` when ``df`` is already hash-partitioned by symbol (for
    example by a per-symbol window) to skip that exchange.
    """
    if not clustered:
        df = df.repartition(partition_by)
    (df.sortWithinPartitions(partition_by)
       .write.mode("overwrite")
       .option("partitionOverwriteMode", "dynamic")
       .option("compression", compression)
       .partitionBy(partition_by)
       .parquet(path))


def read_stage(spark: SparkSession, path: str, schema: T.StructType,
               partition_by: str = "symbol") -> DataFrame:
    """Read a stage back with its schema, columns in schema order.

    The partition column is declared in the schema, so symbols such as
    ``007`` stay text.
    """
    df = (spark.read.schema(schema)
          .option("basePath", path)
          .parquet(path))
    return df.select([f.name for f in schema.fields])


def pruning(symbols: DataFrame, partition_by: str = "symbol") -> DataFrame:
    """A short table of symbols, for joins that read only these symbols' partitions of a stage.

    Spark leaves out the other partitions when the short side is broadcast and filtered.  The filter
    here drops no symbol that a stage can hold: an empty one is read back as NULL.
    """
    return F.broadcast(symbols.where(F.length(partition_by) > 0))


def write_table(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write an unpartitioned Parquet table (by default only into a new folder)."""
    df.write.mode(mode).parquet(path)


def clear_partitions(spark: SparkSession, path: str, schema: T.StructType,
                     symbols: list[str], partition_by: str = "symbol") -> None:
    """Empty the given symbols' partitions of the stage at ``path``.

    Used when a rewrite leaves a symbol with no rows, which dynamic partition
    overwrite cannot express.  Each partition is replaced by an empty result
    with a static-partition ``INSERT OVERWRITE`` through a temporary external
    catalog table over the stage; dropping that table keeps the files.
    """
    if not symbols:
        return
    table = f"stage_{uuid.uuid4().hex[:12]}"
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    no_rows = ", ".join(f"CAST(NULL AS {f.dataType.simpleString()}) AS `{f.name}`"
                        for f in schema.fields if f.name != partition_by)
    location = path.replace("'", "\\'")
    spark.sql(f"CREATE TABLE {table} ({cols}) USING parquet "
              f"PARTITIONED BY ({partition_by}) LOCATION '{location}'")
    try:
        for symbol in symbols:
            value = symbol.replace("\\", "\\\\").replace("'", "\\'")
            spark.sql(f"INSERT OVERWRITE TABLE {table} PARTITION ({partition_by} = '{value}') "
                      f"SELECT {no_rows} FROM range(0)")
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table}")


def clear_emptied(stage_dir: str, schema: T.StructType, rewritten: DataFrame,
                  written: DataFrame, partition_by: str = "symbol") -> None:
    """Empty the partitions of rewritten symbols that a rewrite left without rows.

    ``rewritten`` lists the symbols a run replaced and ``written`` is what it
    wrote.  Only symbols that have a partition count, so they are rare: a
    re-delivery with no usable line, or one too short for a full window.  Only
    their partitions are read.
    """
    spark = written.sparkSession
    missing = cut_lineage(rewritten.select(partition_by).join(
        written.select(partition_by).distinct(), partition_by, "left_anti"))
    emptied = (read_stage(spark, stage_dir, schema, partition_by).select(partition_by)
               .join(pruning(missing, partition_by), partition_by, "left_semi").distinct())
    clear_partitions(spark, stage_dir, schema,
                     [r[partition_by] for r in emptied.collect()], partition_by)
