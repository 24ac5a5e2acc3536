"""Datasets of several stages that are published together as numbered versions.

A publication writes the rows of the symbols that it replaces to a new layer and then a list that
says in which layer each symbol's rows of each stage are.  One commit puts the list in force.  Until
then readers see the version before, and every version stays readable.

    data/<stage>/layer=<id>/   rows of all symbols of a layer, in files clustered by symbol
    owners/<id>/               the list of a version: stage, symbol, layer
    log/                       commits: a new version, or an earlier one set back

A layer has no folder for each symbol, since every reader would have to list them all.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketframe.operators.joins import lookup_join
from marketframe.sources.commits import commit, read_commits

OWNERS = "stage string, symbol string, layer string"


def versions(spark: SparkSession, root: str) -> tuple[dict[int, str], int | None]:
    """The list of each version by its number, and the current version (None: none yet)."""
    commits = read_commits(spark, f"{root}/log")
    return ({c["version"]: c["owners"] for c in commits if "owners" in c},
            commits[-1]["version"] if commits else None)


def _owners(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.schema(OWNERS).parquet(f"{root}/owners/{name}")


def publish(root: str, stages: dict[str, DataFrame], replaced: DataFrame | None = None) -> int:
    """Publish new rows of all ``stages`` at once; returns the number of the new version.

    ``replaced`` lists the symbols (column ``symbol``) whose rows are replaced in every stage; those
    without new rows in a stage have none there afterwards.  Without it everything is replaced.
    Should another publication come first, this one is based on it: only the list is made again.
    """
    spark = next(iter(stages.values())).sparkSession
    layer, written = uuid.uuid4().hex, None
    for name, rows in stages.items():
        folder = f"{root}/data/{name}/layer={layer}"
        rows.repartition("symbol").sortWithinPartitions("symbol").write.parquet(folder)
        own = (spark.read.schema(rows.schema).parquet(folder).select("symbol").distinct()
               .select(F.lit(name).alias("stage"), "symbol", F.lit(layer).alias("layer")))
        written = own if written is None else written.unionByName(own)
    while True:
        commits = read_commits(spark, f"{root}/log")
        lists, current = versions(spark, root)
        owners = written
        if replaced is not None and current is not None:
            kept = _owners(spark, root, lists[current])
            owners = written.unionByName(lookup_join(kept, replaced.select("symbol").distinct(),
                                                     "symbol", "left_anti"))
        name, number = uuid.uuid4().hex, max(lists, default=0) + 1
        owners.coalesce(1).write.parquet(f"{root}/owners/{name}")
        if commit(spark, f"{root}/log", len(commits) + 1, {"version": number, "owners": name}):
            return number


def set_back(spark: SparkSession, root: str, version: int) -> None:
    """Make an earlier version the current one; nothing is rebuilt."""
    if version not in versions(spark, root)[0]:
        raise ValueError(f"no version {version}")
    while not commit(spark, f"{root}/log", len(read_commits(spark, f"{root}/log")) + 1,
                     {"version": version}):
        pass


def read_version(spark: SparkSession, root: str, stage: str, schema: T.StructType,
                 version: int | None = None) -> DataFrame:
    """A stage as published in ``version``, by default the current one.

    Only the layers on the version's list are read.
    """
    lists, current = versions(spark, root)
    owners = _owners(spark, root, lists[version or current]).where(F.col("stage") == stage)
    layers = [r["layer"] for r in owners.select("layer").distinct().collect()]
    if not layers:
        return spark.createDataFrame([], schema)
    layered = T.StructType([*schema, T.StructField("layer", T.StringType())])
    folder = f"{root}/data/{stage}"
    rows = spark.read.schema(layered).option("basePath", folder).parquet(
        *[f"{folder}/layer={layer}" for layer in layers])
    return rows.join(owners.select("symbol", "layer"), ["symbol", "layer"], "left_semi").select(
        schema.fieldNames())
