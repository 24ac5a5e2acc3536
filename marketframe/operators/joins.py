"""Joining a large fact DataFrame to a dimension of checked size.

A dimension is broadcast only after counting its rows against a limit.  Past
the limit both sides are shuffled on the key, and keys that are hot on the
fact side (a symbol with a large share of all requests, say) are salted: the
hot key's fact rows are spread over several salt values and its dimension
rows are copied once per salt.  A key gets salts in proportion to its row
count, so the copies add up to at most about twice the shuffle partition
count, however the rows are skewed.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Dimensions up to this many rows are broadcast; above it they are shuffled.
DEFAULT_BROADCAST_ROWS = 200_000

# Join types whose result is unchanged when the dimension is copied per salt.
SALTABLE = ("left", "inner", "left_semi", "left_anti")


def fits_broadcast(dim: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> bool:
    """True when ``dim`` has at most ``max_rows`` rows.

    Stops counting at ``max_rows + 1`` rows, so a large dimension is not
    scanned to the end.
    """
    return dim.limit(max_rows + 1).count() <= max_rows


def hot_keys(fact: DataFrame, key: str, partitions: int) -> DataFrame:
    """Keys of ``fact`` with more rows than half a partition, and their salt counts.

    Counts are combined map-side; at most ``2 * partitions`` keys can pass
    the threshold, so the result is small by construction.  NULL is no key.
    """
    counts = fact.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    total = counts.agg(F.sum("n")).first()[0] or 0
    target = max(total / max(partitions, 1), 1.0)
    rows = counts.filter(F.col("n") > target / 2).collect()
    schema = T.StructType([T.StructField(key, fact.schema[key].dataType),
                           T.StructField("_salts", T.IntegerType())])
    hot = [(r[key], int(min(math.ceil(r["n"] / target), partitions))) for r in rows]
    return fact.sparkSession.createDataFrame(hot, schema)


def salted_join(fact: DataFrame, dim: DataFrame, key: str, how: str = "left",
                partitions: int | None = None) -> DataFrame:
    """Shuffle join on ``key`` that spreads hot keys over several tasks.

    The salt of a fact row is a hash of the row, so a retried task sees the
    same salts.  Every salt of a hot key meets a copy of that key's
    dimension rows, so the result equals the plain join.  Rows without a key
    match nothing and are spread over all salts.
    """
    spark = fact.sparkSession
    partitions = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    hot = F.broadcast(hot_keys(fact, key, partitions))
    salted_fact = (fact.join(hot, key, "left")
                   .withColumn("_salts", F.when(F.col(key).isNull(), F.lit(partitions))
                               .otherwise(F.coalesce("_salts", F.lit(1))))
                   .withColumn("_salt", F.pmod(F.xxhash64(*[F.col(c) for c in fact.columns]),
                                               F.col("_salts")))
                   .drop("_salts"))
    salted_dim = (dim.join(hot, key, "left")
                  .withColumn("_salt", F.explode(F.sequence(
                      F.lit(0).cast("long"), F.coalesce(F.col("_salts"), F.lit(1)) - 1)))
                  .drop("_salts"))
    return salted_fact.join(salted_dim, [key, "_salt"], how).drop("_salt")


def lookup_join(fact: DataFrame, dim: DataFrame, on: str | Sequence[str],
                how: str = "left",
                max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Join ``fact`` to ``dim`` on ``on``: broadcast a small ``dim``, else salt hot keys."""
    if fits_broadcast(dim, max_broadcast_rows):
        return fact.join(F.broadcast(dim), on=on, how=how)
    if isinstance(on, str) and how in SALTABLE and not fact.isStreaming:
        return salted_join(fact, dim, on, how)
    return fact.join(dim, on=on, how=how)
