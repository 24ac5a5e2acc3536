"""Sharding of documents so that bytes, tokens and rows are balanced together.

Vector bin packing: documents with equal texts form a group, and each group goes to the shard where
the dot product of its demands with what the shard has left is highest.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketframe.llm import common, tokens

SHARDS = 16
LARGE_PARTS = 64
"""A group is large when it needs over 1/LARGE_PARTS of a shard, so their number is bounded."""
GROUPS_PER_PACKER = 20_000
ROWS_PER_COUNTER = 100_000
DEMANDS = ["size", "tokens", "n_rows"]


def place(demands: np.ndarray, room: np.ndarray) -> np.ndarray:
    """The shard of each group, largest groups first; ``room`` (shards x demands) shrinks."""
    shard = np.empty(len(demands), np.int32)
    for i in np.argsort(-demands.max(axis=1), kind="stable"):
        shard[i] = best = int((room @ demands[i]).argmax())
        room[best] -= demands[i]
    return shard


def _place_large(rows: DataFrame, large: DataFrame, total: np.ndarray,
                 shards: int) -> tuple[DataFrame, np.ndarray]:
    """Shards of the large groups' parts, and the room that is left.

    A group over half a shard is cut into parts of at most about that size by a hash of the
    document's id.  There are at most a few thousand parts, so the driver places them.
    """
    parts = (rows.join(F.broadcast(large), "key")
             .groupBy("key", F.expr("int(pmod(xxhash64(doc_id), parts))").alias("part"))
             .agg(F.sum("size").alias("size"), F.sum("tokens").alias("tokens"),
                  F.count("*").alias("n_rows")).orderBy("key", "part").toPandas())
    room = np.full((shards, len(DEMANDS)), 1 / shards)
    parts["shard"] = place(parts[DEMANDS].to_numpy(float) / total, room)
    found = rows.sparkSession.createDataFrame(
        list(parts[["key", "part", "shard"]].itertuples(index=False, name=None)),
        "key long, part int, shard int")
    return found, room


def _place_small(small: DataFrame, total: np.ndarray, room: np.ndarray) -> DataFrame:
    """Shards of the other groups.  Each packer fills its share of every shard's room."""
    packers = small.count() // GROUPS_PER_PACKER + 1
    share = np.maximum(room, 0)
    share /= np.maximum(share.sum(axis=0), 1e-300)

    def pack(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values("key")
        demands = part[DEMANDS].to_numpy(float) / total
        return part[["key"]].assign(shard=place(demands, share * demands.sum(axis=0)))

    return (small.withColumn("packer", F.pmod("key", F.lit(packers)))
            .groupBy("packer").applyInPandas(pack, "key long, shard int"))


def measure(docs: DataFrame, tokenizer: str) -> DataFrame:
    """``doc_id, size, text_crc32, key`` (equal for equal texts) and ``tokens`` of each document."""
    text = F.coalesce("text", F.lit(""))
    columns = ["doc_id", "size", "text_crc32", "key"]

    def count(batch: pa.RecordBatch) -> dict:
        ids = tokens.encoder(tokenizer).encode(common.utf8(batch))
        return {c: batch[c] for c in columns} | {
            "tokens": pa.array([len(x) // 4 for x in ids], pa.int64())}

    return common.map_texts(docs.select(
        F.col("doc_id").cast("long"), (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"), F.xxhash64(text).alias("key"), "text"), count,
        ", ".join(f"{c} long" for c in [*columns, "tokens"]))


def shard_documents(docs: DataFrame, tokenizer: str, shards: int = SHARDS) -> DataFrame:
    """Put ``doc_id, text`` into shards of near-equal bytes, tokens and rows.

    Returns ``doc_id, size`` (UTF-8 bytes plus 1; NULL counts as empty), ``text_crc32``, ``law``
    (always ``bytes``: sizes are near equal), ``shard`` from 0, ``slot`` (gapless place in the
    shard) and ``grown_shard`` (NULL: another number of shards means a new packing).  Equal texts
    share a shard unless they fill over half of one.  Repeated ids and other columns don't matter.
    """
    rows = common.staged(measure(docs, tokenizer), "document-sizes")
    groups = common.staged(rows.groupBy("key").agg(
        F.sum("size").alias("size"), F.sum("tokens").alias("tokens"),
        F.count("*").alias("n_rows")), "text-groups")
    total = np.array([x or 1 for x in groups.agg(*map(F.sum, DEMANDS)).first()], float)
    share = F.greatest(*(F.col(c) / float(t) for c, t in zip(DEMANDS, total, strict=True)))
    is_large = share > 1 / (shards * LARGE_PARTS)
    large = groups.where(is_large).select(
        "key", F.ceil(share * 2 * shards).cast("int").alias("parts"))
    placed, room = _place_large(rows, large, total, shards)
    small = _place_small(groups.where(~is_large), total, room)
    in_large = (rows.join(F.broadcast(large), "key")
                .withColumn("part", F.expr("int(pmod(xxhash64(doc_id), parts))"))
                .join(F.broadcast(placed), ["key", "part"]).drop("part", "parts"))
    in_small = rows.join(F.broadcast(large), "key", "left_anti").join(small, "key")
    return number_slots(in_large.unionByName(in_small), rows.count()).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def number_slots(rows: DataFrame, n_rows: int) -> DataFrame:
    """Number the rows of each ``shard`` from 0, counting in blocks that fit one task."""
    blocks = n_rows // ROWS_PER_COUNTER + 1
    rows = common.staged(rows.withColumn("block", F.pmod(F.xxhash64("doc_id"), F.lit(blocks))),
                         "sharded")
    ahead = Window.partitionBy("shard").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    before = rows.groupBy("shard", "block").count().select(
        "shard", "block", F.coalesce(F.sum("count").over(ahead), F.lit(0)).alias("before"))
    own = F.row_number().over(Window.partitionBy("shard", "block").orderBy("doc_id"))
    return rows.withColumn("own", own).join(before, ["shard", "block"]).withColumn(
        "slot", F.col("before") + F.col("own") - 1)


@common.result_only
def sharded_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents dealt to 16 shards."""
    return shard_documents(common.read(spark, base_dir, "documents"), tokens.default_tokenizer())
