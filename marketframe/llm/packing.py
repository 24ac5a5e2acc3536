"""Packing of documents into training sequences of a fixed number of tokens.

Sum-of-squares packing: a piece goes where the squared counts of open sequences per residual gap
become smallest.  That keeps the gaps varied, so that later pieces find one that they fill.
"""

from __future__ import annotations

import zlib

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketframe.llm import common, tokens

SEQUENCE_TOKENS = 2048
SEPARATOR_ID = 0
PIECES_PER_PACKER = 65_536
"""Pieces that one task packs; each packer leaves a few sequences partly filled."""


def cut_documents(docs: DataFrame, tokenizer: str, length: int = SEQUENCE_TOKENS,
                  separator: int = SEPARATOR_ID) -> DataFrame:
    """Encode texts, end each with ``separator`` and cut those over ``length`` tokens.

    Takes ``doc_id`` and ``text`` (NULL: empty) and ignores other columns.  Returns per piece
    ``doc_id, piece, start, length, ids_crc32`` and ``ids`` (little-endian unsigned 32-bit ids).
    An empty text is one piece holding the separator.
    """
    end = separator.to_bytes(4, "little")

    def cut(batch: pa.RecordBatch) -> dict:
        rows = []
        for doc, ids in zip(batch["doc_id"].to_pylist(),
                            tokens.encoder(tokenizer).encode(common.utf8(batch)), strict=True):
            ids += end
            for piece, at in enumerate(range(0, len(ids), 4 * length)):
                part = ids[at:at + 4 * length]
                rows.append((doc, piece, at // 4, len(part) // 4, zlib.crc32(part), part))
        doc, piece, start, size, crc, part = zip(*rows, strict=True)
        return {"doc_id": pa.array(doc, pa.int64()), "piece": pa.array(piece, pa.int32()),
                "start": start, "length": size, "ids_crc32": crc,
                "ids": pa.array(part, pa.binary())}

    return common.map_texts(
        docs.select(F.col("doc_id").cast("long"), "text"), cut,
        "doc_id long, piece int, start long, length long, ids_crc32 long, ids binary")


def place(lengths: np.ndarray, capacity: int,
          squares: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each piece, longest pieces first.

    Without ``squares`` each piece takes the smallest gap that it fits.
    """
    sequence, offset = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    counts = np.zeros(capacity + 1, np.int64)  # open sequences per gap; full ones are closed
    open_at: list[list[int]] = [[] for _ in range(capacity + 1)]
    made = 0
    for i in np.argsort(-lengths, kind="stable"):
        size = int(lengths[i])
        gaps = np.flatnonzero(counts[size:])
        best, gap = 2 * counts[capacity - size] + 1 if size < capacity else 0, capacity
        if len(gaps):
            # One sequence fewer with the old gap, one more with what is left of it.
            change = 2 * (counts[gaps] - counts[gaps + size]) + 2
            if gaps[0] == 0:
                change[0] = 1 - 2 * counts[size]
            j = int(change.argmin())
            if not squares:
                j, best = 0, change[0]
            if change[j] <= best:
                gap = int(gaps[j]) + size
        if gap < capacity:
            sequence[i] = open_at[gap].pop()
            counts[gap] -= 1
        else:
            sequence[i], made = made, made + 1
        offset[i] = capacity - gap
        if gap > size:
            counts[gap - size] += 1
            open_at[gap - size].append(int(sequence[i]))
    return sequence, offset


def place_tightly(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """:func:`place`, and again for what lies in partly filled sequences if that saves any."""
    sequence, offset = place(lengths, capacity)
    again = np.flatnonzero(np.bincount(sequence, lengths)[sequence] < capacity)
    if len(again):
        fewer, at = place(lengths[again], capacity, squares=False)
        old = np.unique(sequence[again])
        if fewer.max() + 1 < len(old):
            sequence[again], offset[again] = old[fewer], at
    return sequence, offset


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Give pieces of 1 to ``capacity`` tokens a ``sequence_id`` and an ``offset``.

    Takes ``row`` (unique) and ``length`` from a staged table and keeps ``row`` only.  Pieces are
    dealt to packers by a hash, so that no packer holds more than about :data:`PIECES_PER_PACKER`
    of them however large the table is.
    """
    packers = pieces.count() // PIECES_PER_PACKER + 1

    def pack(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values("row")
        sequence, offset = place_tightly(part["length"].to_numpy(), capacity)
        return part[["row"]].assign(sequence_id=part["packer"] * (1 << 32) + sequence,
                                    offset=offset)

    return (pieces.select("row", "length", F.pmod(F.xxhash64("row"), F.lit(packers))
                          .alias("packer"))
            .groupBy("packer").applyInPandas(pack, "row long, sequence_id long, offset long"))


def pack_documents(docs: DataFrame, tokenizer: str, keep_ids: bool = False) -> DataFrame:
    """Pieces of all documents with their place in a training sequence.

    Returns ``doc_id, piece, start, length, ids_crc32, sequence_id, offset`` and, if wanted,
    ``ids``.  Rows that share a ``doc_id`` or lack one are packed each.
    """
    pieces = cut_documents(docs, tokenizer).withColumn("row", F.monotonically_increasing_id())
    pieces = common.staged(pieces if keep_ids else pieces.drop("ids"), "pieces")
    columns = ["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"]
    return pieces.join(pack_pieces(pieces), "row").select(*columns, *["ids"] * keep_ids)


def sequences(packed: DataFrame) -> DataFrame:
    """The ids of each training sequence, from pieces packed with their ``ids``."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return packed.groupBy("sequence_id").agg(
        F.aggregate(parts, F.lit(b""), lambda ids, part: F.concat(ids, part["ids"])).alias("ids"))


@common.result_only
def packed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents packed into sequences of at most 2048 tokens."""
    return pack_documents(common.read(spark, base_dir, "documents"), tokens.default_tokenizer())
