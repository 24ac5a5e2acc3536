"""Near-duplicate documents by the share of word shingles that they have in common.

Minima of many universal hashes stand for a document's set of shingles.  Documents that agree in all
minima of a band meet in a bucket, where their whole signatures are compared.  What is alike there
forms clusters, and in these the full sets are intersected, so every link is exact.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketframe.llm import common, grams
from marketframe.llm.near_duplicates import components, merge

SHINGLE_WORDS = 5
PERCENT = 80
BANDS, BAND_ROWS = 32, 6
"""Two sets that share 85 % of their shingles meet in no band once in four million times."""
SLACK = 13
"""Percentage points that a signature may fall short; five times its usual error."""
CHUNK = 1 << 15
"""Shingles that are hashed together, so that they stay in the processor's cache."""
BUCKET_SIZE = 1024
CLUSTER_SIZE = 1 << 20
"""Members of a bucket, or shingles of a cluster, in one block; every two blocks are compared."""
TASK_BYTES = 32 << 20
"""What the blocks of one task hold together, but for single blocks that are larger."""

_random = np.random.default_rng(42)
_TIMES = _random.integers(0, 1 << 63, BANDS * BAND_ROWS, np.uint64) * np.uint64(2) + np.uint64(1)
_PLUS = _random.integers(0, 1 << 63, BANDS * BAND_ROWS, np.uint64) * np.uint64(2)


def shingle_set(text: bytes, length: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct shingles of the lower-cased text.

    A text of fewer words is one shingle, a text without words has none.
    """
    words = text.lower().split()  # of bytes: changes A-Z only
    if not words:
        return np.zeros(0, np.uint64)
    return np.unique(grams.gram_hashes(grams.word_hashes(words), min(length, len(words))))


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """For each set, which must not be empty, the minimum of every universal hash."""
    ends = np.cumsum([len(s) for s in sets])
    found = np.empty((len(sets), len(_TIMES)), np.uint32)
    first = 0
    while first < len(sets):
        before = ends[first] - len(sets[first])
        last = max(int(np.searchsorted(ends, before + CHUNK, "right")), first + 1)
        keys = np.concatenate(sets[first:last]) >> np.uint64(32)
        starts = np.append(0, ends[first:last - 1] - before)
        for i, (times, plus) in enumerate(zip(_TIMES, _PLUS, strict=True)):
            found[first:last, i] = np.minimum.reduceat(keys * times + plus, starts) >> np.uint64(32)
        first = last
    return found


def band_keys(found: np.ndarray) -> np.ndarray:
    """A 64-bit key of each band's minima, different for each band."""
    bands = found.reshape(len(found), BANDS, BAND_ROWS).astype(np.uint64)
    keys = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), bands.shape[:2])
    for i in range(BAND_ROWS):
        keys = (keys ^ bands[:, :, i]) * np.uint64(grams.FACTORS[0])
        keys = keys ^ (keys >> np.uint64(32))
    return keys.view(np.int64)


def summaries(docs: DataFrame, length: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id, n_shingles``, ``same`` (equal for equal sets), ``bands`` and ``signature``.

    The signature keeps 8 bits of each minimum.  The last three are NULL for texts without words.
    """
    def compute(batch: pa.RecordBatch) -> dict:
        import xxhash

        sets = [shingle_set(t, length) for t in common.utf8(batch)]
        full = [s for s in sets if len(s)]
        found = signatures(full)
        rows = zip((xxhash.xxh3_128_digest(s.tobytes()) for s in full), band_keys(found),
                   map(bytes, found.astype(np.uint8)), strict=True)
        same, bands, signature = zip(*(next(rows) if len(s) else (None,) * 3 for s in sets),
                                     strict=True)
        return {"doc_id": batch["doc_id"], "n_shingles": pa.array(map(len, sets), pa.int64()),
                "same": pa.array(same, pa.binary()), "bands": pa.array(bands, pa.list_(pa.int64())),
                "signature": pa.array(signature, pa.binary())}

    return common.map_texts(docs, compute, "doc_id long, n_shingles long, same binary, "
                                           "bands array<long>, signature binary")


def dealt_in_blocks(rows: DataFrame, key: str, weight: F.Column, limit: int) -> DataFrame:
    """``rows`` of keys that two or more hold, with a ``block`` in which they meet.

    A key whose rows weigh over ``limit`` is split by ``node``, and each two parts share a block, so
    all rows of a key meet without any block holding more than two parts.
    """
    sizes = common.staged(rows.groupBy(key).agg(F.sum(weight).alias("weight"),
                                                F.count("*").alias("n_rows")).where("n_rows > 1"),
                          "sizes")
    parts = F.ceil(F.col("weight") / limit)
    own = F.pmod(F.xxhash64("node"), parts)
    other = F.explode(F.sequence(F.lit(0).cast("long"), parts - 1))
    return (common.join_groups(rows, sizes, key).where("weight IS NOT NULL")
            .select("*", own.alias("own"), other.alias("other"))
            .withColumn("block", F.xxhash64(key, F.least("own", "other"),
                                            F.greatest("own", "other")))
            .select("block", *(c for c in rows.columns if c != key)))


def linked(rows: DataFrame, column: str,
           find: Callable[[pa.Table], tuple[np.ndarray, np.ndarray]]) -> DataFrame:
    """Links ``a, b`` (a > b) within the blocks of ``rows`` by what their ``column`` holds.

    ``find`` gets whole blocks and returns their nodes and for each one the first of its class.
    """
    size = rows.agg(F.sum(F.octet_length(column))).first()[0] or 0
    tasks = size // TASK_BYTES + 1

    def search(part: pa.Table) -> pa.Table:
        node, first = find(part.sort_by([("block", "ascending"), ("node", "ascending")]))
        return pa.table({"a": node[first < node], "b": first[first < node]})

    return (rows.withColumn("task", F.pmod("block", F.lit(tasks))).groupBy("task")
            .applyInArrow(search, "a long, b long").distinct())


def alike_signatures(percent: int) -> Callable[[pa.Table], tuple[np.ndarray, np.ndarray]]:
    """Links nodes of a block whose signatures agree in at least ``percent`` of the minima."""
    least = percent * BANDS * BAND_ROWS / 100

    def find(part: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        block, node = part["block"].to_numpy(), part["node"].to_numpy()
        marks = np.frombuffer(b"".join(part["signature"].to_pylist()), np.uint8)
        marks = marks.reshape(len(node), -1)
        label, ahead = np.arange(len(node)), 1
        at = np.flatnonzero(block[:-1] == block[1:])
        while len(at):  # each row with the one so many places ahead
            for some in np.array_split(at, len(at) // CHUNK + 1):
                near = some[(marks[some] == marks[some + ahead]).sum(axis=1) >= least]
                merge(label, near, near + ahead)
            ahead += 1
            at = at[at + ahead < len(node)]
            at = at[block[at] == block[at + ahead]]
        return node, node[label]

    return find


def link_sets(sets: list[np.ndarray], percent: int = PERCENT) -> np.ndarray:
    """The first member of each set's class; sets that share ``percent`` of their union are linked.

    Every set is counted against all others through the list of sets that hold a shingle.
    """
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, shingle = np.unique(np.concatenate(sets), return_inverse=True)
    order = np.argsort(shingle, kind="stable")
    holders, counts = owner[order], np.bincount(shingle)
    starts, label = np.cumsum(counts) - counts, np.arange(len(sets))
    for i, mine in enumerate(np.split(shingle, np.cumsum(sizes)[:-1])):
        mine = mine[counts[mine] > 1]
        width = counts[mine]
        skip = np.repeat(starts[mine] - (np.cumsum(width) - width), width)
        both = np.bincount(holders[skip + np.arange(width.sum())], minlength=len(sets))
        near = np.flatnonzero(100 * both >= percent * (sizes + sizes[i] - both))
        merge(label, np.full(len(near), i), near)
    return label


def alike_texts(length: int, percent: int) -> Callable[[pa.Table], tuple[np.ndarray, np.ndarray]]:
    """Links nodes of a block by their full sets of shingles."""
    def find(part: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        node, firsts = part["node"].to_numpy(), []
        for own in _blocks(part):
            sets = [shingle_set(t, length) for t in common.utf8(own)]
            firsts.append(own["node"].to_numpy()[link_sets(sets, percent)])
        return node, np.concatenate(firsts)

    return find


def _blocks(part: pa.Table) -> Iterator[pa.Table]:
    """The rows of each block of a sorted table."""
    block = part["block"].to_numpy()
    cuts = np.flatnonzero(np.diff(block)) + 1
    for start, end in zip([0, *cuts], [*cuts, len(block)], strict=True):
        yield part.slice(start, end - start)


def group_near_copies(docs: DataFrame, length: int = SHINGLE_WORDS,
                      percent: int = PERCENT) -> DataFrame:
    """``doc_id, n_shingles, component_id`` (smallest id reachable) and ``kept`` (the group's first).

    Documents are linked if their common shingles are at least ``percent`` of all shingles of both.
    Texts without words are linked with nothing.  Equal sets are followed as one.  Ids are unique as
    :func:`common.unique_documents` makes them, and other columns don't matter.
    """
    docs = common.unique_documents(docs)
    rows = common.staged(summaries(docs, length), "summaries")
    full = rows.where("same IS NOT NULL")
    equal = common.staged(full.groupBy("same").agg(
        F.min("doc_id").alias("node"), F.count("*").alias("n_rows")), "equal-sets")
    nodes = full.join(equal.select(F.col("node").alias("doc_id")), "doc_id", "left_semi").select(
        F.col("doc_id").alias("node"), "n_shingles", "bands", "signature")

    buckets = common.staged(nodes.select("node", F.explode("bands").alias("band")), "bands")
    met = common.staged(dealt_in_blocks(buckets, "band", F.lit(1), BUCKET_SIZE), "buckets")
    close = common.staged(met.join(nodes.select("node", "signature"), "node"), "bucket-signatures")
    clusters = components(linked(close, "signature", alike_signatures(percent - SLACK)))

    members = common.staged(
        clusters.union(clusters.select("component", "component").distinct())
        .join(nodes.select("node", "n_shingles"), "node"), "clusters")
    weight = F.col("n_shingles") + CLUSTER_SIZE // 4096  # short texts count too
    blocks = dealt_in_blocks(members, "component", weight, CLUSTER_SIZE)
    texts = common.staged(blocks.join(docs.withColumnRenamed("doc_id", "node"), "node"),
                          "cluster-texts")
    groups = components(linked(texts, "text", alike_texts(length, percent)))

    found = equal.join(groups, "node", "left").select(
        "same", "n_rows", F.coalesce("component", "node").alias("component"))
    joined = common.join_groups(full.select("doc_id", "n_shingles", "same"),
                                common.staged(found, "groups"), "same")
    own = F.coalesce("component", "doc_id")
    return joined.unionByName(rows.where("same IS NULL").select("doc_id", "n_shingles", "same"),
                              allowMissingColumns=True).select(
        "doc_id", "n_shingles", own.alias("component_id"), (own == F.col("doc_id")).alias("kept"))


@common.result_only
def grouped_near_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near-copy groups of all documents at a similarity of 85 %."""
    return group_near_copies(common.read(spark, base_dir, "documents"), percent=85)
