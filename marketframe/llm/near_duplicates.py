"""Near-duplicate documents by SimHash fingerprints.

Fingerprints that differ in few bits are found with BK-trees, in which a node's children are keyed
by their Hamming distance to it, so a search follows only edges within the radius of the distance.
Trees are kept small: two fingerprints within the radius agree in some blocks of bits, so only
fingerprints that agree in such blocks share a tree.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketframe.llm import common

SHINGLE_WORDS = 3
RADIUS = 3
SEED = 42
TREE_SIZE = 4096
"""A larger tree is cut into blocks, and every two blocks are searched together."""
ROWS_PER_TASK = 100_000
FRONTIER = 1 << 21
"""Pairs of a query and a node that a search looks at together."""


def fingerprint(text: bytes, shingle: int = SHINGLE_WORDS) -> int:
    """SimHash of the lower-cased text's word shingles; 0 without words."""
    import xxhash

    words = text.lower().split()  # of bytes: changes A-Z only
    if not words:
        return 0
    parts = map(b" ".join, zip(*(words[i:] for i in range(min(shingle, len(words)))),
                               strict=False))
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(p, SEED) for p in parts], ">u8")
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1)
    ones = bits.sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (as signed long) of every whole text."""
    def compute(batch: pa.RecordBatch) -> dict:
        found = np.array([fingerprint(t, shingle) for t in common.utf8(batch)], np.uint64)
        return {"doc_id": batch["doc_id"], "fingerprint": found.view(np.int64)}

    return common.map_texts(docs.select(F.col("doc_id").cast("long"), "text"), compute,
                            "doc_id long, fingerprint long")


def grow_trees(tree: np.ndarray, prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """BK-trees of all fingerprints: each one's parent (-1: root) and distance to it.

    ``tree`` numbers the tree that each fingerprint belongs to.  They are inserted in their order,
    one level of all trees at a time.
    """
    parent = np.full(len(prints), -1)
    distance = np.zeros(len(prints), np.int64)
    waiting, slot = np.arange(len(prints)), tree.astype(np.int64)
    while len(waiting):
        _, first, inverse = np.unique(slot, return_index=True, return_inverse=True)
        node = waiting[first][inverse]  # the first to arrive takes the place
        below = waiting != node
        waiting, node = waiting[below], node[below]
        parent[waiting] = node
        distance[waiting] = np.bitwise_count(prints[waiting] ^ prints[node])
        slot = node * 65 + distance[waiting]
    return parent, distance


def merge(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Join the classes of a[i] and b[i]; a class is labelled by its smallest member."""
    while True:
        x, y = label[a], label[b]
        apart = x != y
        if not apart.any():
            return
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        np.minimum.at(label, np.maximum(x, y), np.minimum(x, y))
        while (label != label[label]).any():
            label[:] = label[label]


def link(tree: np.ndarray, prints: np.ndarray, radius: int = RADIUS) -> np.ndarray:
    """The first member of each fingerprint's class of linked ones in its tree (from 0)."""
    parent, distance = grow_trees(tree, prints)
    edges = np.where(parent >= 0, parent * 65 + distance, -1)
    order = np.argsort(edges, kind="stable")
    edges = edges[order]
    roots = np.flatnonzero(parent < 0)
    root = np.zeros(len(roots), np.int64)
    root[tree[roots]] = roots
    root = root[tree]
    label = np.arange(len(prints))
    todo = [(np.arange(len(prints)), root)]
    while todo:
        query, node = todo.pop()
        if len(query) > FRONTIER:
            half = len(query) // 2
            todo += [(query[:half], node[:half]), (query[half:], node[half:])]
            continue
        d = np.bitwise_count(prints[query] ^ prints[node]).astype(np.int64)
        near = d <= radius
        merge(label, query[near], node[near])
        low = np.searchsorted(edges, node * 65 + np.maximum(d - radius, 0))
        high = np.searchsorted(edges, node * 65 + np.minimum(d + radius, 64), "right")
        width = high - low
        starts = np.repeat(low - (np.cumsum(width) - width), width)
        child, query = order[starts + np.arange(width.sum())], np.repeat(query, width)
        earlier = child < query  # each pair once; what is below a node came later still
        if earlier.any():
            todo.append((query[earlier], child[earlier]))
    return label


def candidate_trees(prints: DataFrame, radius: int = RADIUS) -> DataFrame:
    """``tree, fingerprint, node`` for every tree in which a fingerprint may find another.

    The 64 bits are cut into ``radius + 2`` blocks.  Two fingerprints within the radius agree in at
    least two of them, so each choice of two blocks makes one set of trees.
    """
    cuts = np.linspace(0, 64, radius + 3).astype(int)
    blocks = [(1 << int(b)) - (1 << int(a)) for a, b in itertools.pairwise(cuts)]
    masks = [np.uint64(a | b).astype(np.int64).item() for a, b in itertools.combinations(blocks, 2)]
    keys = F.array(*(F.xxhash64(F.lit(i), F.col("fingerprint").bitwiseAND(F.lit(m)))
                     for i, m in enumerate(masks)))
    rows = prints.select("fingerprint", "node", F.explode(keys).alias("key"))
    sizes = rows.groupBy("key").count().where("count > 1")
    n_blocks = F.ceil(F.col("count") / TREE_SIZE)
    own = F.pmod(F.xxhash64("fingerprint"), n_blocks)
    other = F.explode(F.sequence(F.lit(0).cast("long"), n_blocks - 1))
    return (rows.join(sizes, "key").select("*", own.alias("own"), other.alias("other"))
            .select(F.xxhash64("key", F.least("own", "other"), F.greatest("own", "other"))
                    .alias("tree"), "fingerprint", "node"))


def links(prints: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Links ``a, b`` (a > b) that join all nodes whose fingerprints are within ``radius``."""
    trees = common.staged(candidate_trees(prints, radius), "trees")
    tasks = trees.count() // ROWS_PER_TASK + 1

    def search(part: pa.Table) -> pa.Table:
        tree, bits, node = (part[c].to_numpy() for c in ("tree", "fingerprint", "node"))
        order = np.lexsort((node, tree))
        tree, bits, node = tree[order], bits[order].view(np.uint64), node[order]
        first = node[link(np.unique(tree, return_inverse=True)[1], bits, radius)]
        linked = first < node
        return pa.table({"a": node[linked], "b": first[linked]})

    return (trees.withColumn("task", F.pmod("tree", F.lit(tasks))).groupBy("task")
            .applyInArrow(search, "a long, b long").distinct())


def components(edges: DataFrame) -> DataFrame:
    """``node, component`` of all linked nodes; a component is named by its smallest node.

    Alternates two steps until nothing changes: every node's larger neighbours are linked to its
    smallest one, then its smaller neighbours are.  No step holds a component in one task.
    """
    def smallest(rows: DataFrame) -> DataFrame:
        rows = common.staged(rows, "neighbours")
        best = common.staged(rows.groupBy("a").agg(F.min("b").alias("m"),
                                                   F.count("*").alias("n_rows")), "smallest")
        return common.join_groups(rows, best, "a").withColumn("m", F.least("a", "m"))

    edges, state = common.staged(edges, "links"), None
    while True:
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if now == state or not now[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
        state = now
        both = edges.union(edges.select("b", "a"))
        large = smallest(both).where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        small = smallest(large.distinct())
        edges = common.staged(
            small.select(F.explode(F.array(F.struct("a", F.col("m").alias("b")),
                                           F.struct(F.col("b").alias("a"), F.col("m").alias("b"))))
                         .alias("x")).select("x.*").where("a > b").distinct(), "links")


def group_documents(docs: DataFrame, shingle: int = SHINGLE_WORDS,
                    radius: int = RADIUS) -> DataFrame:
    """``doc_id, fingerprint`` (signed long) and ``component_id`` of each document.

    Documents are linked if their fingerprints differ in at most ``radius`` bits; a component is
    named by its smallest ``doc_id``.  Texts without words share fingerprint 0.  Ids are unique as
    :func:`common.unique_documents` makes them.
    """
    rows = common.staged(fingerprints(common.unique_documents(docs), shingle), "fingerprints")
    prints = common.staged(rows.groupBy("fingerprint").agg(
        F.min("doc_id").alias("node"), F.count("*").alias("n_rows")), "distinct-fingerprints")
    found = prints.join(components(links(prints, radius)), "node", "left").select(
        "fingerprint", "n_rows", F.coalesce("component", "node").alias("component_id"))
    return common.join_groups(rows, common.staged(found, "components"), "fingerprint").select(
        "doc_id", "fingerprint", "component_id")


@common.result_only
def grouped_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of all documents."""
    return group_documents(common.read(spark, base_dir, "documents")).withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
