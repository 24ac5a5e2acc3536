"""The best documents for each item of a set, such as benchmark questions, by shared words.

There is no index of the documents.  The words of all items form one Aho-Corasick automaton, which
each task runs over whole texts; its outputs say which items a word belongs to.  A first pass counts
how many documents hold each word, a second one scores.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketframe.llm import common
from marketframe.llm.contamination import LETTERS, words_of

TOP = 20
BLOCK_BYTES = 8 << 20
"""Text of the items that are searched for at once, but for single items that are longer."""
SCORES = 1 << 22
"""Pairs of a document's word and an item that are scored together."""


class Items:
    """A block of items: its words, and for each word the items that hold it and how often."""

    def __init__(self, ids: list, texts: list[str | None]) -> None:
        self.ids, self.number = ids, {}
        held = []
        for item, text in enumerate(texts):
            words = Counter(words_of((text or "").encode()))
            held += [(self.number.setdefault(w, len(self.number)), item, n)
                     for w, n in words.items()]
        rows = np.array(sorted(held), np.int64).reshape(-1, 3)
        self.items, self.times = rows[:, 1], rows[:, 2]
        self.starts = np.searchsorted(rows[:, 0], np.arange(len(self.number) + 1))

    def counter(self) -> object:
        """A function of a text: its number of words, and how often each of the items' occurs.

        Words are guarded by a space at each end, so no part of a longer word matches.
        """
        import ahocorasick

        automaton = ahocorasick.Automaton()
        for word, number in self.number.items():
            automaton.add_word(f" {word.decode('latin-1')} ", number)
        automaton.make_automaton()

        def count(text: bytes) -> tuple[int, Counter]:
            plain = text.translate(LETTERS)
            found = automaton.iter(f" {plain.decode('latin-1')} ") if self.number else ()
            return len(plain.split()), Counter(map(itemgetter(1), found))

        return count


def count_holders(docs: DataFrame, block: Items) -> tuple[int, int, np.ndarray]:
    """Documents with words, words in all of them, and documents that hold each of the items'."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count, found = block.counter(), Counter()
        for batch in batches:
            for part in common.text_slices(batch):
                for text in common.utf8(part):
                    n, times = count(text)
                    found.update(times.keys())
                    found.update({-1: n > 0, -2: n})
        yield pa.RecordBatch.from_pydict({"word": pa.array(found.keys(), pa.int64()),
                                          "n": pa.array(found.values(), pa.int64())})

    rows = docs.select("text").mapInArrow(run, "word long, n long").groupBy("word").agg(F.sum("n"))
    found = dict(map(tuple, rows.collect()))  # a row for each word of the block
    return found.get(-1, 0), found.get(-2, 0), np.array(
        [found.get(i, 0) for i in range(len(block.number))], np.int64)


def best_of(rows: np.ndarray, top: int) -> np.ndarray:
    """Of rows of item, score and document the ``top`` of each item, equal scores by document."""
    rows = rows[np.lexsort((rows[:, 2], -rows[:, 1], rows[:, 0]))]
    first = np.searchsorted(rows[:, 0], rows[:, 0])
    return rows[np.arange(len(rows)) - first < top]


def score_slice(counts: list[tuple[int, Counter]], block: Items, weights: np.ndarray, n_docs: int,
                n_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Document (its place in ``counts``), item and score, wherever the score is above 0."""
    doc = np.repeat(np.arange(len(counts)), [len(c) for _, c in counts])
    word = np.fromiter((w for _, c in counts for w in c), np.int64, len(doc))
    times = np.fromiter((t for _, c in counts for t in c.values()), np.int64, len(doc))
    length = np.array([100 - 25 + 25 * n * n_docs // max(n_words, 1) for n, _ in counts], np.int64)
    value = weights[word] * (10**9 * times // (1000 * times + 12 * length[doc]))
    width = block.starts[word + 1] - block.starts[word]
    found = []
    for some in np.array_split(np.arange(len(doc)), width.sum() // SCORES + 1):
        skip = np.repeat(block.starts[word[some]] - (np.cumsum(width[some]) - width[some]),
                         width[some])
        at = skip + np.arange(len(skip))
        pair = np.repeat(doc[some], width[some]) * len(block.ids) + block.items[at]
        pair, place = np.unique(pair, return_inverse=True)
        score = np.zeros(len(pair), np.int64)
        np.add.at(score, place, np.repeat(value[some], width[some]) * block.times[at])
        found.append((pair, score))
    pair, place = np.unique(np.concatenate([p for p, _ in found]), return_inverse=True)
    score = np.zeros(len(pair), np.int64)
    np.add.at(score, place, np.concatenate([s for _, s in found]))
    pair, score = pair[score > 0], score[score > 0]
    return pair // len(block.ids), pair % len(block.ids), score


def search_block(docs: DataFrame, block: Items, top: int) -> DataFrame:
    """``item, score, doc_id``: each task's best documents for the items of a block."""
    n_docs, n_words, holders = count_holders(docs, block)
    weights = np.floor(1000 * np.log((2 * n_docs + 2) / (2 * holders + 1))).astype(np.int64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count, best = block.counter(), np.zeros((0, 3), np.int64)
        for batch in batches:
            for part in common.text_slices(batch):
                counts = [count(t) for t in common.utf8(part)]
                doc, item, score = score_slice(counts, block, weights, n_docs, n_words)
                ids = part["doc_id"].to_numpy(zero_copy_only=False)
                best = best_of(np.concatenate([best, np.column_stack([item, score, ids[doc]])]), top)
        yield pa.RecordBatch.from_pydict(dict(zip(("item", "score", "doc_id"), best.T.copy(),
                                                  strict=True)))

    return docs.mapInArrow(run, "item long, score long, doc_id long")


def search(docs: DataFrame, items: DataFrame, top: int = TOP) -> DataFrame:
    """``item_id, rank, doc_id, score``: the ``top`` documents of each item, best first.

    Words are letters and digits, lower-cased A-Z.  A word counts more the fewer documents hold it,
    and less with each repetition and in longer documents.  Documents that share no word with an item
    aren't listed, nor are items without words; equal scores go by ``doc_id``.  Ids of documents are
    unique as :func:`common.unique_documents` makes them.  Of items that share an id the one with the
    smallest text counts; those without one are left out.
    """
    docs = common.unique_documents(docs)
    items = items.where("item_id IS NOT NULL").groupBy("item_id").agg(F.min("text").alias("text"))
    blocks = (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BLOCK_BYTES + 1
    number, found = F.pmod(F.xxhash64("item_id"), F.lit(blocks)), []
    for i in range(blocks):
        rows = items.where(number == i).orderBy("item_id").collect()
        block = Items([r["item_id"] for r in rows], [r["text"] for r in rows])
        names = docs.sparkSession.createDataFrame(list(enumerate(block.ids)), T.StructType(
            [T.StructField("item", T.LongType()), items.schema["item_id"]]))
        found.append(common.staged(search_block(docs, block, top), "best-of-tasks")
                     .join(F.broadcast(names), "item"))
    rows = found[0]
    for more in found[1:]:
        rows = rows.unionByName(more)
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return (rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
            .select("item_id", "rank", "doc_id", "score"))


@common.result_only
def documents_for_items(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 best of all documents for each benchmark item."""
    return search(common.read(spark, base_dir, "documents"),
                  common.read(spark, base_dir, "benchmark"))
