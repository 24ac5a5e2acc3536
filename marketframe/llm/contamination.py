"""Documents that contain benchmark text.

Winnowing keeps the smallest k-gram hash of each sliding window as a fingerprint of the text.  Every
shared span as long as a benchmark window shares a fingerprint, so documents and benchmark are
joined on fingerprints only, and hits are then extended to whole windows and compared word by word.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketframe.llm import common, grams

WINDOW_WORDS = 13
GRAM_WORDS = 5
MIN_SHARE = 20
"""A document is contaminated if at least 1 of so many words is benchmark text."""
LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c > 127 else 32
                for c in range(256))
"""Lower-cases A-Z; all ASCII but letters and digits parts words."""


def words_of(text: bytes) -> list[bytes]:
    return text.translate(LETTERS).split()


def fingerprints(words: list[bytes], lengths: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """Kept k-gram hashes and the first word of each, for shared spans of each of ``lengths``."""
    hashes, kept, places = grams.word_hashes(words), [np.zeros(0, np.uint64)], [np.zeros(0, int)]
    for length in lengths:
        k = min(GRAM_WORDS, length)
        found = grams.gram_hashes(hashes, k)
        at = np.unique(grams.winnow(found, length - k + 1))
        kept.append(found[at] + np.uint64(length))
        places.append(at)
    return np.concatenate(kept), np.concatenate(places)


def _fingerprint(rows: DataFrame, lengths: list[int], key: str) -> DataFrame:
    def compute(batch: pa.RecordBatch) -> dict:
        words = [words_of(t) for t in common.utf8(batch)]
        kept = [np.unique(fingerprints(w, lengths)[0]).view(np.int64) for w in words]
        return {key: batch[key], "n_words": pa.array(map(len, words), pa.int64()),
                "prints": pa.array(kept, pa.list_(pa.int64()))}

    return common.map_texts(rows.select(F.col(key).cast("string" if key == "item_id" else "long"),
                                        "text"), compute,
                            f"{key} {'string' if key == 'item_id' else 'long'}, n_words long, "
                            "prints array<long>")


def _item_windows(items: DataFrame) -> DataFrame:
    """``item_id, length, span``: each item's windows as words joined by a space."""
    def cut(batch: pa.RecordBatch) -> dict:
        rows = []
        for item, text in zip(batch["item_id"].to_pylist(), common.utf8(batch), strict=True):
            words = words_of(text)
            n = min(len(words), WINDOW_WORDS)
            rows += [(item, n, b" ".join(words[i:i + n])) for i in range(len(words) - n + 1) if n]
        item, length, span = zip(*rows, strict=True) if rows else ((), (), ())
        return {"item_id": pa.array(item, pa.string()), "length": pa.array(length, pa.int32()),
                "span": pa.array(span, pa.binary())}

    return common.map_texts(items.select(F.col("item_id").cast("string"), "text"), cut,
                            "item_id string, length int, span binary").distinct()


def _extend(docs: DataFrame, lengths: list[int]) -> DataFrame:
    """``doc_id, at, length, span``: the windows around shared fingerprints (column ``prints``)."""
    def cut(batch: pa.RecordBatch) -> dict:
        rows = []
        for doc, shared, text in zip(batch["doc_id"].to_pylist(), batch["prints"].to_pylist(),
                                     common.utf8(batch), strict=True):
            words = words_of(text)
            shared = np.array(shared, np.int64).view(np.uint64)
            for n in lengths:
                kept, places = fingerprints(words, [n])
                hits = places[np.isin(kept, shared)]
                first = hits[:, None] - np.arange(n - min(GRAM_WORDS, n) + 1)
                for at in np.unique(first[(first >= 0) & (first <= len(words) - n)]).tolist():
                    rows.append((doc, at, n, b" ".join(words[at:at + n])))
        doc, at, length, span = zip(*rows, strict=True) if rows else ((), (), (), ())
        return {"doc_id": pa.array(doc, pa.int64()), "at": pa.array(at, pa.int32()),
                "length": pa.array(length, pa.int32()), "span": pa.array(span, pa.binary())}

    return common.map_texts(docs.select("doc_id", "text", "prints"), cut,
                            "doc_id long, at int, length int, span binary")


def find_benchmark_text(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Per document ``doc_id, n_words, n_hit, item_ids, contaminated``.

    A benchmark window is 13 consecutive words of an item, or all words of a shorter one.  ``n_hit``
    counts the document's words inside occurrences of windows, ``item_ids`` (sorted strings) names
    the items whose windows occur.  NULL and empty texts have no words; other columns and repeated
    items don't matter.  Ids are unique as :func:`common.unique_documents` makes them.
    """
    docs = common.unique_documents(docs)
    windows = common.staged(_item_windows(items), "benchmark-windows")
    lengths = [r[0] for r in windows.select("length").distinct().orderBy("length").collect()]
    prints = common.staged(_fingerprint(items, lengths, "item_id")
                           .select(F.explode("prints").alias("print")).distinct(),
                           "benchmark-prints")
    rows = common.staged(_fingerprint(docs, lengths, "doc_id"), "document-prints")
    shared = (rows.select("doc_id", F.explode("prints").alias("print"))
              .join(prints, "print", "left_semi")
              .groupBy("doc_id").agg(F.collect_list("print").alias("prints")))
    near = _extend(docs.join(shared, "doc_id"),
                   lengths)
    spans = common.staged(windows.select("span").distinct(), "benchmark-spans")
    hits = common.staged(near.join(spans, "span", "left_semi"), "hits")
    words = F.explode(F.sequence("at", F.col("at") + F.col("length") - 1)).alias("word")
    n_hit = hits.select("doc_id", words).distinct().groupBy("doc_id").agg(
        F.count("*").alias("n_hit"))
    found = (hits.select("doc_id", "span").distinct().join(windows, "span")
             .groupBy("doc_id").agg(F.array_sort(F.collect_set("item_id")).alias("item_ids")))
    n_hit_or_0 = F.coalesce("n_hit", F.lit(0))
    return (rows.drop("prints").join(n_hit.join(found, "doc_id"), "doc_id", "left")
            .select("doc_id", "n_words", n_hit_or_0.alias("n_hit"),
                    F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"),
                    ((n_hit_or_0 > 0) & (MIN_SHARE * n_hit_or_0 >= F.col("n_words")))
                    .alias("contaminated")))


@common.result_only
def checked_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Benchmark text in all documents; the items' ids as a digest."""
    found = find_benchmark_text(common.read(spark, base_dir, "documents"),
                                common.read(spark, base_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "item_ids"), 256).alias("items_sha256"), "contaminated")
