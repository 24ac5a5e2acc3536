"""Removal of passages that repeat across documents.

Recurring windows of words are found by digests that are counted over all documents.  The passages
they make up are then compiled into Aho-Corasick automata, one for each slice of documents.  Every
document that holds any streams through the automaton of its slice, which locates all occurrences.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketframe.llm import common, grams

WINDOW_WORDS = 20
ANCHOR_WORDS = 8
SPAN = WINDOW_WORDS - ANCHOR_WORDS + 1


def window_anchors(words: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word hashes, phrase hashes, and the position of each window's anchor phrase."""
    hashes = grams.word_hashes(words)
    phrases = grams.gram_hashes(hashes, ANCHOR_WORDS)
    return hashes, phrases, grams.winnow(phrases, SPAN)


def _anchors(docs: DataFrame) -> DataFrame:
    """``doc_id, anchor``: the anchor phrases of each document, once per place."""
    def compute(batch: pa.RecordBatch) -> dict:
        found = []
        for text in common.utf8(batch):
            _, phrases, at = window_anchors(text.split())
            found.append(phrases[np.unique(at)].view(np.int64))
        return {"doc_id": batch["doc_id"], "anchors": pa.array(found, pa.list_(pa.int64()))}

    return common.map_texts(docs, compute, "doc_id long, anchors array<long>").select(
        "doc_id", F.explode("anchors").alias("anchor"))


def _windows(docs: DataFrame) -> DataFrame:
    """``doc_id, at, x, y``: place and 96-bit digest of windows whose anchor is in ``anchors``."""
    def compute(batch: pa.RecordBatch) -> dict:
        rows = []
        for doc, known, text in zip(batch["doc_id"].to_pylist(), batch["anchors"],
                                    common.utf8(batch), strict=True):
            hashes, phrases, anchor = window_anchors(text.split())
            known = known.values.to_numpy().view(np.uint64)
            at = np.flatnonzero(np.isin(phrases[anchor], known))
            x, y = (grams.gram_hashes(hashes, WINDOW_WORDS, f)[at] for f in grams.FACTORS)
            rows.append((np.full(len(at), doc), at.astype(np.int32), x.view(np.int64),
                         (y >> np.uint64(32)).astype(np.uint32).view(np.int32)))
        return dict(zip(("doc_id", "at", "x", "y"),
                        map(np.concatenate, zip(*rows, strict=True)), strict=True))

    return common.map_texts(docs, compute, "doc_id long, at int, x long, y int")


@common.result_only
def recurring_windows(docs: DataFrame) -> DataFrame:
    """``doc_id, repeats``: where a document repeats windows that start earlier.

    Only windows around a phrase that occurs twice are hashed in full.  ``repeats`` lists
    ``first_doc`` (where the window occurs first), ``shift`` (its place there minus the place here)
    and ``places``.
    """
    anchors = common.staged(_anchors(docs), "anchors")
    twice = common.staged(anchors.groupBy("anchor").count().where("count > 1")
                          .select("anchor"), "recurring-anchors")
    known = anchors.join(twice, "anchor", "left_semi").groupBy("doc_id").agg(
        F.collect_set("anchor").alias("anchors"))
    windows = common.staged(_windows(docs.join(known, "doc_id")), "windows")
    first = common.staged(
        windows.groupBy("x", "y").agg(F.min(F.struct("doc_id", "at")).alias("first"),
                                      F.count("*").alias("n")).where("n > 1")
        .select("x", "y", F.col("first.doc_id").alias("first_doc"),
                F.col("first.at").alias("first_at")), "first")
    later = (F.col("doc_id") != F.col("first_doc")) | (F.col("at") != F.col("first_at"))
    return (windows.join(first, ["x", "y"]).where(later)
            .groupBy("doc_id", "first_doc", (F.col("first_at") - F.col("at")).alias("shift"))
            .agg(F.collect_list("at").alias("places"))
            .groupBy("doc_id").agg(
                F.collect_list(F.struct("first_doc", "shift", "places")).alias("repeats")))


def find_repeats(docs: list[int], texts: list[list[bytes]], repeats: list) -> list[np.ndarray]:
    """For each document, which words lie in a window that starts earlier elsewhere.

    Compiles the recurring passages of these documents into one automaton and runs the documents
    through it.  Words are numbered, so the automaton's letters are words.
    """
    import ahocorasick

    automaton = ahocorasick.Automaton(ahocorasick.STORE_ANY, ahocorasick.KEY_SEQUENCE)
    number: dict[bytes, int] = {}
    coded = [tuple(number.setdefault(w, len(number)) for w in words) if found else ()
             for words, found in zip(texts, repeats, strict=True)]
    for code, found in zip(coded, repeats, strict=True):
        for source in found or ():
            places = np.sort(source["places"])
            for run in np.split(places, np.flatnonzero(np.diff(places) > 1) + 1):
                at, end = int(run[0]), int(run[-1]) + WINDOW_WORDS
                passage, first = code[at:end], (source["first_doc"], at + source["shift"])
                known = automaton.get(passage, None)
                automaton.add_word(passage, min(known or (*first, end - at), (*first, end - at)))
    covered = [np.zeros(len(words), bool) for words in texts]
    if not len(automaton):
        return covered
    automaton.make_automaton()
    for doc, code, mark in zip(docs, coded, covered, strict=True):
        steps = np.zeros(len(mark) + 1, np.int64)
        for last, (first_doc, first_at, length) in automaton.iter(code) if code else ():
            at = last - length + 1
            if (first_doc, first_at) < (doc, at):
                steps[at] += 1
                steps[last + 1] -= 1
        mark[:] = np.cumsum(steps[:-1]) > 0
    return covered


def cut_words(text: bytes, words: list[bytes], covered: np.ndarray) -> bytes:
    """The text without its covered words; white space before a kept word stays."""
    if not covered.any():
        return text
    kept, at = [], 0
    for word, gone in zip(words, covered.tolist(), strict=True):
        end = text.index(word, at) + len(word)
        if not gone:
            kept.append(text[at:end])
        at = end
    return b"".join(kept).strip()


def remove_repeats(docs: DataFrame) -> DataFrame:
    """``doc_id, n_words, n_removed, kept`` (text): each repeated passage stays where it is first.

    A word goes if a window of 20 words around it also starts earlier: in a document of smaller
    ``doc_id`` or before it in the same one.  Texts under 20 words stay, NULL counts as empty, other
    columns don't matter.  Ids are unique as :func:`common.unique_documents` makes them.  Of equal
    texts only the first is searched; of the others, all words go.
    """
    docs = common.unique_documents(docs)
    text = F.coalesce("text", F.lit(""))
    keys = common.staged(docs.select("doc_id", F.sha2(text, 256).alias("key")), "text-keys")
    groups = common.staged(keys.groupBy("key").agg(F.min("doc_id").alias("first"),
                                                   F.count("*").alias("n_rows"))
                           .where("n_rows > 1"), "equal-texts")
    copies = common.staged(
        common.join_groups(keys.join(groups, "key", "left_semi"), groups, "key")
        .where("doc_id != first").select("doc_id"), "copies")
    repeats = recurring_windows(docs.join(copies, "doc_id", "left_anti"))
    marks = repeats.withColumn("copied", F.lit(False)).unionByName(
        copies.withColumn("copied", F.lit(True)), allowMissingColumns=True)

    def remove(batch: pa.RecordBatch) -> dict:
        texts = common.utf8(batch)
        words = [t.split() for t in texts]
        covered = find_repeats(batch["doc_id"].to_pylist(), words, batch["repeats"].to_pylist())
        for copied, mark in zip(batch["copied"].to_pylist(), covered, strict=True):
            if copied and len(mark) >= WINDOW_WORDS:
                mark[:] = True
        kept = [cut_words(*x).decode() for x in zip(texts, words, covered, strict=True)]
        return {"doc_id": batch["doc_id"], "n_words": pa.array(map(len, words), pa.int64()),
                "n_removed": pa.array([int(c.sum()) for c in covered], pa.int64()), "kept": kept}

    return common.map_texts(docs.join(marks, "doc_id", "left"), remove,
                            "doc_id long, n_words long, n_removed long, kept string")


@common.result_only
def cleaned_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents without repeated passages; the kept words as a digest."""
    # Most words are already parted by one space, so only other white space is rewritten.
    words = F.trim(F.regexp_replace("kept", r"[ \t-\r]{2,}|[\t-\r]", " "))
    return remove_repeats(common.read(spark, base_dir, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))
