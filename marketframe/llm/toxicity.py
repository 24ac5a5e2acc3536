"""Toxicity of texts by subword embeddings.

A word is the mean of the vectors of its character n-grams, a passage is the mean of its words, and
a linear softmax on that mean tells toxic passages from others.  Vectors and softmax are trained
together.  Misspelt or inflected words share most n-grams with known ones, so they score alike.
A few toxic words must not vanish in a long text, so a text scores as its most toxic passage.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketframe.llm import common, grams
from marketframe.llm.contamination import words_of

BUCKETS = 1 << 16
GRAM_BYTES = (3, 4, 5)
DIMENSIONS = 8
PASSAGE_WORDS = 3
TRAINING_DOCUMENTS = 1500
"""Labelled documents of each label, chosen by a hash of their id, that the model is trained on."""
THRESHOLD = 0.7
KNOWN_WORDS = 500_000


def word_grams(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The bucket of every n-gram of the words, and the number of the word it belongs to."""
    text = np.frombuffer(b"<" + b"><".join(words) + b">", np.uint8)
    ends = np.cumsum([len(w) + 2 for w in words])
    word = np.repeat(np.arange(len(words)), np.diff(ends, prepend=0))
    buckets, owners = [], []
    for n in GRAM_BYTES:
        inside = word[n - 1:] == word[:len(word) - n + 1]
        found = grams.gram_hashes(text.astype(np.uint64), n)[inside]
        buckets.append((found + np.uint64(n)) % np.uint64(BUCKETS))
        owners.append(word[:len(word) - n + 1][inside])
    return np.concatenate(buckets).astype(np.int64), np.concatenate(owners)


def mean_of(values: np.ndarray, owner: np.ndarray, n: int) -> np.ndarray:
    """Mean of the rows of ``values`` that each of ``n`` owners has."""
    count = np.maximum(np.bincount(owner, minlength=n), 1)
    return np.stack([np.bincount(owner, v, n) for v in values.T], axis=1) / count[:, None]


def top_passage(scores: np.ndarray) -> tuple[int, float]:
    """Start and mean of the highest-scoring passage; a short text is one passage."""
    size = min(len(scores), PASSAGE_WORDS)
    sums = np.cumsum(np.concatenate([[0.0], scores]))
    means = (sums[size:] - sums[:-size]) / size
    at = int(means.argmax())
    return at, float(means[at])


def train(texts: list[bytes], toxic: np.ndarray, epochs: int = 16, batch: int = 150,
          rate: float = 0.3, seed: int = 7) -> np.ndarray:
    """What each n-gram bucket adds to the log-odds of toxic, and last the constant.

    The first epochs take a text as a whole, the later ones its most toxic passage so far.
    """
    random = np.random.default_rng(seed)
    vectors = random.normal(0, 0.1, (BUCKETS, DIMENSIONS))
    softmax = random.normal(0, 0.1, (DIMENSIONS + 1, 2))  # its last row is the constant
    moved, turned = np.full_like(vectors, 1e-6), np.full_like(softmax, 1e-6)
    texts = [words_of(t) for t in texts]
    used = np.array([i for i, t in enumerate(texts) if t], np.int64)
    for epoch in range(epochs if len(used) else 0):
        random.shuffle(used)
        for rows in np.array_split(used, -(-len(used) // batch)):
            number: dict[bytes, int] = {}
            coded = [np.array([number.setdefault(w, len(number)) for w in texts[i]]) for i in rows]
            bucket, owner = word_grams(list(number))
            words = mean_of(vectors[bucket], owner, len(number))
            if epoch >= epochs // 4:
                odds = words @ (softmax[:-1, 1] - softmax[:-1, 0])
                starts = [top_passage(odds[c])[0] for c in coded]
                coded = [c[s:s + PASSAGE_WORDS] for c, s in zip(coded, starts, strict=True)]
            sizes = np.array([len(c) for c in coded])
            word, text = np.concatenate(coded), np.repeat(np.arange(len(rows)), sizes)
            mean = np.column_stack([mean_of(words[word], text, len(rows)), np.ones(len(rows))])
            logits = mean @ softmax
            p = np.exp(logits - logits.max(axis=1, keepdims=True))
            p /= p.sum(axis=1, keepdims=True)
            p[np.arange(len(rows)), toxic[rows]] -= 1
            p /= len(rows)
            by_text = (p @ softmax[:-1].T) / sizes[:, None]
            by_word = np.stack([np.bincount(word, g[text], len(number)) for g in by_text.T], 1)
            by_word /= np.maximum(np.bincount(owner, minlength=len(number)), 1)[:, None]
            step = np.stack([np.bincount(bucket, g[owner], BUCKETS) for g in by_word.T], 1)
            for value, change, past in ((vectors, step, moved), (softmax, mean.T @ p, turned)):
                past += change ** 2
                value -= rate * change / np.sqrt(past)
    apart = softmax[:, 1] - softmax[:, 0]
    return np.append(vectors @ apart[:-1], apart[-1]).astype(np.float32)


def score_texts(texts: list[bytes], model: np.ndarray, known: dict[bytes, float]) -> list[float]:
    """Probability that each text is toxic; 0 without words.  ``known`` keeps words' log-odds."""
    if len(known) > KNOWN_WORDS:
        known.clear()
    texts = [words_of(t) for t in texts]
    new = list(set().union(*texts) - known.keys())
    if new:
        bucket, owner = word_grams(new)
        known.update(zip(new, mean_of(model[bucket, None], owner, len(new))[:, 0].tolist(),
                         strict=True))
    odds = [top_passage(np.array([known[w] for w in t]))[1] + float(model[-1]) if t else None
            for t in texts]
    return [0.0 if x is None else float(1 / (1 + np.exp(-np.clip(x, -700, 700)))) for x in odds]


def fit(docs: DataFrame, labels: DataFrame) -> np.ndarray:
    """A model from texts and their labels (``doc_id, toxic``: 0 or 1).

    Trained in one task on a bounded sample, which is chosen before any text is read.
    """
    of_label = [labels.where(F.col("toxic") == label).select("doc_id", "toxic")
                .orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_DOCUMENTS)
                for label in (0, 1)]
    sample = docs.join(F.broadcast(of_label[0].union(of_label[1])), "doc_id")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [(t, y) for b in batches
                for t, y in zip(common.utf8(b), b["toxic"].to_pylist(), strict=True)]
        model = train([t for t, _ in rows], np.array([y for _, y in rows], np.int64))
        yield pa.RecordBatch.from_pydict({"model": pa.array([model.tolist()],
                                                            pa.list_(pa.float32()))})

    found = (sample.select("text", F.col("toxic").cast("int")).repartition(1)
             .mapInArrow(run, "model array<float>").first())
    return np.array(found["model"] if found else np.zeros(BUCKETS + 1), np.float32)


def score(docs: DataFrame, model: np.ndarray) -> DataFrame:
    """``doc_id, score`` of every whole text: 0 to 1, higher where toxic is likelier.

    NULL texts and texts without words score 0.  Repeated ids are scored each.
    """
    known: dict[bytes, float] = {}

    def run(batch: pa.RecordBatch) -> dict:
        return {"doc_id": batch["doc_id"], "score": score_texts(common.utf8(batch), model, known)}

    return common.map_texts(docs.select(F.col("doc_id").cast("long"), "text"), run,
                            "doc_id long, score double")


@common.result_only
def scored_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity of all documents, by a model that saw labels of two thirds of the ids only."""
    docs = common.read(spark, base_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    labels = common.read(spark, base_dir, "labels").where(~held_out & F.col("toxic").isNotNull())
    model = fit(docs, labels)
    return score(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
