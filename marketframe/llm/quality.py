"""Quality of documents by rules that vote.

Each rule votes good or bad on a document or abstains.  How far a rule can be trusted is estimated
from how it agrees with the others, by expectation-maximisation over all documents that pass the
plain limits.  The posterior probability of good quality then decides, so one failed rule alone
rejects nothing.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketframe.llm import common

SYMBOLS = b"#*$%&|<>"
OTHER = bytes(c for c in range(33, 127) if not chr(c).isalpha())
"""Visible ASCII characters that aren't letters."""
MIN_WORDS = 50
MAX_REPEATED = 0.5
KEEP_AT = 0.5
"""Least posterior probability of good quality of a kept document."""
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines",
          "n_capitals", "n_marks", "n_other", "n_bare"]


def repeated_words(words: list[bytes]) -> int:
    """Words inside three-word windows that occur twice or more."""
    n = len(words)
    if n < 4:
        return 0
    index = {w: i for i, w in enumerate(dict.fromkeys(words))}
    ids = np.fromiter(map(index.__getitem__, words), np.int64, n)
    pairs = ids[:-1] * len(index) + ids[1:]
    if len(index) > 1 << 20:  # a third factor would not fit
        pairs = np.unique(pairs, return_inverse=True)[1]
    _, window, count = np.unique(pairs[:-1] * len(index) + ids[2:], return_inverse=True,
                                 return_counts=True)
    found = count[window] > 1
    covered = np.zeros(n, bool)
    for shift in range(3):
        covered[shift:n - 2 + shift] |= found
    return int(covered.sum())


def count_text(text: bytes) -> tuple[int, ...]:
    """The values of :data:`COUNTS` for one text; words are parted by ASCII white space."""
    words = text.split()
    spaces = len(text) - sum(map(len, words))
    lines = [line for line in text.split(b"\n") if line.strip()]
    return (len(words), len(text.decode()) - spaces,
            len(text) - len(text.translate(None, SYMBOLS)), len(lines) - len(set(lines)),
            repeated_words(words), len(lines), sum(map(bytes.isupper, words)),
            text.count(b"!") + text.count(b"?"), len(text) - len(text.translate(None, OTHER)),
            len([w for w in words if len(w) < 4 and not w.strip(OTHER)]))


def measure(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the :data:`COUNTS` of every whole text; all 0 for NULL."""
    def count(batch: pa.RecordBatch) -> dict:
        columns = zip(*map(count_text, common.utf8(batch)), strict=True)
        return {"doc_id": batch["doc_id"], **dict(zip(COUNTS, columns, strict=True))}

    return common.map_texts(docs.select(F.col("doc_id").cast("long"), "text"), count,
                            ", ".join(f"{c} long" for c in ["doc_id", *COUNTS]))


def votes() -> dict[str, Column]:
    """Each rule's vote: 1 good, -1 bad, 0 abstains."""
    def rule(value: Column, good: float, bad: float) -> Column:
        return F.when(value <= good, 1).when(value >= bad, -1).otherwise(0)

    words, lines = F.greatest("n_words", F.lit(1)), F.greatest("n_lines", F.lit(1))
    return {
        "symbols": rule(F.col("n_symbols") / words, 0.02, 0.1),
        "letters": rule(F.col("n_other") / F.greatest("word_chars", F.lit(1)), 0.05, 0.12),
        "bare": rule(F.col("n_bare") / words, 0.02, 0.1),
        "capitals": rule(F.col("n_capitals") / words, 0.1, 0.3),
        "marks": rule(F.col("n_marks") / words, 0.05, 0.3),
        "repeats": rule(F.col("n_repeat_words") / words, 0.15, 0.35),
        "lines": rule(F.col("n_dup_lines") / lines, 0.1, 0.3),
    }


def estimate(patterns: np.ndarray, counts: np.ndarray, rounds: int = 100) -> np.ndarray:
    """Posterior probability of good quality of each pattern of votes.

    Expectation-maximisation of two classes in which the rules vote independently.  It starts from
    a weighted vote: most texts pass most rules, so a bad vote says more than a good one.  One
    made-up vote of each kind keeps unseen votes possible.
    """
    good = 1 / (1 + np.exp(-np.where(patterns < 0, -4.0, 0.5 * patterns).sum(axis=1)))
    for _ in range(rounds):
        log_odds = np.log((counts @ good + 1) / (counts @ (1 - good) + 1))
        for rule in range(patterns.shape[1]):
            for vote in (-1, 0, 1):
                cast = patterns[:, rule] == vote
                p, q = (((counts * w)[cast].sum() + 1) / (counts @ w + 3)
                        for w in (good, 1 - good))
                if vote * (p - q) >= 0:  # else the vote would mean its opposite: it counts nothing
                    log_odds = log_odds + cast * np.log(p / q)
        good = 1 / (1 + np.exp(-np.clip(log_odds, -500, 500)))
    return good


def judge(docs: DataFrame) -> DataFrame:
    """``doc_id``, its :data:`COUNTS`, ``base_failed``, ``quality`` (posterior) and ``kept``.

    Takes ``doc_id, text``.  A text under 50 words, or over half repeated, fails at once.  NULL and
    empty texts have no words and fail.  Repeated ids are judged each.
    """
    rules = votes()
    rows = common.staged(measure(docs).withColumns(rules), "text-counts")
    failed = ((F.col("n_words") < MIN_WORDS)
              | (F.col("n_repeat_words") > MAX_REPEATED * F.col("n_words")))
    open_cases = F.sum(F.when(failed, 0).otherwise(1)).alias("n")
    seen = rows.groupBy(*rules).agg(open_cases).collect()  # at most 3 to the number of rules
    patterns = np.array([r[:-1] for r in seen], int).reshape(-1, len(rules))
    quality = estimate(patterns, np.array([r[-1] for r in seen], float))
    table = docs.sparkSession.createDataFrame(
        [(*map(int, p), float(q)) for p, q in zip(patterns, quality, strict=True)],
        ", ".join(f"{r} int" for r in rules) + ", quality double")
    return (rows.join(F.broadcast(table), list(rules)).withColumn("base_failed", failed)
            .select("doc_id", *COUNTS, "base_failed", "quality",
                    (~failed & (F.col("quality") >= KEEP_AT)).alias("kept")))


@common.result_only
def judged_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts and verdict for all documents."""
    return judge(common.read(spark, base_dir, "documents")).select(
        "doc_id", *COUNTS[:5], "base_failed", "kept", "quality")
