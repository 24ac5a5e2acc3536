"""Periodic runs against a plain search for them."""

import hashlib
import random

import numpy as np
import pytest

from marketframe.llm import repetitions


def plain_runs(words):
    found = {}
    for period in range(1, len(words) // 4 + 1):
        at = 0
        while at + period < len(words):
            start = at
            while at + period < len(words) and words[at] == words[at + period]:
                at += 1
            if at > start and at + period - start >= max(6, 4 * period):
                found.setdefault((start, at + period - start), period)
            at += at == start
    return sorted(((*run, period) for run, period in found.items()), key=lambda r: (r[0], r[2]))


def plain_collapse(words, runs):
    gone = {i for start, length, period in runs for i in range(start + period, start + length)}
    return [w for i, w in enumerate(words) if i not in gone]


def periodic_words(rng):
    letters = [b"%d" % i for i in range(rng.choice([1, 2, 3, 30]))]
    words = rng.choices(letters, k=rng.randint(0, 60))
    for _ in range(rng.randint(0, 3)):
        at, part = rng.randint(0, len(words)), rng.choices(letters, k=rng.randint(1, 6))
        words[at:at] = (part * 9)[:rng.randint(1, 40)]
    return words


@pytest.mark.parametrize("seed", range(20))
def test_runs_of_many_texts_at_once(seed):
    rng = random.Random(seed)
    texts = [periodic_words(rng) for _ in range(30)]
    texts += [texts[3], [], [b"x"] * rng.randint(1, 5000), [b"a", b"a", b"b"] * 500]
    for words, found in zip(texts, repetitions.find_runs(texts), strict=True):
        runs = plain_runs(words)
        assert [tuple(r) for r in found.tolist()] == runs
        assert repetitions.collapse(words, found) == b" ".join(plain_collapse(words, runs))


def test_copies_of_a_text_are_compressed_in_few_rounds():
    words = np.tile(np.arange(4096), 2)  # no word recurs within a copy
    grammar, (first, second) = repetitions.compress(words, np.array([4096, 8192]))
    assert first == second and len(grammar.rounds) < 100


def test_repetition_report(spark, texts):
    rng = random.Random(5)
    rows = list(texts.items()) + [(-i, b" ".join(periodic_words(rng)).decode()) for i in range(1, 60)]
    docs = spark.createDataFrame([(7, i, t or None) for i, t in rows], "runs int, doc_id int, text string")
    found = {r["doc_id"]: r for r in repetitions.repetition_report(docs).collect()}
    assert len(found) == len(rows)
    for doc, text in rows:
        words = text.encode().split()
        runs, row = plain_runs(words), found[doc]
        lines = "".join(f"{a},{b},{c}\n" for a, b, c in runs)
        assert row["n_runs"] == len(runs)
        assert row["runs_sha256"] == hashlib.sha256(lines.encode()).hexdigest()
        assert row["collapsed_sha256"] == hashlib.sha256(
            b" ".join(plain_collapse(words, runs))).hexdigest()
        best = min(runs, key=lambda r: (-r[1] / r[2], r[0], r[2]), default=(None,) * 3)
        assert (row["start"], row["length"], row["period"]) == best
        assert row["exponent_milli"] == (1000 * best[1] // best[2] if runs else None)


def test_no_documents(spark):
    assert repetitions.find_repetitions(
        spark.createDataFrame([], "doc_id long, text string")).isEmpty()
