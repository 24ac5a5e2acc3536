"""Near-copy groups against all pairs of documents."""

import random

import pytest

from marketframe.llm import minhash


def plain_set(text):
    words = "".join(c.lower() if c.isascii() else c for c in text).encode().split()
    n = min(5, len(words))
    return {tuple(words[i:i + n]) for i in range(len(words) - n + 1)} if words else set()


def plain_groups(sets, percent):
    group = {i: i for i in sets}
    for a in sets:
        for b in sets:
            both = len(sets[a] & sets[b])
            if a < b and both and 100 * both >= percent * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    return group


def edited(words, n, rng):
    words = list(words)
    for at in rng.sample(range(len(words)), n):
        words[at] += "x"
    return " ".join(words)


@pytest.mark.parametrize("percent", [80, 85])
def test_groups(spark, texts, percent, monkeypatch):
    monkeypatch.setattr(minhash, "BUCKET_SIZE", 10)  # large groups are split
    monkeypatch.setattr(minhash, "CLUSTER_SIZE", 5000)
    rng, rows = random.Random(1), dict(texts)
    long = [f"w{i}" for i in range(300)]
    rows |= {1000 + i: edited(long, rng.randint(0, 9), rng) for i in range(60)}
    docs = spark.createDataFrame([(i, t, None) for i, t in rows.items()],
                                 "doc_id long, text string, component_id string")
    sets = {i: plain_set(t) for i, t in rows.items()}
    found = minhash.group_near_copies(docs, percent=percent).collect()
    assert {r["doc_id"]: r["n_shingles"] for r in found} == {i: len(s) for i, s in sets.items()}
    groups = plain_groups(sets, percent)
    assert {r["doc_id"]: r["component_id"] for r in found} == groups
    assert all(r["kept"] == (r["doc_id"] == groups[r["doc_id"]]) for r in found)
    assert 3 < len(set(groups.values())) < len(groups) - 20


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert minhash.group_near_copies(docs).isEmpty()
