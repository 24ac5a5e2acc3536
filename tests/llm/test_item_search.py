"""Item search against scoring every document for every item."""

import math
import random
import re
from collections import Counter

from marketframe.llm import item_search


def plain_words(text):
    lower = "".join(c.lower() if c.isascii() else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def plain_search(texts, items, top):
    held = {i: Counter(plain_words(t)) for i, t in texts.items()}
    n_docs, total = sum(map(bool, held.values())), sum(c.total() for c in held.values())
    holders, found = Counter(w for c in held.values() for w in c), set()
    for item, text in items.items():
        scores = []
        for doc, times in held.items():
            length = 75 + 25 * times.total() * n_docs // total
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holders[w] + 1)))
                        * (10**9 * times[w] // (1000 * times[w] + 12 * length))
                        for w in plain_words(text) if times[w])
            scores += [(-score, doc)] * (score > 0)
        found |= {(item, i, d, -s) for i, (s, d) in enumerate(sorted(scores)[:top], 1)}
    return found


def test_best_documents(spark, docs, texts, monkeypatch):
    rng = random.Random(2)
    known = sorted({w for t in texts.values() for w in plain_words(t)})
    items = {f"item-{i}": ", ".join(rng.choices(known, k=rng.randint(1, 9))).upper()
             for i in range(20)}
    items |= {"none": None, "marks": "?!", "unknown": "zzzz", "twice": f"{known[9]} {known[9]} one"}
    rows = [(i, t, 3) for i, t in items.items()] + [("twice", "zz", 1), (None, known[3], 1)]
    items["twice"] = min(items["twice"], "zz")
    table = spark.createDataFrame(rows, "item_id string, text string, score int")
    want = plain_search(texts, items, 7)
    assert set(map(tuple, item_search.search(docs, table, 7).collect())) == want
    monkeypatch.setattr(item_search, "BLOCK_BYTES", 200)
    monkeypatch.setattr(item_search, "SCORES", 50)
    assert set(map(tuple, item_search.search(docs, table, 7).collect())) == want
    assert item_search.search(docs.limit(0), table).isEmpty()
    assert item_search.search(docs, table.limit(0)).isEmpty()
