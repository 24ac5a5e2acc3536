"""Each corpus operator against a plain version of what it promises, on rows made up for the tests."""

import base64
import hashlib
import random
import re
import zlib

import numpy as np
import pytest

from marketframe.llm import (
    archives, common, contamination, near_duplicates, packing, passages, quality, sharding,
    token_files, tokens, toxicity, url_filter)

@pytest.fixture(scope="module")
def ids(texts):
    from tokenizers import Tokenizer
    whole = Tokenizer.from_file(tokens.default_tokenizer())
    return {i: whole.encode(t, add_special_tokens=False).ids for i, t in texts.items()}


def as_bytes(values):
    return np.array(values, "<u4").tobytes()


def test_packed_pieces_rebuild_every_document(docs, ids):
    packed = packing.pack_documents(docs, tokens.default_tokenizer(), keep_ids=True)
    found = packed.toPandas()
    for doc, pieces in found.sort_values("piece").groupby("doc_id"):
        assert b"".join(pieces["ids"]) == as_bytes([*ids[doc], 0])
        assert (pieces["length"].iloc[:-1] == 2048).all()
    assert set(found["doc_id"]) == set(ids)
    for _, pieces in found.sort_values("offset").groupby("sequence_id"):
        assert (pieces["offset"] == pieces["length"].cumsum() - pieces["length"]).all()
        assert pieces["length"].sum() <= 2048
    least = -(-found["length"].sum() // 2048)
    assert found["sequence_id"].nunique() <= least + 1
    joined = b"".join(r["ids"] for r in packing.sequences(packed).collect())
    assert len(joined) == 4 * found["length"].sum()


def test_token_files_round_trip_and_single_access(spark, docs, ids, tmp_path):
    tokenizer, path = tokens.default_tokenizer(), str(tmp_path / "files")
    token_files.write_token_files(docs, tokenizer, path)
    start = 0
    found = token_files.scan_token_files(spark, path).orderBy("doc_id").collect()
    assert [r["doc_id"] for r in found] == sorted(ids)
    for row in found:
        want = [*ids[row["doc_id"]], 1]
        assert tuple(row)[1:] == (start, len(want), zlib.crc32(as_bytes(want)))
        start += len(want)
    for doc in (min(ids), max(ids)):
        assert token_files.load_document(spark, path, doc).tolist() == [*ids[doc], 1]
    with pytest.raises(KeyError):
        token_files.load_document(spark, path, -5)
    content = token_files.open_token_files(spark, path)[0].first()["content"]
    with pytest.raises(ValueError):
        token_files.read_index(content, b"another dictionary")


def test_shards_are_balanced_gapless_and_keep_copies_together(docs, texts):
    found = sharding.shard_documents(docs, tokens.default_tokenizer(), shards=4).toPandas()
    assert sorted(found["doc_id"]) == sorted(texts)
    for _, part in found.groupby("shard"):
        assert sorted(part["slot"]) == list(range(len(part)))
    by_id = found.set_index("doc_id")
    for doc, text in texts.items():
        assert by_id.at[doc, "size"] == len(text.encode()) + 1
        assert by_id.at[doc, "text_crc32"] == zlib.crc32(text.encode())


def test_shards_balance_bytes_tokens_and_rows(spark):
    rng = random.Random(8)
    rows = []
    for i in range(3000):  # some texts take many tokens for their bytes, others few
        words = rng.choices(["the", "and", "document"] if i % 3 else ["\u4e2d", "#", "q7"],
                            k=rng.randint(1, 120))
        rows.append((i, " ".join(words)))
    rows += [(3000 + i, rows[i % 40][1]) for i in range(400)]  # copies
    tokenizer = tokens.default_tokenizer()
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = sharding.shard_documents(docs, tokenizer, shards=8).toPandas().set_index("doc_id")
    count = tokens.encoder(tokenizer).encode
    found["tokens"] = [len(count([dict(rows)[i].encode()])[0]) // 4 for i in found.index]
    found["text"] = [dict(rows)[i] for i in found.index]
    parts = found.groupby("shard").agg({"size": "sum", "tokens": "sum", "slot": "count"})
    assert len(parts) == 8 and (parts.max() < 1.03 * parts.min()).all()
    assert (found.groupby("text")["shard"].nunique() == 1).all()


def test_a_group_with_half_of_all_rows_is_split(spark):
    rows = spark.range(4000).selectExpr("id AS doc_id", "IF(id % 2 = 0, 'copy', uuid()) AS text")
    rows = common.staged(rows, "half-copies")
    sizes = sharding.shard_documents(rows, tokens.default_tokenizer()).groupBy("shard").sum("size").toPandas()["sum(size)"]
    assert len(sizes) == 16 and sizes.max() < 1.1 * sizes.min()


def plain_counts(text):
    """Words, their characters, symbols, repeated lines and words in repeated three-word windows."""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines, windows = text.split("\n"), [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    repeats = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)} \
        if len(words) < 1000 or len(set(windows)) < len(windows) else set()
    again = sum(bool(re.search(r"[^\x20\x09-\x0D]", x)) and x in lines[:i]
                for i, x in enumerate(lines))
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), again,
            len(repeats))


def test_quality_counts_of_odd_texts():
    rng = random.Random(6)
    for _ in range(300):
        text = "".join(rng.choices(["a", "b", "\u00e9", " ", " ", "\n", "\t", "#", "&", "\x0b", "\x85"],
                                   k=rng.randint(0, 80)))
        assert quality.count_text(text.encode())[:5] == plain_counts(text)


def test_quality_counts_and_votes(docs, texts):
    assert quality.count_text(b"a b c a b c d\nx # y\nx # y\n\n")[:5] == (13, 13, 2, 1, 12)
    found = {r["doc_id"]: r for r in quality.judge(docs).collect()}
    assert set(found) == set(texts)
    for doc, text in texts.items():
        assert found[doc]["n_words"] == len(re.findall(r"[^\x20\x09-\x0D]+", text))
        assert found[doc]["base_failed"] or found[doc]["kept"]
        assert tuple(found[doc][c] for c in quality.COUNTS[:5]) == plain_counts(text)
    patterns = np.array([[1, 1, 1], [-1, -1, 1], [0, 1, 1]])
    good = quality.estimate(patterns, np.array([900.0, 80.0, 20.0]))
    assert good[0] > 0.9 and good[1] < 0.1 and good[2] > 0.5


def test_repeated_passages_stay_where_they_are_first(docs, texts):
    found = {r["doc_id"]: r for r in passages.remove_repeats(docs).collect()}
    seen = set()
    for doc in sorted(texts):
        words, gone = re.findall(r"[^\x20\x09-\x0D]+", texts[doc]), set()
        for at in range(len(words) - 19):
            window = tuple(words[at:at + 20])
            gone |= set(range(at, at + 20)) if window in seen else set()
            seen.add(window)
        kept = [w for i, w in enumerate(words) if i not in gone]
        assert (found[doc]["n_words"], found[doc]["n_removed"]) == (len(words), len(gone))
        assert found[doc]["kept"].split() == kept or "\x00" in texts[doc]


def test_fingerprints_of_whole_texts(texts):
    import xxhash

    for text in texts.values():
        words = "".join(c.lower() if c.isascii() else c for c in text).encode().split()
        n = min(3, len(words))
        hashes = [xxhash.xxh64_intdigest(b" ".join(words[i:i + n]), 42)
                  for i in range(len(words) - n + 1)] if words else []
        want = sum(1 << bit for bit in range(64)
                   if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))
        assert near_duplicates.fingerprint(text.encode()) == want


def test_fingerprints_within_three_bits_are_linked(docs, texts):
    found = {r["doc_id"]: r for r in near_duplicates.group_documents(docs).collect()}
    order = sorted(found)
    prints = np.array([found[i]["fingerprint"] for i in order], np.int64).view(np.uint64)
    label = np.arange(len(order))
    for i in range(len(order)):
        for j in np.flatnonzero(np.bitwise_count(prints[i] ^ prints[:i]) <= 3):
            label[label == max(label[i], label[j])] = min(label[i], label[j])
    assert [found[i]["component_id"] for i in order] == [order[k] for k in label]


def test_search_trees_find_every_link_of_crowded_fingerprints():
    rng = np.random.default_rng(5)
    prints = np.zeros(700, np.uint64)
    for _ in range(5):
        prints ^= np.uint64(1) << rng.integers(0, 64, 700).astype(np.uint64)
    tree = rng.integers(0, 3, 700)
    tree = np.unique(tree, return_inverse=True)[1]
    got, want = near_duplicates.link(tree, prints), np.arange(700)
    for i in range(700):
        for j in np.flatnonzero((np.bitwise_count(prints[i] ^ prints[:i]) <= 3)
                                & (tree[:i] == tree[i])):
            want[want == max(want[i], want[j])] = min(want[i], want[j])
    assert (got == want).all()


def test_chains_of_links_become_one_component(spark):
    edges = spark.createDataFrame([(i + 1, i) for i in range(40)] + [(90, 80)], "a long, b long")
    found = {r["node"]: r["component"] for r in near_duplicates.components(edges).collect()}
    assert found == {**{i: 0 for i in range(1, 41)}, 90: 80}


def test_benchmark_windows_are_found_word_by_word(spark, docs, texts):
    some = texts[sorted(texts)[41]].split()
    items = spark.createDataFrame(
        [("1", " ".join(some[35:60]).upper().replace("É", "é")), ("2", "one"), ("3", None),
         ("10", "; ".join(some[2:10])), ("10", "; ".join(some[2:10]))], "item_id string, text string")
    found = {r["doc_id"]: r for r in contamination.find_benchmark_text(docs, items).collect()}
    windows = {}
    for item, text in items.collect():
        words = contamination.words_of((text or "").encode())
        n = min(13, len(words))
        for at in range(len(words) - n + 1 if n else 0):
            windows.setdefault(tuple(words[at:at + n]), set()).add(item)
    for doc, text in texts.items():
        words, hit, named = contamination.words_of(text.encode()), set(), set()
        for window, owners in windows.items():
            for at in range(len(words) - len(window) + 1):
                if tuple(words[at:at + len(window)]) == window:
                    hit |= set(range(at, at + len(window)))
                    named |= owners
        row = found[doc]
        assert (row["n_words"], row["n_hit"]) == (len(words), len(hit))
        assert row["item_ids"] == sorted(named)
        assert row["contaminated"] == (bool(hit) and 20 * len(hit) >= len(words))


def test_toxic_words_are_found_in_unseen_spellings():
    rng = random.Random(1)
    plain = ["".join(rng.choices("aeioulmnrst", k=6)) for _ in range(300)]
    texts = [" ".join(rng.choices(plain, k=80)) for _ in range(300)]
    toxic = np.arange(300) % 3 == 0
    # Insults made up for the test.
    texts = [f"{t} {rng.choice(['grobwicht', 'grobwichte', 'zankpfosten'])} {t[:70]}" if y else t
             for t, y in zip(texts, toxic, strict=True)]
    model = toxicity.train([t.encode() for t in texts], toxic.astype(int))
    unseen = [" ".join(rng.choices(plain, k=60)) for _ in range(40)]
    bad = [t + " grobwichtt " + t for t in unseen]
    scores = toxicity.score_texts([t.encode() for t in [*bad, *unseen, ""]], model, {})
    assert np.mean(np.array(scores[:40]) >= 0.7) > 0.9
    assert np.mean(np.array(scores[40:80]) >= 0.7) < 0.1 and scores[80] == 0


def test_toxicity_job_learns_from_two_thirds_of_the_ids(spark, tmp_path, monkeypatch):
    texts = ["plain words here", "vile words here", None, ""] * 30  # made up; "vile" is labelled toxic
    rows = list(enumerate(texts))
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(
        str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(i, int("vile" in (t or ""))) for i, t in rows], "doc_id long, toxic int"
                          ).write.parquet(str(tmp_path / "labels.parquet"))
    used, fit = [], toxicity.fit

    def noted(docs, labels):
        used.extend(r["doc_id"] for r in labels.collect())
        return fit(docs, labels)
    monkeypatch.setattr(toxicity, "fit", noted)
    held = {i: zlib.crc32(str(i).encode()) % 3 == 1 for i, _ in rows}
    found = toxicity.scored_documents(spark, str(tmp_path)).collect()
    assert sorted(used) == [i for i in held if not held[i]]
    assert {r["doc_id"]: r["held_out"] for r in found} == held
    for r in found:
        assert r["predicted"] == int(r["score"] >= 0.7) == int("vile" in (texts[r["doc_id"]] or ""))


def test_trees_judge_urls_without_a_rule(spark):
    urls = [f"http://s{i}.com/a/page" for i in range(60)]
    urls += [f"http://x{i}.net/es/{i * 7919}{i * 104729}?q={i}&r=1&s=2" for i in range(60)]
    known = len(urls)
    urls += [f"http://t{i}.org/b/page" for i in range(9)]
    urls += [f"http://y{i}.org/es/{i * 7919}1{i * 104729}?q={i}&r=1&s=2" for i in range(1, 10)]
    pages = spark.createDataFrame([(i, u, "clash") for i, u in enumerate(urls)],
                                  "page_id long, url string, verdict string")
    found = {r["page_id"]: r for r in url_filter.judge_urls(pages).collect()}
    verdicts = [found[i]["verdict"] for i in range(known, len(urls))]
    assert verdicts == ["allow"] * 9 + ["block"] * 9
    assert all(found[i]["rule"] is None for i in range(known, len(urls)))


def test_rules_decide_urls_before_trees(spark):
    urls = [None, "", "no-scheme", "http://Shop.COM/x?y=1", "http://shop.com", "http://notcom/en/",
            "https://a.example.com/en/1", "https://www.example.com/en/1", "http://b.net/es/?a=b#c",
            "http://b.net/de/1", "x://c.org/fr/" + "9" * 3000] * 3
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    found = [tuple(r)[1:] for r in url_filter.judge_urls(pages).orderBy("page_id").collect()]
    assert found[3] == ("shop.com", "/x", "com/", "allow")
    assert found[4][:3] == ("shop.com", "", None) and found[5][:3] == ("notcom", "/en/", None)
    assert found[6][2:] == ("example.com/en/", "block")
    assert found[7][2:] == ("www.example.com/en/", "allow")
    assert found[8] == ("b.net", "/es/", "net/es/", "block")
    assert all(f[:3] == ("", "", None) for f in found[:3]) and {f[3] for f in found} == {
        "allow", "block"}


def arc(version, captures):
    """An ARC file of made-up captures (url, date, body)."""
    more = "200 - - 0 x.arc " if version == 2 else ""
    about = f"{version} 0 test\nfields\n".encode()
    parts = [f"filedesc://x.arc 0.0.0.0 20260101000000 text/plain {more}{len(about)}\n".encode()
             + about]
    parts += [f"\n{u} 1.2.3.4 {d} text/html {more}{len(b)}\n".encode() + b for u, d, b in captures]
    return b"".join(parts)


def test_arc_versions_become_warc_records(spark, tmp_path):
    http = b"HTTP/1.1 200 OK\r\nA: b\r\n\r\n"
    files = [("one.arc", arc(1, [("http://a/", "20200101000000", http + b"same\r\n\r\nWARC/1.0"),
                                 ("http://b/", "20210101000000", http)])),
             ("two.arc", arc(2, [("http://c/", "20220101000000", http + b"same\r\n\r\nWARC/1.0"),
                                 ("dns:d", "20220101", b"\xff\x00 raw")]))]
    arcs = spark.createDataFrame(files, "name string, content binary")
    archives.write_warcs(arcs, str(tmp_path / "warcs"))
    found = {r["url"]: r for r in archives.read_warcs(spark, str(tmp_path / "warcs")).collect()}
    assert {u: r["record_type"] for u, r in found.items()} == {
        "http://a/": "revisit", "http://b/": "response", "http://c/": "response",
        "dns:d": "resource"}
    assert found["http://a/"]["refers_to"] == found["http://c/"]["record_id"]
    sha1 = base64.b32encode(hashlib.sha1(b"same\r\n\r\nWARC/1.0").digest()).decode()
    assert found["http://a/"]["payload_digest"] == found["http://c/"]["payload_digest"] == sha1
    with pytest.raises(ValueError):
        list(archives.read_arc("cut", files[0][1][:-3]))


def test_rows_without_or_with_repeated_ids(spark):
    rows = [(None, "lost"), (5, "b b"), (5, "a a"), (5, "a a"), (6, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = sorted(tuple(r) for r in common.unique_documents(docs).collect())
    assert kept == [(5, "a a"), (6, None)]
    assert packing.pack_documents(docs, tokens.default_tokenizer()).count() == 5
    assert sharding.shard_documents(docs, tokens.default_tokenizer()).count() == 5
    assert quality.judge(docs).count() == 5


def test_empty_tables_give_empty_results(spark, docs, tmp_path):
    none = docs.limit(0)
    items = spark.createDataFrame([], "item_id string, text string")
    model = toxicity.fit(none, none.selectExpr("doc_id", "0 AS toxic"))
    pages = spark.createDataFrame([], "page_id long, url string")
    results = [packing.pack_documents(none, tokens.default_tokenizer()),
               sharding.shard_documents(none, tokens.default_tokenizer()), quality.judge(none), toxicity.score(none, model),
               near_duplicates.group_documents(none), passages.remove_repeats(none),
               contamination.find_benchmark_text(none, items), url_filter.judge_urls(pages)]
    token_files.write_token_files(none, tokens.default_tokenizer(), str(tmp_path / "f"))
    results.append(token_files.scan_token_files(spark, str(tmp_path / "f")))
    assert [r.count() for r in results] == [0] * len(results)
