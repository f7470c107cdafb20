"""Near-duplicate groups against sets compared pair by pair."""

from __future__ import annotations

import random
import re

import numpy as np

from cardpulse.llm import near_duplicates, sketches


def shingles(text, k):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if len(words) < k:
        return {tuple(words)} if words else set()
    return {tuple(words[i : i + k]) for i in range(len(words) - k + 1)}


def plain_groups(texts, k, percent):
    sets = {i: shingles(t, k) for i, t in texts.items()}
    group = {i: i for i in texts}
    for a in texts:
        for b in texts:
            both = len(sets[a] & sets[b])
            if a < b and both and both * 100 >= percent * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    return group


def edited(words, changes, rng):
    words = list(words)
    for _ in range(changes):
        words[rng.randrange(len(words))] = f"new{rng.randrange(10**6)}"
    return " ".join(words)


def test_groups_of_near_copies_equal_plain_comparison(spark):
    rng = random.Random(5)
    texts = {}
    for group in range(4):  # many copies of one text, some only similar to some others
        words = [f"w{rng.randrange(3000)}" for _ in range(120)]
        for _ in range(40):
            texts[len(texts)] = edited(words, rng.randrange(9), rng)
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    for k, percent in ((3, 85), (5, 80)):
        got = near_duplicates.near_duplicates(docs, words_each=k, percent=percent).collect()
        assert {r["doc_id"]: r["component_id"] for r in got} == plain_groups(texts, k, percent)
        assert all(r["n_shingles"] == len(shingles(texts[r["doc_id"]], k)) for r in got)


def test_sketches_agree_as_often_as_sets_do():
    rng = np.random.default_rng(3)
    shared, own = rng.integers(0, 2**63, (2, 4000), dtype=np.uint64)
    sets = [np.concatenate([shared[:3000], part]) for part in (own[:1000], own[1000:2000])]
    counts = np.array([4000, 4000, 1, 0])
    sketch = sketches.fast_similarity_sketch(np.concatenate([*sets, shared[:1]]), counts, 512)
    assert abs((sketch[0] == sketch[1]).mean() - 0.6) < 0.08
    assert (sketch[2] != sketches.EMPTY).all() and (sketch[3] == sketches.EMPTY).all()


def test_odd_rows(odd_docs, no_docs):
    rows = near_duplicates.near_duplicates(odd_docs).collect()
    kept = {r["doc_id"]: r["kept"] for r in rows}
    assert len(rows) == odd_docs.count() and kept[5] and not kept[6]
    assert all(kept[i] for i in (0, 1, 2, 3, 4, 7, 8, 9, None))
    left = [r["doc_id"] for r in near_duplicates.keep_one_each(odd_docs).collect()]
    assert sorted(left, key=str) == [0, 1, 2, 3, 4, 5, 7, 8, 9, None]
    assert near_duplicates.near_duplicates(no_docs).isEmpty()


def test_copies_without_an_id(spark):
    texts = {c: " ".join(f"{c}{i}" for i in range(30)) for c in "abc"}
    rows = [(1, texts["a"]), (None, texts["a"]), (None, texts["b"]), (None, texts["b"]), (None, texts["b"].upper())]
    rows += [(2, texts["c"]), (None, None), (None, None), (None, " "), (None, " ")]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    kept = [tuple(r) for r in near_duplicates.keep_one_each(frame).collect()]
    assert [r for r in kept if r[0]] in ([rows[0], rows[5]], [rows[5], rows[0]])
    others = [text for i, text in kept if i is None]
    assert len(others) == 5 and others.count(None) == others.count(" ") == 2
    assert {text.lower() for text in others if text and text.strip()} == {texts["b"]}
    judged = near_duplicates.near_duplicates(frame).filter("doc_id is null and component_id = 1")
    assert [r["kept"] for r in judged.collect()] == [False]
