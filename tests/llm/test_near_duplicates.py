import random

import numpy as np

from attrition.llm.near_duplicates import least_matches, near_duplicates, set_links
from tests.llm.texts import frame, prose


def brute_force(texts, threshold=0.8):
    """Class and number of links of each text by comparing all pairs of run sets."""
    sets = []
    for t in texts:
        w = (t or "").encode().split()
        sets.append({tuple(w[j : j + 5]) for j in range(max(1, len(w) - 4))} if w else set())
    classes, links = list(range(len(texts))), [0] * len(texts)
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and len(a & sets[j]) >= threshold * len(a | sets[j]):
                links[i] += 1
                links[j] += 1
                old, new = max(classes[i], classes[j]), min(classes[i], classes[j])
                classes = [new if c == old else c for c in classes]
    return {i: (c, n) for i, (c, n) in enumerate(zip(classes, links))}


def found(df):
    return {r["doc_id"]: (r["class_id"], r["n_links"]) for r in df.collect()}


def near_copies(base, n, seed=5):
    rng = random.Random(seed)
    for k in range(n):
        copy = list(base)
        for _ in range(rng.randint(0, 4)):
            copy[rng.randrange(len(copy))] = f"new{k}"
        yield " ".join(copy)


def test_odd_texts_chains_and_copies(spark):
    base = prose(1, 120)
    texts = [None, "", " \n ", "one", "one", "one two three", *near_copies(base, 25), " ".join(base[20:]), " ".join(prose(2, 5000)), "é " * 40]
    texts += [" ".join(prose(3, 5000)[: 4900 + k]) for k in range(3)]
    docs = frame(spark, texts, class_id="x", n_links="y")
    assert found(near_duplicates(docs)) == brute_force(texts)


def test_texts_that_share_a_key_keep_their_links(spark):
    a, b = (" ".join(prose(s, 60)) for s in (1, 2))
    rows = [(1, a), (1, b), (2, a), (3, b), (4, a + " end"), (5, b + " end")]
    got = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, got)) == [(1, 1, 2), (1, 1, 2), (2, 1, 2), (3, 1, 2), (4, 1, 2), (5, 1, 2)]


def test_hot_group_is_split_and_complete(spark, monkeypatch):
    from attrition.llm import near_duplicates as module

    monkeypatch.setattr(module, "SKETCH_BLOCK", 20)
    monkeypatch.setattr(module, "SET_BLOCK", 15)
    texts = [*near_copies(prose(7, 100), 80), *(" ".join(prose(s, 60)) for s in range(100, 180))]
    assert found(near_duplicates(frame(spark, texts))) == brute_force(texts)


def test_empty_table(spark):
    assert near_duplicates(frame(spark, [])).collect() == []


def test_pruning_keeps_likely_pairs_and_drops_unlikely_ones():
    least = least_matches(0.8)
    assert all(a <= b for a, b in zip(least, least[1:]))
    assert least[-1] < 0.8 * 128 and least[-1] > 0.4 * 128


def test_links_at_the_threshold():
    # 8 of 10 runs in common is exactly 0.8
    sets = [np.arange(9, dtype=np.uint64), np.r_[np.arange(8), 90].astype(np.uint64), np.arange(1, 9, dtype=np.uint64)]
    linked = set_links(sets, np.zeros(3, int), 0.8)
    assert linked.tolist() == [[False, True, True], [True, False, False], [True, False, False]]
