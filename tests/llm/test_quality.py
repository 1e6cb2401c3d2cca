import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from attrition.llm.quality_lines import documents_by_quality, fit_field, fit_quality, marginals, quality_score, score_text
from attrition.llm.quality_rules import STATS, documents_by_rules, fit_votes, judge_quality, text_stats
from attrition.sources.tables import read_table
from tests.llm.texts import frame, prose


def test_statistics_by_brute_force(spark, odd):
    texts = [r["text"] for r in read_table(spark, odd, "documents").select("text").collect()]
    for text in [*texts[:300], None, "", "a b c a b c", "a a a a", "x\n x\nx\n\n\n", "é\x0b\x1cü | # a"]:
        got, t = dict(zip(STATS, text_stats(text))), text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", t)
        windows = [tuple(words[k : k + 3]) for k in range(len(words) - 2)]
        times = Counter(windows)
        covered = {k + j for k, w in enumerate(windows) if times[w] > 1 for j in range(3)}
        lines = [x for x in t.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        want = (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in t), sum(x in lines[:k] for k, x in enumerate(lines)), len(covered))
        assert tuple(got[x] for x in STATS[:5]) == want, t[:80]


def test_hard_limits_on_stored_documents(spark, odd):
    failed = Counter()
    for doc_id, text in read_table(spark, odd, "documents").select("doc_id", "text").collect():
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = [tuple(words[k : k + 3]) for k in range(len(words) - 2)]
        times = Counter(windows)
        covered = {k + j for k, w in enumerate(windows) if times[w] > 1 for j in range(3)}
        failed[doc_id, len(words), len(words) < 50 or 100 * len(covered) > 50 * len(words)] += 1
    rows = documents_by_rules(spark, odd).collect()
    assert Counter((r["doc_id"], r["n_words"], r["base_failed"]) for r in rows) == failed
    assert not any(r["kept"] and r["base_failed"] for r in rows) and any(r["kept"] for r in rows)


def test_votes_of_independent_rules():
    rng = np.random.default_rng(1)
    good = rng.random(5000) < 0.8
    votes = np.where(rng.random((5000, 5)) < 0.97, good[:, None], ~good[:, None]).astype(int)
    votes[rng.random(votes.shape) < 0.2] = -1
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    posterior, accuracy = fit_votes(patterns, counts.astype(float))
    told = dict(zip(map(tuple, patterns), posterior >= 0.5))
    assert np.mean([told[tuple(v)] == g for v, g in zip(votes, good)]) > 0.98
    assert np.abs(accuracy - 0.97).max() < 0.05


def test_a_rule_that_often_errs_counts_little():
    rng = np.random.default_rng(1)
    good = rng.random(5000) < 0.8
    votes = np.where(rng.random((5000, 5)) < 0.9, good[:, None], ~good[:, None]).astype(int)
    votes[:, 4] = good & (rng.random(5000) < 0.6)  # says bad of two in five clean texts
    votes[rng.random(votes.shape) < 0.2] = -1
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    posterior, accuracy = fit_votes(patterns, counts.astype(float))
    told = dict(zip(map(tuple, patterns), posterior >= 0.5))
    assert np.mean([told[tuple(v)] for v, g in zip(votes, good) if g]) > 0.97
    assert accuracy[4] < 0.75 < accuracy[:4].min()


def test_rules_keep_unparted_scripts_and_some_repetition(spark):
    clean = [" ".join(prose(s, 80)) for s in range(30)]
    junk = [" ".join(w.upper() + "!!" for w in prose(s, 80)) for s in range(6)]
    thai = " ".join("ภาษาไทยไม่เว้นวรรคระหว่างคำ" + chr(0x0E01 + k) for k in range(30))
    japanese = " ".join("日本語の文章は単語の間に空白を入れません" + chr(0x4E00 + k) for k in range(30))
    refrain = " ".join(prose(99, 100) + prose(99, 30))
    got = {r["doc_id"]: r["good"] for r in judge_quality(frame(spark, [*clean, *junk, thai, japanese, refrain])).collect()}
    assert [got[i] for i in range(39)] == [True] * 30 + [False] * 6 + [True] * 3


def test_rules_keep_clean_text_also_in_a_clean_corpus(spark):
    clean = [" ".join(prose(s, 80)) for s in range(30)]
    junk = [" ".join(f"{w} |" for w in prose(1, 80)), " ".join(w.upper() + "!!" for w in prose(2, 80)), "spam " * 90]
    odd = [None, "", "\n"]
    got = {r["doc_id"]: r["good"] for r in judge_quality(frame(spark, clean + junk + odd, n_words="clash")).collect()}
    assert [got[i] for i in range(36)] == [True] * 30 + [False] * 6
    assert judge_quality(frame(spark, clean)).filter("not good").isEmpty()
    assert judge_quality(frame(spark, [])).collect() == []


def test_marginals_by_enumeration():
    rng = np.random.default_rng(2)
    score, step = rng.normal(size=(1, 4)), rng.normal(size=(2, 2))
    weight = {}
    for code in range(16):
        y = [code >> k & 1 for k in range(4)]
        weight[tuple(y)] = np.exp(sum(score[0, k] * y[k] for k in range(4)) + sum(step[a, b] for a, b in zip(y, y[1:])))
    total = sum(weight.values())
    label, pairs = marginals(score, step, np.array([4]))
    assert np.allclose(label[0, :, 1], [sum(w for y, w in weight.items() if y[k]) / total for k in range(4)])
    assert np.isclose(pairs[0, 1], sum(w * sum((a, b) == (0, 1) for a, b in zip(y, y[1:])) for y, w in weight.items()) / total)
    padded, _ = marginals(np.c_[score, [[9.0, -9.0]]], step, np.array([4]))
    assert np.allclose(padded[0, :4], label[0])


def test_held_out_accuracy(spark, sf001):
    got = documents_by_quality(spark, sf001).join(read_table(spark, sf001, "labels"), "doc_id").filter("held_out")
    right = got.agg(F.avg((F.col("predicted") == F.col("quality")).cast("double"))).first()[0]
    assert right > 0.95


def test_scores_of_odd_texts(spark):
    docs = frame(spark, ["a b c.\nd e f.", "x | y |", None, "", "\n \n", "w " * 50_000])
    labels = spark.createDataFrame([(0, 1), (1, 0), (2, 0), (9, None)], "doc_id long, quality int")
    model = fit_quality(docs, labels)
    scores = [r["s"] for r in docs.select(quality_score(F.col("text"), model).alias("s")).collect()]
    assert len(scores) == 6 and all(0 <= s <= 1 for s in scores)
    assert 0 < score_text(None, model) == score_text(" \n", model) < 0.5  # the only labelled one is bad
    good = fit_quality(docs, labels.union(spark.createDataFrame([(3, 1), (4, 1)], labels.schema)))
    assert score_text(None, good) > 0.5
    assert fit_quality(docs, labels.filter("quality = 1")) is None


def test_field_learns_from_neighbours():
    chains = [np.array([[x, 1.0] for x in row]) for row in ([1, 1, 0, 1], [0, 0, 1, 0], [1, 1, 1], [0, 0])]
    model = fit_field(chains, np.array([1, 0, 1, 0]))
    assert model["step"][0, 0] + model["step"][1, 1] > model["step"][0, 1] + model["step"][1, 0]


def test_fit_sees_junk_late_in_a_document(spark):
    clean = ["\n".join(" ".join(prose(100 * s + k, 8)) for k in range(45)) for s in range(12)]
    texts = clean[:6] + [x + "\n$$ ## || %%" * 60 for x in clean[6:]]
    labels = spark.createDataFrame([(k, int(k < 6)) for k in range(12)], "doc_id long, quality int")
    model = fit_quality(frame(spark, texts), labels)
    assert [score_text(x, model) > 0.5 for x in texts] == [True] * 6 + [False] * 6
