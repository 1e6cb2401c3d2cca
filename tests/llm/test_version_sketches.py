import hashlib
import re

import pytest

from attrition.llm.version_sketches import compare_with_edits, differences, differing_digests
from tests.llm.texts import frame, prose


def test_differences_are_recovered_at_any_size(spark):
    sets = [([], []), ([1], [1]), ([1, 2], [2, 3]), (list(range(5)), []), (list(range(40)), list(range(30, 90))), (list(range(3000)), list(range(2, 3000)))]
    pairs = spark.createDataFrame([(k, a, b) for k, (a, b) in enumerate(sets)], "k long, first array<long>, second array<long>")
    got = {r["k"]: (r["only_first"], r["only_second"]) for r in differences(pairs, ["k"]).collect()}
    want = {k: (len(set(a) - set(b)), len(set(b) - set(a))) for k, (a, b) in enumerate(sets)}
    assert got == {k: v for k, v in want.items() if v != (0, 0)}
    digests = {r["k"]: (set(r["only_first"]), set(r["only_second"])) for r in differing_digests(pairs, ["k"]).collect()}
    assert digests == {k: (set(a) - set(b), set(b) - set(a)) for k, (a, b) in enumerate(sets) if set(a) != set(b)}


def paragraphs(text):
    return {p.rstrip(" ") for p in re.findall(r"(?:\S+[^\S\n]*){1,16}", text, re.ASCII)}


def likeness(a, b):
    return len(a & b) / len(a | b) if a | b else 1.0


def test_edits_and_neighbours(spark):
    texts = [" ".join(prose(s, 5 + 40 * s)) for s in range(8)] + [None, "", "é漢 x", " ".join(prose(3, 125)), "a\nb\nc\nd"]
    docs = frame(spark, texts, fingerprint="clash")
    got = {r["doc_id"]: r for r in compare_with_edits(docs.unionAll(docs.limit(3))).collect()}
    for k, text in enumerate(texts):
        text, after = text or "", texts[(k + 1) % len(texts)] or ""
        half = len(text) // 2
        edited = text[: len(text) - half] + after[:half]
        row = got[k]
        assert row["n_chars"] == len(text) and row["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
        assert row["near_edited"] == pytest.approx(likeness(paragraphs(text), paragraphs(edited)))
        assert row["near_next"] == pytest.approx(likeness(paragraphs(text), paragraphs(after)))
    assert got[3]["fingerprint"] == got[11]["fingerprint"] != got[4]["fingerprint"]
    assert compare_with_edits(frame(spark, [])).collect() == []
