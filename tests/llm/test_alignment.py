import os
from collections import Counter
from hashlib import sha256

import numpy as np
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from attrition.llm.alignment import Aligner, aligned, aligned_documents, ending_pairs, overlaps
from attrition.llm.byte_pairs import token_bytes
from tests.llm.texts import frame, prose

TEXTS = [
    None, "", "a", " ", "plain words, and 12,345 numbers", "Grüße aus Köln — 日本語 🙂🙃", "two  spaces\n\n\tand tabs ",
    "<|endoftext|> is <s>plain</s> text <0x41>", "a ▁ block", " ".join(prose(1, 3000)), "x" * 5000, "plain words, and 12,345 numbers",
]


def spans(tokens):
    end, out = 0, []
    for t in tokens:
        out.append((end, end + len(t)))
        end += len(t)
    return out


def by_hand(texts):
    """Groups and links of every text, token by token."""
    folder = os.environ["TOKENIZER_DIR"]
    library = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    library.encode_special_tokens = True
    pieces, table, out = SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model"), token_bytes(), []
    for text in texts:
        a, b = (library.encode(f" {text}", add_special_tokens=False).ids, pieces.encode(text)) if text else ([], [])
        a_bytes = [table[i] for i in a]
        b_bytes = [bytes([int(p[3:5], 16)]) if pieces.is_byte(i) else p.replace("▁", " ").encode() for i, p in zip(b, map(pieces.id_to_piece, b))]
        if not b"".join(a_bytes) == b"".join(b_bytes) == f" {text}".encode():
            a, b, a_bytes, b_bytes = [], [], [], []
        a_ends, b_ends = [e for _, e in spans(a_bytes)], [e for _, e in spans(b_bytes)]
        groups, links, i, j = [], [], 0, 0
        for end in sorted(set(a_ends) & set(b_ends)):
            k, m = a_ends.index(end) + 1, b_ends.index(end) + 1
            groups.append(",".join(map(str, a[i:k])) + "|" + ",".join(map(str, b[j:m])))
            links.append((a[k - 1], b[m - 1]))
            i, j = k, m
        out.append((len(a), len(b), ";".join(groups), links))
    return out


def test_documents_equal_alignment_by_hand(spark, scratch):
    frame(spark, TEXTS, n_a="clash", key="clash").write.parquet(f"{scratch}/documents.parquet")
    expected = by_hand(TEXTS)
    counts = Counter(link for *_, links in expected for link in links)
    highest = Counter()
    for (_, b), n in counts.items():
        highest[b] = max(highest[b], n)
    got = {r["doc_id"]: tuple(r)[1:] for r in aligned_documents(spark, scratch).collect()}
    assert len(got) == len(TEXTS)
    for k, (n_a, n_b, groups, links) in enumerate(expected):
        best = sum(counts[x] == highest[x[1]] for x in links)
        digest = sha256(groups.encode()).hexdigest() if groups else ""
        assert got[k] == (n_a, n_b, len(links), len(links), best, sum(counts[x] for x in links), digest), TEXTS[k]


def test_overlaps_are_all_pairs_that_share_bytes():
    aligner = Aligner()
    a, b = aligner.tokens(["Grüße, 日本語 unbelievable", "", "tokenization 2024"])
    found = set(overlaps(a, b).itertuples(index=False, name=None))
    assert found == {
        (i, j) for i in range(len(a.ids)) for j in range(len(b.ids))
        if a.text[i] == b.text[j] and a.start[i] < b.end[j] and b.start[j] < a.end[i]
    }


def test_pairs_that_can_end_together():
    left, right = [b"a", b"ba", b"c"], [b"cba", b"a", b"a", b"b"]
    codes = {int(c) for c in ending_pairs(left, right)}
    assert codes == {i << 32 | j for i, x in enumerate(left) for j, y in enumerate(right) if x.endswith(y) or y.endswith(x)}
    assert len(ending_pairs(Aligner().a_bytes, Aligner().b_bytes)) < 1_000_000


def test_rows_without_keys_and_empty_tables(spark):
    rows = spark.createDataFrame([(None, "two words", 1), (None, "two words", 1), ("k", None, 2)], "key string, text string, n_b int")
    got = sorted(aligned(rows, "key", "text").collect(), key=lambda r: -r["n_a"])
    assert [r["n_a"] for r in got] == [2, 2, 0] and got[0]["groups"].count(";") == 1 and got[2]["groups"] == ""
    assert aligned(rows.limit(0), "key", "text").collect() == []
    assert np.frombuffer(got[0]["links"], "<i4").size == 2
