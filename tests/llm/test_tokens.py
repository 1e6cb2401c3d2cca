import hashlib
import random
import zlib
from collections import Counter

import numpy as np
import pytest

from attrition.llm.byte_pairs import ByteEncoder, token_bytes
from attrition.llm.lexicon import Lexicon, compile_lexicon, encoded, share_lexicon
from attrition.llm.packing import best_fit, fillings, pack_documents, plan_packing
from attrition.llm.token_counts import TokenCounter, document_token_counts
from attrition.sources.tables import read_table
from tests.llm.texts import frame, prose

ODD = ["", " ", "a", " a", "a ", "a  b", "a\n b", "a \nb", "a\n \nb", "a <|endoftext|> b", "x\t y", "it's 'Sad", "漢字 é\u00a0ü  \n\n", "\u3000 x", "▁a ▁", "\0"]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(4)
    return ODD + ["".join(rng.choices("ab \n\t'.1é漢▁", k=rng.randint(1, 60))) for _ in range(2000)]


def test_ids_equal_the_librarys(texts):
    encoder, token = ByteEncoder(), token_bytes()
    for text in texts:
        want = encoder.library.encode(text, add_special_tokens=False).ids
        ids = np.frombuffer(encoder.encode(text), "<u4").tolist()
        assert ids == want, repr(text)
        assert b"".join(token[i] for i in ids).decode("utf-8", "replace") == encoder.library.decode(ids, skip_special_tokens=False)


def test_counts_do_not_depend_on_chunks(texts):
    whole, cut = TokenCounter(), TokenCounter(chunk=40, overlap=3)
    for text in [*texts, "a" * 2000, "ab" * 900, " " * 1500, " ".join(prose(1, 3000)), "漢字" * 700]:
        assert cut.count(text) == len(whole.library.encode(text)), repr(text[:60])
    assert whole.count(None) == 0


def test_a_long_run_does_not_swell_later_chunks():
    counter = TokenCounter(chunk=500, overlap=20)
    text = "-" * 4000 + " " + " ".join(prose(1, 8000))
    sizes, ends = [], counter._ends
    counter._ends = lambda piece: sizes.append(len(piece)) or ends(piece)
    assert counter.count(text) == len(counter.library.encode(text))
    assert max(sizes) < 4 * 4000 and sum(sizes) < 2 * len(text)


def test_counts_of_stored_documents(spark, odd):
    library = TokenCounter().library
    want = Counter()
    for doc_id, text in read_table(spark, odd, "documents").select("doc_id", "text").collect():
        n = len(library.encode(text or ""))
        want[doc_id, len((text or "").encode()), n, n > 4096] += 1
    assert Counter(map(tuple, document_token_counts(spark, odd).collect())) == want


def test_lexicon_knows_its_words_and_shares_endings():
    words = ["a", "ab", "abc", "bc", "xbc", "é", "tap", "taps", "top", "tops"]
    ids = {w.encode(): np.arange(k, 2 * k + 1, dtype="<u4").tobytes() for k, w in enumerate(words)}
    lexicon = Lexicon(compile_lexicon(ids))
    assert lexicon.look_up([*words, "", "b", "tapsx", "to"]) == [*ids.values(), None, None, None, None]
    assert len(lexicon.ends) < 1 + len({w[:k] for w in words for k in range(1, len(w) + 1)})
    assert Lexicon(compile_lexicon({})).look_up(["a", ""]) == [None, None]


def test_documents_encode_alike_with_any_lexicon(spark, odd):
    docs = read_table(spark, odd, "documents").select("doc_id", "text")
    library = ByteEncoder().library
    got = {r["doc_id"]: r for r in encoded(docs, share_lexicon(docs, 500)).collect()}
    for doc_id, text in docs.collect():
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert got[doc_id]["n_tokens"] == len(ids)
        assert got[doc_id]["ids_sha256"] == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        assert got[doc_id]["decoded_sha256"] == hashlib.sha256((text or "").encode()).hexdigest()


def test_packing_places_every_token_once(spark):
    texts = [None, "", "a", *(" ".join(prose(s, 3 + 11 * s)) for s in range(60))]
    rows = pack_documents(frame(spark, texts, length="clash"), capacity=128).toPandas()
    encoder = ByteEncoder()
    for doc_id, own in rows.sort_values("piece").groupby("doc_id"):
        ids = encoder.encode(texts[doc_id]) + b"\2\0\0\0"
        assert own["length"].sum() == len(ids) // 4 and (own["length"][1:] == 128).all()
        assert [zlib.crc32(ids[4 * s : 4 * (s + n)]) for s, n in zip(own["start"], own["length"])] == own["ids_crc32"].tolist()
    for _, own in rows.sort_values("offset").groupby("sequence_id"):
        assert own["offset"].tolist() == [0, *own["length"].cumsum()[:-1]] and own["length"].sum() <= 128
    assert rows["sequence_id"].nunique() == -(-rows["length"].sum() // 128)
    assert pack_documents(frame(spark, [])).collect() == []


def test_plans_use_all_pieces_and_beat_best_fit():
    rng = random.Random(1)
    better = 0
    for _ in range(30):
        counts = np.bincount(rng.choices(range(20, 60), k=25), minlength=101)
        plan, simple = plan_packing(counts, 100), best_fit(counts, 100)
        assert (sum(t * np.bincount(c, minlength=101) for t, c in plan) == counts).all()
        assert all(sum(c) <= 100 for _, c in plan)
        assert sum(t for t, _ in plan) <= sum(t for t, _ in simple)
        better += sum(t for t, _ in plan) < sum(t for t, _ in simple)
    assert better
    assert plan_packing(np.zeros(101, int), 100) == []


def test_search_goes_beyond_the_first_fillings():
    full = [
        (300, [43, 44, 48, 61, 63, 68, 69, 70, 72, 76, 76, 81, 103, 107, 109, 110]),
        (300, [43, 48, 48, 49, 52, 57, 57, 68, 70, 70, 72, 75, 76, 82, 82, 92, 105, 112, 114, 128]),
        (100, [14, 14, 16, 16, 17, 17, 18, 18, 23, 23, 24, 24, 24, 24, 28, 28, 32, 32, 32, 32, 33, 33, 39, 39]),
    ]
    for capacity, lengths in full:
        plan = plan_packing(np.bincount(lengths, minlength=capacity + 1), capacity)
        assert capacity * sum(times for times, _ in plan) == sum(lengths)


def test_fillings_are_all_undominated_sets():
    rng = random.Random(2)
    for _ in range(200):
        lengths = rng.choices(range(1, 20), k=8)
        want = set()
        for chosen in range(256):
            inside = sorted((x for k, x in enumerate(lengths) if chosen >> k & 1), reverse=True)
            outside = [x for k, x in enumerate(lengths) if not chosen >> k & 1]
            if sum(inside) <= 30 < sum(inside) + min(outside, default=31):
                want.add(tuple(inside))
        got = list(fillings(np.bincount(lengths, minlength=31), 30))
        assert len(got) == len(want) and set(got) == want
        assert [sum(x) for x in got] == sorted(map(sum, got), reverse=True)
