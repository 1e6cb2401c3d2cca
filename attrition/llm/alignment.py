"""Alignment of two tokenizers' tokens over the same text.

Both token sequences are laid over the bytes of the text.  An as-of join finds, for the start of
each token, the other side's token that covers it; done in both directions this gives every pair
of tokens that overlap.  Where two overlapping tokens end at the same byte, a group ends: the
smallest pieces of text that both sides spell with whole tokens.

Counting how often two ids end together needs no shuffle of tokens: one id's bytes must then end
with the other's, so the vocabularies bound the number of pairs, and every task counts into that
fixed list.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import sha256

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from attrition.llm.byte_pairs import ByteEncoder, token_bytes
from attrition.llm.token_counts import FILE as PIECES
from attrition.llm.token_counts import SPACE
from attrition.session import materialize
from attrition.sources.tables import read_table

#: Characters of text that are aligned at once; a longer text is aligned alone.
CHUNK = 1_000_000


def piece_bytes(library: SentencePieceProcessor) -> list[bytes]:
    """The bytes that each id of the piece vocabulary stands for."""
    ids = range(library.get_piece_size())
    pieces = library.id_to_piece(list(ids))
    return [bytes([int(p[3:5], 16)]) if library.is_byte(i) else p.replace(SPACE, " ").encode() for i, p in zip(ids, pieces)]


def ending_pairs(left: list[bytes], right: list[bytes]) -> np.ndarray:
    """Sorted codes (left id * 2**32 + right id) of all pairs of which one's bytes end with the other's."""
    codes = set()
    for longer, shorter, code in ((left, right, lambda a, b: a << 32 | b), (right, left, lambda b, a: a << 32 | b)):
        ids: dict[bytes, list[int]] = {}
        for i, token in enumerate(shorter):
            ids.setdefault(token, []).append(i)
        for i, token in enumerate(longer):
            codes.update(code(i, j) for k in range(len(token)) for j in ids.get(token[k:], ()))
    return np.array(sorted(codes), np.int64)


@dataclass
class Tokens:
    """The tokens of several texts: text number, id, and first and last byte counted over all texts."""

    text: np.ndarray
    ids: np.ndarray
    start: np.ndarray
    end: np.ndarray

    @classmethod
    def of(cls, ids: list[np.ndarray], sizes: np.ndarray) -> Tokens:
        flat = np.concatenate(ids).astype(np.int64) if ids else np.zeros(0, np.int64)
        end = np.cumsum(sizes[flat])
        return cls(np.repeat(np.arange(len(ids)), [len(i) for i in ids]), flat, end - sizes[flat], end)


def overlaps(a: Tokens, b: Tokens) -> pd.DataFrame:
    """Positions (a, b) of all pairs of tokens of one text that share bytes, in order."""

    def covering(own: Tokens, other: Tokens, names: list[str]) -> pd.DataFrame:
        starts = pd.DataFrame({"at": own.start, "text": own.text, names[0]: np.arange(len(own.ids))})
        others = pd.DataFrame({"at": other.start, "text": other.text, names[1]: np.arange(len(other.ids))})
        return pd.merge_asof(starts, others, on="at", by="text")[["a", "b"]]

    at_a, at_b = covering(a, b, ["a", "b"]), covering(b, a, ["b", "a"])
    at_b = at_b[a.start[at_b["a"]] != b.start]  # tokens that start together are found by both
    code = np.concatenate([p["a"].to_numpy(np.int64) << 32 | p["b"].to_numpy(np.int64) for p in (at_a, at_b)])
    code.sort(kind="stable")  # merges two sorted runs
    return pd.DataFrame({"a": code >> 32, "b": code & 0xFFFFFFFF})


class Aligner:
    """Aligns texts tokenized by the byte-level vocabulary (a) and by the piece vocabulary (b)."""

    def __init__(self, folder: str | None = None):
        self.encoder = ByteEncoder(folder)
        self.encoder.library.encode_special_tokens = True  # their strings in a text are plain text
        self.pieces = SentencePieceProcessor(model_file=os.path.join(folder or os.environ["TOKENIZER_DIR"], PIECES))
        self.a_bytes, self.b_bytes = token_bytes(folder), piece_bytes(self.pieces)
        self.a_sizes = np.array([len(t) for t in self.a_bytes], np.int64)
        self.b_sizes = np.array([len(t) for t in self.b_bytes], np.int64)
        self.a_table, self.b_table = np.array(self.a_bytes, object), np.array(self.b_bytes, object)
        self.a_names = self._names(len(self.a_bytes), "|")
        self.b_names = self._names(len(self.b_bytes), ";")

    @staticmethod
    def _names(n: int, end: str) -> np.ndarray:
        """Decimal ids followed by a comma (row 0) or, at the end of a group, by ``end`` (row 1)."""
        return np.array([[f"{i}{mark}" for i in range(n)] for mark in (",", end)], object)

    def tokens(self, texts: list[str]) -> tuple[Tokens, Tokens]:
        """Both sides' tokens; none for empty texts and where a side doesn't spell a space and the text."""
        a = [np.frombuffer(self.encoder.encode(f" {t}") if t else b"", "<u4") for t in texts]
        b = [np.array(ids, np.int64) for ids in self.pieces.encode(texts, num_threads=1)]
        for k, text in enumerate(texts):
            whole = f" {text}".encode()
            spelled = text and all(b"".join(table[ids].tolist()) == whole for table, ids in ((self.a_table, a[k]), (self.b_table, b[k])))
            if not spelled:
                a[k], b[k] = a[k][:0], b[k][:0]
        return Tokens.of(a, self.a_sizes), Tokens.of(b, self.b_sizes)

    def groups(self, a: Tokens, b: Tokens) -> pd.DataFrame:
        """Positions (a, b) of the last tokens of every group."""
        pairs = overlaps(a, b)
        return pairs[a.end[pairs["a"]] == b.end[pairs["b"]]].reset_index(drop=True)

    def spelled(self, a: Tokens, b: Tokens, ends: pd.DataFrame, texts: int) -> list[str]:
        """Per text its groups as ``a1,a2|b1;a3|b2,b3``."""
        a_ends, b_ends = np.zeros(len(a.ids), np.int64), np.zeros(len(b.ids), np.int64)
        a_ends[ends["a"]], b_ends[ends["b"]] = 1, 1
        # a token stands behind the other side's tokens of earlier groups; b's also behind a's of its own
        done_a, done_b = np.append(ends["a"] + 1, 0), np.append(ends["b"] + 1, 0)
        a_group, b_group = np.cumsum(a_ends) - a_ends, np.cumsum(b_ends) - b_ends
        parts = np.empty(len(a.ids) + len(b.ids), object)
        parts[np.arange(len(a.ids)) + done_b[a_group - 1]] = self.a_names[a_ends, a.ids]
        parts[np.arange(len(b.ids)) + done_a[b_group]] = self.b_names[b_ends, b.ids]
        sizes = np.bincount(a.text, minlength=texts) + np.bincount(b.text, minlength=texts)
        cuts = np.append(0, np.cumsum(sizes))
        return ["".join(parts[i:j])[:-1] for i, j in zip(cuts, cuts[1:])]


def _chunks(texts: list[str]) -> Iterator[slice]:
    start, held = 0, 0
    for k, text in enumerate(texts):
        if held and held + len(text) > CHUNK:
            yield slice(start, k)
            start, held = k, 0
        held += len(text)
    if texts:
        yield slice(start, len(texts))


ALIGNED = "n_a long, n_b long, n_groups long, groups string, links binary"


def aligned(rows: DataFrame, key: str, text: str, tokenizer_dir: str | None = None, digest: bool = False) -> DataFrame:
    """Per row ``key``, both sides' token counts, the groups, and the linked id pairs as ``links``.

    ``links`` holds little-endian 32-bit places in ``ending_pairs``.  With ``digest`` the groups are
    given as their SHA-256 digest.  Null and empty texts, and texts that a side doesn't spell byte
    by byte, have no tokens.  Repeated rows and null keys are kept; other columns are left out.
    """
    slim = rows.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"))

    def align(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        aligner = Aligner(tokenizer_dir)
        pairs = ending_pairs(aligner.a_bytes, aligner.b_bytes)
        for batch in batches:
            for part in _chunks(batch["text"].tolist()):
                own = batch.iloc[part]
                a, b = aligner.tokens(own["text"].tolist())
                ends = aligner.groups(a, b)
                spelled = aligner.spelled(a, b, ends, len(own))
                links = np.searchsorted(pairs, a.ids[ends["a"]] << 32 | b.ids[ends["b"]]).astype("<i4")
                counts = np.bincount(a.text[ends["a"]], minlength=len(own))
                cuts = np.append(0, np.cumsum(counts))
                yield pd.DataFrame({
                    "key": own["key"],
                    "n_a": np.bincount(a.text, minlength=len(own)),
                    "n_b": np.bincount(b.text, minlength=len(own)),
                    "n_groups": counts,
                    "groups": [sha256(s.encode()).hexdigest() if s and digest else s for s in spelled],
                    "links": [links[i:j].tobytes() for i, j in zip(cuts, cuts[1:])],
                })

    kind = slim.schema["key"].dataType.simpleString()
    return slim.mapInPandas(align, f"key {kind}, {ALIGNED}").withColumnRenamed("key", key)


def pair_counts(links: DataFrame) -> DataFrame:
    """How many links of the corpus join each id pair: ``pair`` (its place in ``ending_pairs``) and ``n``."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(0, np.int64)
        for batch in batches:
            found = np.bincount(np.frombuffer(b"".join(batch["links"]), "<i4"))
            if len(found) > len(total):
                total, found = found, total
            total[: len(found)] += found
        pair = np.flatnonzero(total)
        yield pd.DataFrame({"pair": pair, "n": total[pair]})

    return links.select("links").mapInPandas(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))


def with_link_counts(rows: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Adds ``n_best`` and ``count_sum`` to aligned rows, from the counts of all their links.

    The counts, one per possible pair at most, whatever the size of the corpus, are sent to every task.
    """
    aligner = Aligner(tokenizer_dir)
    pairs = ending_pairs(aligner.a_bytes, aligner.b_bytes)
    n = np.zeros(len(pairs), np.int64)
    counts = pair_counts(rows).toPandas()
    n[counts["pair"]] = counts["n"]
    highest = np.zeros(len(aligner.b_bytes), np.int64)
    np.maximum.at(highest, pairs & 0xFFFFFFFF, n)
    sent = rows.sparkSession.sparkContext.broadcast((n, n == highest[pairs & 0xFFFFFFFF]))

    @F.pandas_udf("n_best long, count_sum long")
    def weigh(links: pd.Series) -> pd.DataFrame:
        count, best = sent.value
        places = [np.frombuffer(x, "<i4") for x in links]
        return pd.DataFrame({"n_best": [int(best[p].sum()) for p in places], "count_sum": [int(count[p].sum()) for p in places]})

    return rows.withColumn("_weighed", weigh("links")).select(*rows.columns, "_weighed.*")


def aligned_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of two vocabularies align in every document, and how usual its links are in the corpus."""
    docs = read_table(spark, tables_dir, "documents")
    rows = with_link_counts(materialize(aligned(docs, "doc_id", "text", digest=True)))
    return rows.select(
        "doc_id", "n_a", "n_b", "n_groups", F.col("n_groups").alias("n_links"), "n_best", "count_sum", F.col("groups").alias("groups_sha256")
    )
