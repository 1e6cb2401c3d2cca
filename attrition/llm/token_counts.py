"""Token counts of texts of any length.

A huge text is encoded in overlapping chunks of bounded size.  Two neighbouring chunks are
spliced inside their overlap, at a place where both end a token and that no entry of the
vocabulary can span; the tokens on either side are then those of the whole text.  An overlap
without such a place, as in a long run of dashes, is widened until it holds one, and only there.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType
from sentencepiece import SentencePieceProcessor

from attrition.sources.tables import read_table

FILE = "piece_bpe_32k.model"
CHUNK = 16_000
OVERLAP = 200
TOKEN_LIMIT = 4096
#: How the vocabulary spells a space.
SPACE = "▁"


class TokenCounter:
    """Counts tokens without begin and end tokens, as the library does for the whole text."""

    def __init__(self, folder: str | None = None, chunk: int = CHUNK, overlap: int = OVERLAP):
        self.library = SentencePieceProcessor(model_file=os.path.join(folder or os.environ["TOKENIZER_DIR"], FILE))
        self.chunk, self.overlap = chunk, overlap
        ids = range(self.library.get_piece_size())
        pieces = [self.library.id_to_piece(i).replace(SPACE, " ") for i in ids]
        self.sizes = np.array([1 if self.library.is_byte(i) else len(p.encode()) for i, p in zip(ids, pieces)])
        self.spanned = {p[k : k + 2] for i, p in zip(ids, pieces) if not self.library.is_byte(i) for k in range(len(p) - 1)}

    def _ends(self, text: str) -> np.ndarray:
        """Byte offsets in ``text`` at which its tokens end; the library puts a space before it."""
        return np.cumsum(self.sizes[self.library.encode(text)]) - 1

    def count(self, text: str | None) -> int:
        if not text:
            return 0
        if len(text) <= self.chunk + self.overlap:
            return len(self.library.encode(text))
        text = text.replace(SPACE, " ")
        total, start, stop, first = 0, 0, self.chunk + self.overlap, 0
        ends = self._ends(text[:stop])
        while stop < len(text):
            # the next chunk begins inside this one, whose first ``first`` tokens belong to the one before
            after = stop - self.overlap
            following = self._ends(text[after : stop + self.chunk])
            while (splice := self._splice(text, start, after, stop, ends, following)) is None and stop < len(text):
                stop = min(len(text), 2 * stop - after)
                ends, following = self._ends(text[start:stop]), self._ends(text[after : stop + self.chunk])
            if splice is None:
                break
            total += splice[0] - first
            start, stop, ends, first = after, stop + self.chunk, following, splice[1]
        return total + len(ends) - first

    def _splice(self, text: str, start: int, after: int, stop: int, left: np.ndarray, right: np.ndarray) -> tuple[int, int] | None:
        """Tokens of the left and of the right chunk before their first common boundary that nothing can span."""
        skipped, at = len(text[start:after].encode()), 0
        for place in range(after + 1, stop):
            at += len(text[place - 1].encode())
            if text[place - 1 : place + 1] not in self.spanned:
                a, b = np.searchsorted(left, skipped + at), np.searchsorted(right, at)
                if a < len(left) and b < len(right) and left[a] == skipped + at and right[b] == at:
                    return int(a) + 1, int(b) + 1
        return None


def token_count(text: Column, tokenizer_dir: str | None = None) -> Column:
    """Tokens of each text; none for null and empty texts.  Repeated rows count alike, an empty table stays empty."""

    @F.pandas_udf(LongType())
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = TokenCounter(tokenizer_dir)
        for texts in batches:
            yield pd.Series([counter.count(t) for t in texts], dtype="int64")

    return count(F.coalesce(text, F.lit("")))


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size in bytes and tokens of every document, and whether it exceeds a context of 4,096 tokens."""
    size = F.octet_length(F.coalesce("text", F.lit(""))).cast("long")
    docs = read_table(spark, tables_dir, "documents").select("doc_id", size.alias("n_bytes"), token_count(F.col("text")).alias("n_tokens"))
    return docs.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)
