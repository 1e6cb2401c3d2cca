"""BPE encoding with a compiled word lexicon.

The most frequent words of a corpus become a minimal acyclic automaton whose transitions
carry numbers; along a word they add up to the word's place in a table of token ids.  Words
with equal endings share states.  Workers map the automaton from a file and walk it for many
words at once; words it lacks are merged exactly.  The lexicon only saves time: ids never
depend on what it holds.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pandas as pd
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from attrition.llm.byte_pairs import ByteEncoder, token_bytes
from attrition.session import checkpoint_root, materialize
from attrition.sources.tables import read_table

#: Words in the lexicon; the rest of the vocabulary is merged when met.
WORDS = 40_000


def compile_lexicon(ids: dict[bytes, bytes]) -> np.ndarray:
    """The automaton of ``ids`` (word -> ids as little-endian 32-bit integers) as one flat array.

    Built from sorted words: once the next word leaves a branch, the branch is replaced by an
    equal one built before.  Layout: five lengths, then transition keys (state * 256 + byte,
    sorted), their targets and numbers, whether a state ends a word, where the ids of each
    word start, and the ids.
    """
    words = sorted(w for w in ids if w)
    known: dict[tuple, int] = {}
    states: list[tuple[bool, tuple[tuple[int, int], ...]]] = []

    def close(node: list) -> int:
        frozen = (node[0], tuple(node[1]))
        if frozen not in known:
            known[frozen] = len(states)
            states.append(frozen)
        return known[frozen]

    path, last = [[False, []]], b""

    def shorten(depth: int) -> None:
        while len(path) > depth + 1:
            done = close(path.pop())
            path[-1][1].append((last[len(path) - 1], done))

    for word in words:
        shared = 0
        while shared < min(len(word), len(last)) and word[shared] == last[shared]:
            shared += 1
        shorten(shared)
        path.extend([False, []] for _ in word[shared:])
        path[-1][0], last = True, word
    shorten(0)
    root = close(path[0])

    below = np.zeros(len(states), np.int64)  # words that end in or below a state; targets are closed first
    keys, targets, numbers = [], [], []
    for state, (ends, moves) in enumerate(states):
        number = int(ends)
        for byte, target in moves:
            keys.append(state * 256 + byte)
            targets.append(target)
            numbers.append(number)
            number += below[target]
        below[state] = number
    flat = np.frombuffer(b"".join(ids[w] for w in words), "<u4").astype(np.int64)
    starts = np.cumsum([0, *(len(ids[w]) // 4 for w in words)])
    ends = np.array([s[0] for s in states], np.int64)
    return np.concatenate([[root, len(keys), len(ends), len(starts), len(flat)], keys, targets, numbers, ends, starts, flat]).astype("<i8")


class Lexicon:
    """A compiled lexicon, usually mapped from a file."""

    def __init__(self, flat: np.ndarray):
        self.root, *lengths = flat[:5].tolist()
        cuts = np.cumsum([5, lengths[0], lengths[0], lengths[0], *lengths[1:]])
        self.keys, self.targets, self.numbers, self.ends, self.starts, self.ids = (flat[a:b] for a, b in zip(cuts, cuts[1:]))

    def look_up(self, words: list[str]) -> list[bytes | None]:
        """Ids of each word, or None where it isn't in the lexicon; all words advance together."""
        raw = [w.encode("utf-8", "surrogatepass") for w in words]
        size = np.fromiter(map(len, raw), np.int64, len(raw))
        data, start = np.frombuffer(b"".join(raw), np.uint8), np.cumsum(size) - size
        state, number = np.full(len(raw), self.root), np.zeros(len(raw), np.int64)
        alive, depth = np.flatnonzero((size > 0) & (len(self.keys) > 0)), 0
        found = np.zeros(len(raw), bool)
        while len(alive):
            key = state[alive] * 256 + data[start[alive] + depth]
            at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
            alive, at = alive[hit := self.keys[at] == key], at[hit]
            state[alive] = self.targets[at]
            number[alive] += self.numbers[at]
            depth += 1
            over = size[alive] == depth
            found[alive[over]] = self.ends[state[alive[over]]] == 1
            alive = alive[~over]
        spans = zip(self.starts[number].tolist(), self.starts[np.minimum(number + 1, len(self.starts) - 1)].tolist(), found.tolist())
        return [self.ids[a:b].astype("<u4").tobytes() if ok else None for a, b, ok in spans]


def share_lexicon(docs: DataFrame, words: int = WORDS, tokenizer_dir: str | None = None) -> str:
    """Compile the most frequent words after a space in ``docs`` and send the file to every executor.

    Words are taken in steps of falling frequency while they number at most ``words``, so only
    those that are used reach the driver.  The file lies below the shared checkpoint folder.
    Returns its name for ``SparkFiles.get``.
    """
    spark = docs.sparkSession
    spaced = docs.select(F.explode(F.slice(F.split("text", " "), 2, 2**31 - 1)).alias("word"))
    step = F.floor(8 * F.log2("count")).alias("step")
    counts = materialize(spaced.filter("word != ''").groupBy("word").count().filter("count > 1").select("word", step))
    sizes = sorted(((r["step"], r["count"]) for r in counts.groupBy("step").count().collect()), reverse=True)
    taken = [at for (at, _), total in zip(sizes, accumulate(n for _, n in sizes)) if total <= words]
    common = counts.filter(F.col("step") >= taken[-1]).collect() if taken else []
    encoder = ByteEncoder(tokenizer_dir)
    flat = compile_lexicon({r["word"].encode(): encoder.spaced(r["word"]) for r in common})
    name = f"lexicon-{uuid.uuid4().hex}"
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{checkpoint_root(spark)}/lexicons/{name}")
    out = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(path)
    out.write(bytearray(flat.tobytes()))
    out.close()
    spark.sparkContext.addFile(path.toString())
    return name


def encoded(docs: DataFrame, lexicon: str, tokenizer_dir: str | None = None) -> DataFrame:
    """(doc_id, n_tokens, ids_sha256, decoded_sha256) of each text, encoded and decoded again.

    A null text is empty and has no tokens.
    """
    result = StructType([StructField("n_tokens", LongType()), StructField("ids_sha256", StringType()), StructField("decoded_sha256", StringType())])

    @F.pandas_udf(result)
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        known = Lexicon(np.memmap(SparkFiles.get(lexicon), "<i8", "r")).look_up
        encoder, token = ByteEncoder(tokenizer_dir, known), token_bytes(tokenizer_dir)
        for texts in batches:
            rows = []
            for text in texts:
                ids = encoder.encode(text)
                decoded = b"".join(map(token.__getitem__, np.frombuffer(ids, "<u4").tolist())).decode("utf-8", "replace")
                rows.append((len(ids) // 4, hashlib.sha256(ids).hexdigest(), hashlib.sha256(decoded.encode()).hexdigest()))
            yield pd.DataFrame(rows, columns=result.names)

    return docs.select("doc_id", encode(F.coalesce("text", F.lit(""))).alias("e")).select("doc_id", "e.*")


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count and digests of ids and decoded text of every document."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return encoded(docs, share_lexicon(docs))
