"""Packing tokenised documents into as few fixed-length sequences as possible.

Documents longer than a sequence are cut; the rest of the work needs only how many pieces
there are of each length, so the plan is made from one small table whatever the corpus size.
Bin completion fills the sequence around the largest piece left with an undominated set of
smaller ones and branches over such sets, bounded by the waste that any packing must have;
best-fit packing is the first solution to beat.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from attrition.llm.byte_pairs import ByteEncoder
from attrition.llm.grouping import numbered
from attrition.session import bound_text_batches, materialize
from attrition.sources.tables import read_table

CAPACITY = 1024
END_OF_DOCUMENT = 2
#: Search nodes after which the best packing so far is taken.
NODES = 5000

#: ``times`` sequences that hold these lengths each.
Filling = tuple[int, tuple[int, ...]]


def fillings(counts: np.ndarray, gap: int) -> Iterator[tuple[int, ...]]:
    """All undominated sets of available lengths that fit into ``gap``, least waste first, larger pieces first.

    A set is dominated when a piece still available would fit beside it.  So one that wastes w
    holds all pieces up to length w, and longer ones that fill the rest exactly.
    """
    available = [int(x) for x in np.flatnonzero(counts[: gap + 1])[::-1]]
    for waste in range(gap + 1):
        lengths = [x for x in available if x > waste]
        total = gap - waste - sum(x * int(counts[x]) for x in available[len(lengths) :])
        if total < 0:
            return
        sums = [1]  # bit s of sums[k]: lengths from the k-th on can add up to s
        for length in reversed(lengths):
            reached, copies, step = sums[-1], min(int(counts[length]), total // length), 1
            while copies > 0:
                reached |= reached << length * min(step, copies)
                copies, step = copies - step, 2 * step
            sums.append(reached & (2 << total) - 1)
        sums.reverse()
        if sums[0] >> total & 1:
            small = tuple(x for x in available[len(lengths) :] for _ in range(int(counts[x])))
            for chosen in _exact(counts, lengths, sums, total, 0):
                yield chosen + small


def _exact(counts: np.ndarray, lengths: list[int], sums: list[int], total: int, at: int) -> Iterator[tuple[int, ...]]:
    """Sets of ``lengths`` from ``at`` on that add up to ``total``."""
    if not total:
        yield ()
        return
    while sums[at] >> total & 1:
        length = lengths[at]
        at += 1
        for copies in range(min(int(counts[length]), total // length), 0, -1):
            if sums[at] >> total - copies * length & 1:
                for rest in _exact(counts, lengths, sums, total - copies * length, at):
                    yield (length,) * copies + rest


def best_fit(counts: np.ndarray, capacity: int) -> list[Filling]:
    """Largest piece first, then again and again the largest that still fits."""
    left, plan = counts.copy(), []
    while left.any():
        chosen, gap = [], capacity
        while len(fits := np.flatnonzero(left[: gap + 1] > np.bincount(chosen, minlength=gap + 1)[: gap + 1])):
            chosen.append(int(fits[-1]))
            gap -= chosen[-1]
        plan.append(_take(left, tuple(chosen)))
    return plan


def _take(left: np.ndarray, chosen: tuple[int, ...], fewer: int = 0) -> Filling:
    """Use a filling as often as the pieces last, or ``fewer`` times than that."""
    lengths, copies = np.unique(chosen, return_counts=True)
    times = max(int((left[lengths] // copies).min()) - fewer, 0)
    left[lengths] -= times * copies
    return times, chosen


def completions(left: np.ndarray, capacity: int) -> Iterator[tuple[np.ndarray, Filling]]:
    """Every way to fill sequences around the largest piece left, with the pieces left after it.

    Each filling is first used as often as the pieces last; then all come again, used less often.
    """
    largest = int(np.flatnonzero(left)[-1])
    rest = left.copy()
    rest[largest] -= 1
    for fewer in range(int(left[largest])):
        for chosen in fillings(rest, capacity - largest):
            after = left.copy()
            taken = _take(after, (largest, *chosen), fewer)
            if taken[0]:
                yield after, taken
            if sum(chosen) == capacity - largest and len(chosen) <= 1:
                return  # nothing beats one piece that fills the gap


def plan_packing(counts: np.ndarray, capacity: int = CAPACITY, nodes: int = NODES) -> list[Filling]:
    """Fillings that use up ``counts`` (pieces by length) in as few sequences as the search finds.

    The search goes depth first and is exhaustive unless ``nodes`` run out.
    """
    sizes = np.arange(len(counts))
    fewest = -(-int(counts @ sizes) // capacity)
    best = best_fit(counts, capacity)
    used = sum(times for times, _ in best)
    if used == fewest:
        return best
    plan, sequences, open_nodes = [], 0, [completions(counts, capacity)]
    while open_nodes and used > fewest and nodes:
        if len(plan) == len(open_nodes):
            sequences -= plan.pop()[0]
        left, taken = next(open_nodes[-1], (None, None))
        if taken is None:
            open_nodes.pop()
            continue
        nodes -= 1
        plan.append(taken)
        sequences += taken[0]
        if sequences + -(-int(left @ sizes) // capacity) < used:
            if left.any():
                open_nodes.append(completions(left, capacity))
            else:
                best, used = [*plan], sequences
    return best


def placements(plan: list[Filling]) -> pd.DataFrame:
    """Where the pieces of each length go, in order of their number within the length.

    Numbers from ``start`` on go ``copies`` at a time into sequences from ``sequence`` on,
    side by side from ``offset``.
    """
    rows, given, sequence = [], {}, 0
    for times, chosen in plan:
        offset = 0
        for length, copies in sorted(pd.Series(chosen).value_counts().items()):
            start = given.get(length, 0)
            rows.append((length, start, copies, sequence, offset))
            given[length] = start + times * copies
            offset += length * copies
        sequence += times
    return pd.DataFrame(rows, columns=["length", "start", "copies", "sequence", "offset"], dtype="int64").sort_values(["length", "start"])


def packed(pieces: DataFrame, key: list[str], capacity: int = CAPACITY) -> DataFrame:
    """Adds ``sequence_id`` and ``offset`` to rows with a ``length`` from 1 to ``capacity``."""
    counts = np.zeros(capacity + 1, np.int64)
    for row in pieces.groupBy("length").count().collect():
        counts[row["length"]] = row["count"]
    table = placements(plan_packing(counts, capacity))
    at = (table["length"].to_numpy() << 40) + table["start"].to_numpy()
    place = table[["start", "copies", "sequence", "offset"]].to_numpy()

    @F.pandas_udf(StructType([StructField("sequence_id", LongType()), StructField("offset", LongType())]))
    def find(length: pd.Series, number: pd.Series) -> pd.DataFrame:
        length, number = length.to_numpy(), number.to_numpy()
        start, copies, sequence, offset = place[np.searchsorted(at, (length << 40) + number, "right") - 1].T
        turn, beside = np.divmod(number - start, copies)
        return pd.DataFrame({"sequence_id": sequence + turn, "offset": offset + beside * length})

    placed = numbered(pieces, "length", key).withColumn("_place", find("length", "number"))
    return placed.select(*pieces.columns, "_place.sequence_id", "_place.offset")


def token_pieces(docs: DataFrame, capacity: int = CAPACITY, tokenizer_dir: str | None = None) -> DataFrame:
    """(doc_id, piece, start, length, ids_crc32): each document's ids and an end token, cut to ``capacity``.

    Only the first piece of a cut document may be shorter.  Null and empty texts are an end token.
    """
    piece = StructType([StructField(x, LongType()) for x in ("start", "length", "ids_crc32")])

    @F.pandas_udf(ArrayType(piece))
    def cut(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoder, end = ByteEncoder(tokenizer_dir), END_OF_DOCUMENT.to_bytes(4, "little")
        for texts in batches:
            rows = []
            for text in texts:
                ids = encoder.encode(text) + end
                first = len(ids) // 4 % capacity or capacity
                cuts = [0, *range(4 * first, len(ids) + 1, 4 * capacity)]
                rows.append([{"start": a // 4, "length": (b - a) // 4, "ids_crc32": zlib.crc32(ids[a:b])} for a, b in zip(cuts, cuts[1:])])
            yield pd.Series(rows)

    bound_text_batches(docs.sparkSession)
    cut_up = docs.select("doc_id", F.posexplode(cut(F.coalesce("text", F.lit("")))).alias("piece", "p"))
    return cut_up.select("doc_id", "piece", "p.start", "p.length", "p.ids_crc32")


def pack_documents(docs: DataFrame, capacity: int = CAPACITY, tokenizer_dir: str | None = None) -> DataFrame:
    """Pieces of all ``docs`` (doc_id, text) with the sequence and offset of each."""
    return packed(materialize(token_pieces(docs, capacity, tokenizer_dir)), ["doc_id", "piece"], capacity)


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document packed into sequences of 1,024 tokens."""
    return pack_documents(read_table(spark, tables_dir, "documents"))
