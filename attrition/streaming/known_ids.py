"""Finding, without reading them all, which earlier batches may hold a request id.

Each batch leaves, per hash slice of its ids, their range and a Bloom filter of three bytes an id.
A new batch tests its ids against them and then reads only those earlier batches that may hold one
of its ids, so a request is recognised however late it comes again.  Where ids grow with time, the
ranges alone rule out nearly all batches.  One id in 100,000 passes a filter by mistake, which
costs a needless read and nothing else.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Slices of the ids, each tested in a task of its own.
SLICES = 64
BITS_PER_ID = 24
PROBES = 16


def _hashed(ids: DataFrame) -> DataFrame:
    """Distinct ids with their slice and two hashes."""
    known = ids.where(F.col("request_id").isNotNull()).select("request_id").distinct()
    first, second = F.xxhash64("request_id"), F.xxhash64("request_id", F.lit(1))
    return known.select("request_id", F.pmod(first, F.lit(SLICES)).cast("int").alias("slice"), first.alias("first"), second.alias("second"))


def _places(rows: pd.DataFrame, bits: int) -> np.ndarray:
    """The bits of each id, one row per id."""
    first, second = rows["first"].to_numpy(np.int64).view(np.uint64), rows["second"].to_numpy(np.int64).view(np.uint64) | np.uint64(1)
    return (first[:, None] + np.arange(1, PROBES + 1, dtype=np.uint64) * second[:, None]) % np.uint64(bits)


def id_filters(ids: DataFrame) -> DataFrame:
    """The range and the Bloom filter of each slice of ``ids``: (slice, low, high, bits)."""

    def build(rows: pd.DataFrame) -> pd.DataFrame:
        marks = np.zeros(-(-len(rows) * BITS_PER_ID // 64) * 64, bool)
        marks[_places(rows, len(marks))] = True
        low, high = rows["request_id"].min(), rows["request_id"].max()
        return pd.DataFrame({"slice": rows["slice"].iloc[:1], "low": low, "high": high, "bits": [np.packbits(marks).tobytes()]})

    return _hashed(ids).groupBy("slice").applyInPandas(build, "slice int, low long, high long, bits binary")


def suspected_batches(ids: DataFrame, filters: DataFrame) -> list[str]:
    """The batches in ``filters`` (as built, with their ``batch``) that may hold one of ``ids``."""
    low, high = ids.agg(F.min("request_id"), F.max("request_id")).first()
    if low is None:
        return []
    near = filters.where((F.col("high") >= low) & (F.col("low") <= high))

    def test(rows: pd.DataFrame, stored: pd.DataFrame) -> pd.DataFrame:
        def suspects() -> Iterator[str]:
            for one in stored.itertuples():
                within = rows[rows["request_id"].between(one.low, one.high)]
                marks = np.unpackbits(np.frombuffer(one.bits, np.uint8)).astype(bool)
                if marks[_places(within, len(marks))].all(axis=1).any():
                    yield one.batch

        return pd.DataFrame({"batch": list(suspects())}, dtype=object)

    found = _hashed(ids).groupBy("slice").cogroup(near.groupBy("slice")).applyInPandas(test, "batch string")
    return sorted(r["batch"] for r in found.distinct().collect())
