"""Near-duplicate documents by the Jaccard similarity of their word runs.

Texts become sets of five-word runs.  Equal sets are one text.  Texts that agree in a band
of MinHash values are compared value by value; a pair is dropped once the posterior
probability that it reaches the threshold falls below a tolerance.  Surviving pairs join
texts into clusters, and inside each cluster all pairs are verified exactly on the full
sets.  Pairs are never written out: tasks return counts and one edge per text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

from attrition.llm.grouping import Links, connected_components, pair_blocks, whole_parts
from attrition.llm.words import WordHashes, shingle_hashes, words_of
from attrition.session import bound_text_batches, materialize
from attrition.sources.tables import read_table

WIDTH = 5
THRESHOLD = 0.8
#: 32 bands of 4 values: a pair at 0.8 shares no band with a probability of 5e-8.
BANDS, BAND = 32, 4
VALUES = BANDS * BAND
TOLERANCE = 1e-6
#: Values compared before a pair is judged again.
STEP = 16
#: Texts that are compared in one piece; larger groups are split into pairs of blocks.
SKETCH_BLOCK, SET_BLOCK = 1000, 200
#: Parts into which the texts of a cluster or class are dealt when they get its size or name.
SHARES = 256

_rng = np.random.default_rng(20)
FACTORS = _rng.integers(1, 2**31, (VALUES, 1), np.uint32) * np.uint32(2) + np.uint32(1)
SHIFTS = _rng.integers(0, 2**32, (VALUES, 1), np.uint32)


def min_hashes(runs: np.ndarray) -> np.ndarray:
    """The low 16 bits of the smallest value of each hash function over a set of runs."""
    folded = (runs >> np.uint64(32)).astype(np.uint32)
    best = np.full(VALUES, 2**32 - 1, np.uint32)
    for at in range(0, len(folded), 4096):
        np.minimum(best, (FACTORS * folded[at : at + 4096] + SHIFTS).min(axis=1), out=best)
    return best.astype(np.uint16)


@F.pandas_udf(StructType([StructField("runs_id", BinaryType()), StructField("sketch", BinaryType())]))
def sketch_of(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    hashes = WordHashes()
    for texts in batches:
        rows = []
        for text in texts:
            runs = shingle_hashes(hashes.of(words_of(text)), WIDTH)
            rows.append((xxhash.xxh128_digest(runs.tobytes()), min_hashes(runs).tobytes()) if len(runs) else (None, None))
        yield pd.DataFrame(rows, columns=["runs_id", "sketch"])


@F.pandas_udf(BinaryType())
def runs_of(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
    """Word runs of each text whose runs have the given digest; null for other texts."""
    hashes = WordHashes()
    for texts, wanted in batches:
        sets = (shingle_hashes(hashes.of(words_of(t)), WIDTH).tobytes() for t in texts)
        yield pd.Series([s if xxhash.xxh128_digest(s) == bytes(w) else None for s, w in zip(sets, wanted)], dtype=object)


def least_matches(threshold: float, tolerance: float = TOLERANCE) -> list[int]:
    """After each STEP values, the fewest equal ones with which a pair may still reach ``threshold``.

    With a uniform prior the similarity given m of n equal values has density s^m (1-s)^(n-m).
    """
    s = (np.arange(20_000) + 0.5) / 20_000
    least = []
    for n in range(STEP, VALUES + 1, STEP):
        m = np.arange(n + 1)[:, None]
        log = m * np.log(s) + (n - m) * np.log1p(-s)
        density = np.exp(log - log.max(axis=1, keepdims=True))
        chance = density[:, s >= threshold].sum(axis=1) / density.sum(axis=1)
        least.append(int(np.argmax(chance >= tolerance)))
    return least


def sketch_links(part: np.ndarray, side: np.ndarray, sketches: np.ndarray, least: list[int]) -> np.ndarray:
    """Root position of every row after joining pairs of a part that survive the pruning.

    Rows already joined are not compared again, so many near copies of one text cost little
    more than their number.
    """
    links, left, apart = Links(len(part)), np.arange(len(part)), 0
    while True:
        apart += 1
        left = left[left + apart < len(part)]
        left = left[part[left] == part[left + apart]]
        if not len(left):
            return links.roots()
        roots = links.roots()
        a, b = left, left + apart
        open_ = (roots[a] != roots[b]) & ((side[a] == 0) | (side[a] != side[b]))
        a, b = a[open_], b[open_]
        same = np.zeros(len(a), np.int64)
        for k, fewest in enumerate(least):
            columns = slice(k * STEP, (k + 1) * STEP)
            same += (sketches[a, columns] == sketches[b, columns]).sum(axis=1)
            stays = same >= fewest
            a, b, same = a[stays], b[stays], same[stays]
        links.join(a, b)


def set_links(sets: list[np.ndarray], side: np.ndarray, threshold: float) -> np.ndarray:
    """Which pairs of sets reach ``threshold``, exactly, as a symmetric matrix."""
    n, sizes = len(sets), np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(n), sizes)
    _, run, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = times > 1
    column = np.cumsum(shared) - 1
    keep = shared[run]
    owner, run = owner[keep], column[run[keep]]
    order = np.argsort(run, kind="stable")
    owner, run = owner[order], run[order]
    common = np.zeros((n, n), np.float32)
    for start in range(0, int(shared.sum()), 8192):
        a, b = np.searchsorted(run, [start, start + 8192])
        held = np.zeros((n, 8192), np.float32)
        held[owner[a:b], run[a:b] - start] = 1
        common += held @ held.T
    linked = common >= threshold * (sizes[:, None] + sizes - common) - 1e-3
    np.fill_diagonal(linked, False)
    return linked & ((side[:, None] == 0) | (side[:, None] != side))


def near_duplicates(docs: DataFrame, threshold: float = THRESHOLD, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``docs``: its key, ``class_id`` and ``n_links``.

    ``n_links`` counts the other rows whose word runs are at least ``threshold`` similar;
    ``class_id`` is the smallest key connected by such links.  Texts shorter than five words
    are one run.  A text without words (null, empty, white space) or without a key has no links
    and is its own class.  A repeated row counts as one more copy.  Different texts that share a key
    are compared like any others.  Keys are integers.
    """
    bound_text_batches(docs.sparkSession)
    rows = docs.select(F.col(key).alias("id"), F.when(F.col(key).isNotNull(), F.col(text)).alias("text"))
    sketched = materialize(rows.select("id", sketch_of(F.coalesce("text", F.lit(""))).alias("s")).select("id", "s.*"))
    texts = sketched.filter("runs_id is not null").groupBy("runs_id").agg(F.min("id").alias("first"), F.count("*").alias("copies"))
    texts = materialize(texts.withColumn("number", F.monotonically_increasing_id()))  # keys may be shared, numbers aren't
    firsts = sketched.join(texts.select("runs_id", "first", "number"), "runs_id").filter("id = first")
    firsts = materialize(firsts.select(F.col("number").alias("id"), "sketch").dropDuplicates(["id"]))

    bands = firsts.select(
        "id", F.explode(F.sequence(F.lit(0), F.lit(BANDS - 1))).alias("band"), "sketch"
    ).select("id", F.xxhash64("band", F.expr(f"substring(sketch, band * {2 * BAND} + 1, {2 * BAND})")).alias("bucket"))
    crowds = bands.groupBy("bucket").agg(F.count("*").alias("size")).filter("size > 1")
    met = pair_blocks(bands.join(crowds, "bucket").join(firsts, "id"), "bucket", F.col("id"), F.col("size"), SKETCH_BLOCK)
    least = least_matches(threshold)

    def pruned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for t in whole_parts(batches):
            ids = t["id"].to_numpy()
            sketches = np.frombuffer(b"".join(t["sketch"].to_pylist()), np.uint16).reshape(-1, VALUES)
            roots = sketch_links(t["part"].to_numpy(), t["side"].to_numpy(), sketches, least)
            moved = roots != np.arange(len(ids))
            yield pa.RecordBatch.from_pydict({"a": ids[moved], "b": ids[roots[moved]]})

    edges = met.select("part", "side", "id", "sketch").mapInArrow(pruned, "a long, b long")
    # what a large cluster has in common reaches it share by share, so that no task reads all of it
    share = F.pmod(F.xxhash64("id"), F.lit(SHARES)).alias("share")
    clusters = connected_components(edges).select("id", "component", share)

    whole = Window.partitionBy("component")
    sizes = clusters.groupBy("component", "share").agg(F.count("*").alias("rows")).select("component", "share", F.sum("rows").over(whole).alias("size"))
    members = clusters.join(sizes, ["component", "share"]).drop("share").withColumnRenamed("id", "number").join(texts.withColumnRenamed("first", "id"), "number")
    sets = rows.join(members, "id").withColumn("runs", runs_of("text", "runs_id")).drop("text").filter("runs is not null")
    sets = sets.dropDuplicates(["id", "runs_id"]).drop("id").withColumnRenamed("number", "id")
    met = pair_blocks(sets, "component", F.col("id"), F.col("size"), SET_BLOCK)

    def verified(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for t in whole_parts(batches):
            ids, copies, side, part = (t[c].to_numpy() for c in ("id", "copies", "side", "part"))
            runs = [np.frombuffer(r, np.uint64) for r in t["runs"].to_pylist()]
            cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(part)]
            roots, counts = np.arange(len(ids)), np.zeros(len(ids), np.int64)
            for a, b in zip(cuts, cuts[1:]):
                linked = set_links(runs[a:b], side[a:b], threshold)
                counts[a:b] = linked @ copies[a:b]
                own = Links(b - a)
                own.join(*_spanning(linked))
                roots[a:b] = own.roots() + a
            yield pa.RecordBatch.from_pydict({"a": ids, "b": ids[roots], "links": counts})

    found = materialize(met.select("part", "side", "id", "copies", "runs").mapInArrow(verified, "a long, b long, links long"))
    classes = connected_components(found.select("a", "b")).select(F.col("id").alias("number"), "component", share)
    named = classes.join(texts, "number").groupBy("component", "share").agg(F.min("first").alias("first"))
    named = named.select("component", "share", F.min("first").over(whole).alias("class_id"))
    linked = found.groupBy(F.col("a").alias("number")).agg(F.sum("links").alias("links"))
    texts = (
        texts.join(linked, "number", "left")
        .join(classes.join(named, ["component", "share"]), "number", "left")
        .select("runs_id", F.coalesce("class_id", "first").alias("class_id"), (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"))
    )
    return sketched.join(texts, "runs_id", "left").select(
        F.col("id").alias(key), F.coalesce("class_id", "id").alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links")
    )


def _spanning(linked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs that connect whatever ``linked`` connects: breadth-first from each row not yet reached."""
    n = len(linked)
    left, right, fresh = [], [], np.ones(n, bool)
    for start in range(n):
        if not fresh[start]:
            continue
        fresh[start], queue = False, [start]
        while queue:
            at = queue.pop()
            new = np.flatnonzero(linked[at] & fresh)
            fresh[new] = False
            left.append(np.full(len(new), at))
            right.append(new)
            queue.extend(new.tolist())
    return (np.concatenate(left), np.concatenate(right)) if left else (np.empty(0, int), np.empty(0, int))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate class and number of links of every document."""
    return near_duplicates(read_table(spark, tables_dir, "documents"))
