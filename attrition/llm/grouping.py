"""Groups of bounded size inside sorted partitions, and connected components of a graph."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from attrition.session import materialize


def pair_blocks(rows: DataFrame, group: str, member: Column, size: Column, most: int) -> DataFrame:
    """Deal the rows of each group into blocks of about ``most`` and bring any two blocks together once.

    Adds ``part`` (one value per pair of blocks) and ``side``: 0 where a block meets itself,
    else 1 or 2.  A group of n rows becomes (n / most) ** 2 / 2 parts of at most about
    ``2 * most`` rows, so a hot group spreads over many tasks and is never held whole.
    Partitions hold whole parts, sorted by ``part`` and member, so that the first row of a
    component is its smallest member in every part.
    """
    blocks = F.ceil(size / F.lit(most)).cast("int")
    dealt = rows.withColumn("_blocks", blocks).withColumn("_own", F.pmod(F.xxhash64(member, F.lit(7)), F.col("_blocks")).cast("int"))
    dealt = dealt.withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)))
    low, high = F.least("_own", "_other"), F.greatest("_own", "_other")
    return (
        dealt.withColumn("part", F.xxhash64(group, low, high))
        .withColumn("side", F.when(low == high, 0).when(F.col("_own") == low, 1).otherwise(2))
        .drop("_blocks", "_own", "_other")
        .repartition("part")
        .sortWithinPartitions("part", member)
    )


def whole_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Cut sorted batches anew so that rows of one ``part`` stay together."""
    rest: list[pa.Table] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        table = pa.Table.from_batches([batch])
        part = table["part"].to_numpy()
        start = np.searchsorted(part, part[-1])
        if start or (rest and rest[-1]["part"][0].as_py() != part[-1]):
            yield pa.concat_tables([*rest, table.slice(0, start)])
            rest = []
        rest.append(table.slice(start))
    if rest:
        yield pa.concat_tables(rest)


class Links:
    """Union-find over positions; the smallest position of a component is its root."""

    def __init__(self, n: int):
        self.up = np.arange(n)

    def root(self, i: int) -> int:
        while self.up[i] != i:
            self.up[i] = self.up[self.up[i]]
            i = self.up[i]
        return i

    def join(self, left: np.ndarray, right: np.ndarray) -> None:
        for i, j in zip(left.tolist(), right.tolist()):
            a, b = self.root(i), self.root(j)
            self.up[max(a, b)] = min(a, b)

    def roots(self) -> np.ndarray:
        while True:
            above = self.up[self.up]
            if (above == self.up).all():
                return above
            self.up = above


def connected_components(edges: DataFrame) -> DataFrame:
    """(id, component) for every id in ``edges`` (a, b); the smallest id names its component.

    Each round takes the smallest label among neighbours and then follows that label one step
    further, so the rounds grow with the logarithm of a component's breadth.  Labels are kept
    below the shared checkpoint folder.
    """
    both = materialize(edges.select("a", "b").union(edges.select("b", "a")).distinct())
    labels = materialize(both.groupBy(F.col("a").alias("id")).agg(F.least("id", F.min("b")).alias("component")))
    while True:
        seen = both.join(labels, both["b"] == labels["id"]).groupBy("a").agg(F.min("component").alias("near"))
        near = labels.join(seen, labels["id"] == seen["a"]).select("id", F.col("component").alias("old"), F.least("component", "near").alias("near"))
        above = labels.select(F.col("id").alias("near"), F.col("component").alias("above"))
        new = materialize(near.join(above, "near").select("id", F.least("near", "above").alias("component"), "old"))
        settled = new.filter(F.col("component") != F.col("old")).isEmpty()
        labels = new.select("id", "component")
        if settled:
            return labels


def numbered(rows: DataFrame, group: str, key: list[str], slice_rows: int = 20_000) -> DataFrame:
    """Adds ``number``, gapless from 0 within each value of ``group``.

    Each group is cut into slices by a hash of ``key``; slice sizes give every slice its first
    number, so no task sorts a whole group.
    """
    slices = max(1, rows.count() // slice_rows)
    rows = rows.withColumn("_slice", F.pmod(F.xxhash64(*key), F.lit(slices)))
    before = Window.partitionBy(group).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    sizes = rows.groupBy(group, "_slice").agg(F.count("*").alias("_size"))
    starts = sizes.withColumn("_start", F.coalesce(F.sum("_size").over(before), F.lit(0))).drop("_size")
    place = F.row_number().over(Window.partitionBy(group, "_slice").orderBy(*key)) - 1
    return rows.withColumn("_place", place).join(starts, [group, "_slice"]).withColumn("number", F.col("_start") + F.col("_place")).drop("_slice", "_place", "_start")
