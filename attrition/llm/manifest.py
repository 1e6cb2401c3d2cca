"""A Merkle manifest of a dataset: one digest per row, one tree per source, one root over all.

Every node of a tree carries the interval of leaf ranks that it covers.  A node's ancestor on a
level is the one whose interval contains its own; it is found by a join on the bucket of that
level.  The siblings of a node are what its parent covers besides the node itself.  The siblings
from a leaf up to the root prove that the row belongs to the dataset as it was.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from attrition.llm.ordering import positioned
from attrition.session import materialize
from attrition.sources.tables import read_table

FANOUT = 16
COLUMNS = ["doc_id", "source", "lang", "n_chars", "text"]


def sha256(*parts: Column) -> Column:
    """Lowercase hexadecimal digest of the parts, one after the other."""
    return F.sha2(F.concat(*parts), 256)


def row_digest(values: list[Column]) -> Column:
    """Digest of a row: each value as its size in bytes, a colon and its text; ``-`` for null."""
    texts = [v.cast("string") for v in values]
    return sha256(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts])


def _joined(nodes: Column) -> Column:
    return F.array_join(F.transform(nodes, lambda n: n["digest"]), "")


def _parents(nodes: DataFrame, width: int, carried: list[str]) -> DataFrame:
    """Nodes that cover ``width`` leaf ranks each, with what they cover as ``children``.

    A tree that has come down to one node keeps that node's digest.
    """
    start = (F.col("low") - F.col("low") % width).alias("low")
    children = F.array_sort(F.collect_list(F.struct("low", "high", "digest", *carried)))
    return (
        nodes.groupBy("tree", start, "leaves")
        .agg(F.max("high").alias("high"), children.alias("children"))
        .withColumn("hashed", F.col("leaves") > width // FANOUT)
        .withColumn("digest", F.when(F.col("hashed"), sha256(_joined(F.col("children")))).otherwise(F.col("children")[0]["digest"]))
    )


def _grow(leaves: DataFrame, carried: list[str]) -> list[DataFrame]:
    """All levels above ``leaves``, up to one node per tree; at least one level."""
    most = leaves.agg(F.max("leaves")).first()[0] or 0
    levels, width = [materialize(_parents(leaves, FANOUT, carried))], FANOUT
    while width < most:
        width *= FANOUT
        levels.append(materialize(_parents(levels[-1], width, [])))
    return levels


def _step(children: Column, low: Column, high: Column, hashed: Column) -> Column:
    """The siblings before and after the node that covers ``low`` to ``high``; no step where nothing was hashed."""
    before = _joined(F.filter(children, lambda n: n["high"] <= low)).alias("before")
    after = _joined(F.filter(children, lambda n: n["low"] >= high)).alias("after")
    step = F.array(F.struct(before, after))
    return F.when(hashed, step).otherwise(F.slice(step, 1, 0))


def _attach(nodes: DataFrame, parents: DataFrame, width: int, along: list[str]) -> DataFrame:
    """Adds ``path``, the steps from each node up to the root, and the columns ``along`` of its ancestors.

    The parent is the node of the same bucket whose interval contains the node's own.
    """
    above = parents.select(*[F.col(c).alias(f"_{c}") for c in ["tree", "low", "high", "children", "hashed", "path", *along]])
    bucket = (F.col("tree") == F.col("_tree")) & (F.col("low") - F.col("low") % width == F.col("_low"))
    contained = (F.col("low") >= F.col("_low")) & (F.col("high") <= F.col("_high"))
    path = F.concat(_step(F.col("_children"), F.col("low"), F.col("high"), F.col("_hashed")), F.col("_path"))
    return nodes.join(above, bucket & contained).select(*nodes.columns, path.alias("path"), *[F.col(f"_{c}").alias(c) for c in along])


def _descend(levels: list[DataFrame], top: DataFrame, along: list[str]) -> DataFrame:
    """The lowest of ``levels`` with its paths, from the highest one, ``top``, which has them."""
    for depth in range(len(levels) - 1, 0, -1):
        top = _attach(levels[depth - 1], top, FANOUT ** (depth + 1), along)
    return top


def manifest(rows: DataFrame, key: str, source: str, leaf: str, carried: list[str] | None = None) -> DataFrame:
    """One row per row of ``rows``: ``key``, ``leaf``, ``carried``, and ``subroot``, ``root`` and ``path``.

    Leaves stand in the order of ``key`` within their source, nulls first, equal keys in the order
    of their digests; repeated rows are leaves of their own, and rows without a source form a
    source that comes first.  Every 16 neighbours become one node until one is left per source;
    these subroots become one root in the same way.  An empty table gives an empty manifest.
    ``path`` holds the siblings before and after each node from the leaf up to the root.
    """
    kept = [key, leaf, *(carried or [])]
    own = [f"_own{n}" for n in range(len(kept))]
    slim = rows.select(F.col(source).alias("source"), F.col(leaf).alias("digest"), *[F.col(c).alias(o) for c, o in zip(kept, own)])
    placed = positioned(slim, "source", [F.asc_nulls_first(own[0]), F.asc("digest")])
    high = (F.col("position") + 1).alias("high")
    leaves = placed.select(
        F.col("group_number").alias("tree"), F.col("position").alias("low"), high, F.col("group_rows").alias("leaves"), "digest", *own
    )
    levels = _grow(leaves, own)

    # the subroots are the leaves of one more tree
    subroots = levels[-1].select(
        F.lit(0).alias("tree"), F.col("tree").alias("low"), (F.col("tree") + 1).alias("high"), F.lit(levels[-1].count()).alias("leaves"), "digest"
    )
    tops = _grow(subroots, [])
    nowhere = F.array().cast("array<struct<before:string,after:string>>")
    lowest = _descend(tops, tops[-1].withColumn("path", nowhere).withColumn("root", F.col("digest")), ["root"])
    rooted = _attach(subroots, lowest, FANOUT, ["root"]).select(F.col("low").alias("tree"), F.col("digest").alias("subroot"), "root", "path")
    runs = _descend(levels, levels[-1].join(rooted, "tree"), ["subroot", "root"])

    each = runs.select("children", "hashed", "path", "subroot", "root", F.explode("children").alias("_own"))
    path = F.concat(_step(F.col("children"), F.col("_own.low"), F.col("_own.high"), F.col("hashed")), F.col("path"))
    return each.select(*[F.col(f"_own.{o}").alias(c) for c, o in zip(kept, own)], "subroot", "root", path.alias("path"))


def folded(leaf: Column, path: Column) -> Column:
    """The root that ``leaf`` leads to with the siblings in ``path``."""
    return F.aggregate(path, leaf, lambda digest, step: sha256(step["before"], digest, step["after"]))


def document_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digest and proof of every document, checked against a copy in which a fifth of the texts lost their capitals."""
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    docs = read_table(spark, tables_dir, "documents").select(*COLUMNS)
    touched = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    values = [F.col(c) for c in COLUMNS]
    altered = row_digest([*values[:-1], F.translate("text", capitals, capitals.lower())])
    leaves = docs.select("doc_id", "source", row_digest(values).alias("leaf"), F.when(touched, altered).alias("altered"))
    proofs = manifest(leaves, "doc_id", "source", "leaf", ["altered"])
    siblings = F.array_join(F.transform("path", lambda step: F.concat(step["before"], step["after"])), "")
    return proofs.select(
        "doc_id", "leaf", "subroot", "root", sha256(siblings).alias("proof_sha256"),
        folded(F.coalesce("altered", "leaf"), F.col("path")).alias("folded_root"),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))
