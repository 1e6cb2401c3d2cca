"""Document fingerprints that tell which paragraphs two versions differ in.

A fingerprint is an invertible Bloom lookup table: each paragraph digest is added to one
cell in each of three regions, and a cell keeps the count, the exclusive or of its digests
and that of their checksums.  Subtracting two fingerprints leaves only paragraphs that one
version lacks.  A cell with a single digest gives it away; taken out of its other cells, it
exposes further ones, until nothing is left.  Where digests remain, the pair is sketched
again with more cells.  Everything is joins and aggregates over cells.

The fingerprint kept as text is the smallest such table; two versions are compared with
tables that have room for all their paragraphs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from attrition.session import materialize
from attrition.sources.tables import read_table

#: Up to sixteen words of a line; longer lines are several paragraphs.
PARAGRAPH = r"(?:\S+[^\S\n]*){1,16}"
REGIONS = 3
#: Cells per region of a fingerprint.
CELLS = 8
#: Passes over all regions before a sketch counts as too small.
PASSES = 3
FOUND = REGIONS
VERSIONS = [("only_first", 1), ("only_second", -1)]


def paragraph_digests(text: Column) -> Column:
    """Distinct 64-bit digests of a text's paragraphs."""
    return F.array_distinct(F.transform(F.regexp_extract_all(text, F.lit(PARAGRAPH), F.lit(0)), lambda p: F.xxhash64(F.rtrim(p))))


def _checksum(digest: Column) -> Column:
    return F.xxhash64(digest, F.lit(-1))


def _entries(digest: Column, count: Column, cells: Column) -> list[Column]:
    """What a digest adds to its cell in each region."""
    return [
        F.struct(
            F.lit(r).alias("region"), F.pmod(F.xxhash64(digest, F.lit(r)), cells).alias("cell"),
            count.alias("count"), digest.alias("digest"), _checksum(digest).alias("checksum"),
        )
        for r in range(REGIONS)
    ]


def _summed(entries: DataFrame, keys: list[str]) -> DataFrame:
    """Add up entries into cells; cells that cancel out vanish."""
    sums = [F.sum("count").alias("count"), F.bit_xor("digest").alias("digest"), F.bit_xor("checksum").alias("checksum")]
    return entries.groupBy(*keys, "region", "cell").agg(*sums).filter("count != 0 or digest != 0")


def fingerprint(digests: Column) -> Column:
    """The sketch of a text as text: count, digests and checksums of every cell, in order."""

    def mixed(values: Column) -> Column:
        return F.lower(F.hex(F.aggregate(values, F.lit(0).cast("long"), lambda x, d: x.bitwiseXOR(d))))

    def cell(region: int, at: int) -> Column:
        own = F.filter(digests, lambda d: F.pmod(F.xxhash64(d, F.lit(region)), F.lit(CELLS)) == at)
        return F.concat_ws(":", F.size(own).cast("string"), mixed(own), mixed(F.transform(own, _checksum)))

    return F.concat_ws(" ", *[cell(r, at) for r in range(REGIONS) for at in range(CELLS)])


def subtracted(pairs: DataFrame, keys: list[str]) -> DataFrame:
    """Cells of the first minus the second version of ``pairs`` (keys, cells, first, second)."""

    def signed(side: str, count: int) -> Column:
        return F.transform(side, lambda d: F.struct(d.alias("digest"), F.lit(count).cast("long").alias("count")))

    one = pairs.select(*keys, "cells", F.explode(F.concat(signed("first", 1), signed("second", -1))).alias("d"))
    return _summed(one.select(*keys, "cells", F.explode(F.array(*_entries(F.col("d.digest"), F.col("d.count"), F.col("cells")))).alias("e")).select(*keys, "cells", "e.*"), [*keys, "cells"])


def peeled(cells: DataFrame, keys: list[str], tally: bool) -> DataFrame:
    """Take out digests that are alone in a cell, region by region.

    Within a region a digest has one cell, so none is taken out twice.  Recovered digests go to
    region FOUND, with count 1 for the first version and -1 for the second: each in a cell of its
    own or, with ``tally``, all of a version in one.  Rows of other regions are left over.
    """
    none = F.lit(0).cast("long")
    same = F.struct("region", "cell", "count", "digest", "checksum")
    for region in [*range(REGIONS)] * PASSES:
        alone = (F.col("region") == region) & (F.abs("count") == 1) & (F.col("checksum") == _checksum(F.col("digest")))
        found = F.struct(F.lit(FOUND).alias("region"), F.col("count" if tally else "digest").alias("cell"), "count", none.alias("digest"), none.alias("checksum"))
        out = F.array(same, found, *_entries(F.col("digest"), -F.col("count"), F.col("cells")))
        cells = _summed(cells.select(*keys, "cells", F.explode(F.when(alone, out).otherwise(F.array(same))).alias("e")).select(*keys, "cells", "e.*"), [*keys, "cells"])
    return cells


def _recovered(pairs: DataFrame, keys: list[str], tally: bool, found: list[Column]) -> DataFrame:
    """The aggregates ``found`` over what peeling recovers from each pair.

    ``pairs`` has the keys and the digest arrays ``first`` and ``second``.  The first sketch has
    a cell per region for every digest; pairs that fail are tried again with four times as many
    until none do.  Pairs without any difference have no row.
    """
    room = F.greatest(F.lit(CELLS), F.size("first") + F.size("second")).cast("long")
    tasks = int(pairs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    pending, result = pairs.withColumn("cells", room), None
    while True:
        # digests are small but become many cells, so their partitions are not merged by size
        cells = peeled(subtracted(pending.repartition(tasks, keys[0]), keys), keys, tally)
        counted = materialize(cells.groupBy(*keys, "cells").agg(*found, F.count_if(F.col("region") != FOUND).alias("left")))
        done = counted.filter("left = 0").drop("left", "cells")
        result = done if result is None else result.unionByName(done)
        failed = counted.filter("left > 0").select(*keys, F.col("cells").alias("tried"))
        if failed.isEmpty():
            return result
        pending = pairs.join(failed, keys).withColumn("cells", 4 * F.col("tried")).drop("tried")


def _of_version(sign: int) -> Column:
    return (F.col("region") == FOUND) & (F.signum("count") == sign)


def differences(pairs: DataFrame, keys: list[str]) -> DataFrame:
    """(keys, only_first, only_second): how many paragraph digests each version has alone."""
    counts = [F.coalesce(F.sum(F.when(_of_version(sign), F.abs("count"))), F.lit(0)).alias(name) for name, sign in VERSIONS]
    return _recovered(pairs, keys, True, counts)


def differing_digests(pairs: DataFrame, keys: list[str]) -> DataFrame:
    """(keys, only_first, only_second): the paragraph digests that each version has alone, as sorted arrays."""
    digests = [F.array_sort(F.collect_list(F.when(_of_version(sign), F.col("cell")))).alias(name) for name, sign in VERSIONS]
    return _recovered(pairs, keys, False, digests)


def following(docs: DataFrame) -> DataFrame:
    """(doc_id, next_id, n_chars): each document's successor by ascending key; the first follows the last."""
    parts = materialize(docs.repartitionByRange("doc_id").withColumn("part", F.spark_partition_id()))
    within = parts.withColumn("next_id", F.lead("doc_id").over(Window.partitionBy("part").orderBy("doc_id")))
    starts = parts.groupBy("part").agg(F.min("doc_id").alias("start"))  # a row per partition
    by_part = Window.orderBy("part")
    after = starts.select("part", F.coalesce(F.lead("start").over(by_part), F.first("start").over(by_part)).alias("start"))
    return within.join(F.broadcast(after), "part").select("doc_id", F.coalesce("next_id", "start").alias("next_id"), "n_chars")


def compare_with_edits(docs: DataFrame) -> DataFrame:
    """Fingerprint every text and an edited version of it, and compare it with that and with the next text.

    The edited text ends in the first half of the next document.  Likeness is the share of
    paragraphs in common among all of both, 1 for two texts without paragraphs.  Null texts
    are empty, rows without a key are left out, and a repeated key counts once, with the text of
    the smallest digest.
    """
    rows = docs.filter("doc_id is not null").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    rows = rows.withColumn("digest", F.xxhash64("text"))
    # lengths are found without moving texts
    lengths = rows.select("doc_id", "digest", F.length("text").cast("long").alias("n_chars"))
    order = materialize(following(materialize(lengths.groupBy("doc_id").agg(F.min_by("n_chars", "digest").alias("n_chars")))))
    texts = rows.groupBy("doc_id").agg(F.min_by("text", "digest").alias("text"))
    half = F.floor(F.col("n_chars") / 2).cast("int")
    tails = order.join(texts.withColumnRenamed("doc_id", "next_id"), "next_id").select("doc_id", "next_id", "n_chars", F.left("text", half).alias("tail"))
    edited = F.concat(F.left("text", F.col("n_chars").cast("int") - half), "tail")
    versions = texts.join(tails, "doc_id").select("doc_id", "next_id", "n_chars", "text", edited.alias("edited"))
    versions = materialize(versions.select(
        "doc_id", "next_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"),
        paragraph_digests(F.col("text")).alias("own"), paragraph_digests(F.col("edited")).alias("changed"),
    ))
    others = versions.select(F.col("doc_id").alias("next_id"), F.col("own").alias("second"))
    pairs = versions.select("doc_id", F.lit("edited").alias("other"), F.col("own").alias("first"), F.col("changed").alias("second")).unionByName(
        versions.join(others, "next_id").select("doc_id", F.lit("next").alias("other"), F.col("own").alias("first"), "second")
    )
    apart = F.col("only_first") + F.col("only_second")
    found = differences(pairs, ["doc_id", "other"]).groupBy("doc_id").agg(
        *[F.max(F.when(F.col("other") == x, apart)).alias(f"{x}_apart") for x in ("edited", "next")],
        F.max(F.when(F.col("other") == "next", F.col("only_second") - F.col("only_first"))).alias("next_more"),
    )

    def likeness(both: Column, apart: Column) -> Column:
        return F.when(both + apart > 0, (both - apart) / (both + apart)).otherwise(1.0)

    own, none = F.size("own"), F.lit(0)
    return versions.join(found, "doc_id", "left").select(
        "doc_id", "n_chars", "edited_sha256", fingerprint(F.col("own")).alias("fingerprint"), fingerprint(F.col("changed")).alias("edited_fingerprint"),
        likeness(own + F.size("changed"), F.coalesce("edited_apart", none)).alias("near_edited"),
        likeness(2 * own + F.coalesce("next_more", none), F.coalesce("next_apart", none)).alias("near_next"),
    )


def fingerprinted_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of every document and of its edited version, with their likeness."""
    return compare_with_edits(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
