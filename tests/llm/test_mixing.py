import random

import pytest
from pyspark.sql import functions as F

from attrition.llm.mixing import BLOCK, mix_sources, mixed_documents, round_shares


def shared_out(sizes, weights=(5, 2, 1), most=3):
    """Targets by hand: share by weight, fill what overflows, share the rest again."""
    full, total = {}, sum(sizes)
    while True:
        free = [k for k in range(len(sizes)) if k not in full]
        left, weight = total - sum(full.values()), sum(weights[k % 3] for k in free)
        over = {k: most * sizes[k] for k in free if left * weights[k % 3] / weight > most * sizes[k]}
        if not over:
            return [full.get(k, left * weights[k % 3] / weight if weight else 0) for k in range(len(sizes))]
        full |= over


SCHEMA = "id long, source string, words long, size string"


@pytest.mark.parametrize("counts", [[400, 30, 5, 1, 1], [10], [3, 900], [1, 1, 1, 40, 40, 600]])
def test_sources_meet_their_targets(spark, counts):
    rng, rows = random.Random(3), []
    names = ["B", "a", "é", "語", "語x", None]
    for name, n in zip(names[: len(counts) - 1] + [None], counts):
        rows += [(len(rows) + k, name, rng.choice([0, 1, 7, 50, 300, rng.randint(1, 2000)]), "clash") for k in range(n)]
    mixed = mix_sources(spark.createDataFrame(rows, SCHEMA).repartition(5), "id", "source", F.col("words"))
    got = {r["id"]: r for r in mixed.collect()}
    assert len(got) == len(rows)
    groups = [[r for r in rows if r[1] == name] for name in dict.fromkeys(r[1] for r in rows)]
    for own, target in zip(groups, shared_out([sum(r[2] for r in own) for own in groups])):
        assert all(got[r[0]]["target"] == pytest.approx(target) and 0 <= got[r[0]]["copies"] <= 3 for r in own)
        taken = sum(got[r[0]]["copies"] * r[2] for r in own)
        assert abs(taken - target) <= max(r[2] for r in own) + 1e-6
    again = mix_sources(spark.createDataFrame(rows[::-1], SCHEMA).repartition(2), "id", "source", F.col("words"))
    assert {r["id"]: r for r in again.collect()} == got


def test_rounding_keeps_each_share_on_average(spark):
    # 3,000 groups of three documents; a group's sum can be kept only by chance
    rows = spark.range(9000).selectExpr("id div 3 AS g", "id AS place", "id AS key", "id % 3 + 1 AS size", "0.3D AS share")
    got = round_shares(rows, ["g"]).groupBy("size").agg(F.avg("share").alias("mean"), F.count("*").alias("n")).collect()
    assert len(got) == 3 and all(r["n"] == 3000 and abs(r["mean"] - 0.3) < 0.04 for r in got)


def test_many_steps_lose_no_row(spark):
    n = BLOCK * BLOCK + 5
    rows = spark.range(n).selectExpr("1 AS g", "id AS place", "id AS key", "10L AS size", "0.25D AS share")
    got = round_shares(rows, ["g"])
    assert got.select("key").distinct().count() == n
    assert abs(got.agg(F.sum("share")).first()[0] - n / 4) <= 1


def test_no_rows_and_no_words(spark, scratch):
    table = "doc_id long, source string, text string"
    spark.createDataFrame([], table).write.parquet(f"{scratch}/none/documents.parquet")
    assert mixed_documents(spark, f"{scratch}/none").collect() == []
    rows = [(1, None, None), (2, "a", ""), (3, "a", " \t\n"), (4, None, "  two")]
    spark.createDataFrame(rows[:3], table).write.parquet(f"{scratch}/blank/documents.parquet")
    assert {tuple(r) for r in mixed_documents(spark, f"{scratch}/blank").collect()} == {(k, 0, 0, 0.0, 0) for k in (1, 2, 3)}
    spark.createDataFrame(rows, table).write.parquet(f"{scratch}/one/documents.parquet")
    assert {tuple(r) for r in mixed_documents(spark, f"{scratch}/one").collect()} == {(1, 0, 2, 2.0, 0), (2, 0, 0, 0.0, 0), (3, 0, 0, 0.0, 0), (4, 2, 2, 2.0, 2)}
