from binascii import crc32
from hashlib import sha256
from itertools import groupby

import pytest

from attrition.llm.manifest import document_manifest, folded, manifest, row_digest
from pyspark.sql import functions as F


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def leaf_of(row) -> str:
    return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def climb(leaves):
    """The root over ``leaves`` and, for each of them, its siblings level by level."""
    paths, members = [[] for _ in leaves], [[k] for k in range(len(leaves))]
    while len(leaves) > 1:
        runs = [range(k, min(k + 16, len(leaves))) for k in range(0, len(leaves), 16)]
        for run in runs:
            for k in run:
                for m in members[k]:
                    paths[m].append(("".join(leaves[j] for j in run if j < k), "".join(leaves[j] for j in run if j > k)))
        leaves, members = [digest("".join(leaves[k] for k in run)) for run in runs], [sum((members[k] for k in run), []) for run in runs]
    return leaves[0], paths


def expected(rows):
    """The whole table by hand, from rows (doc_id, source, lang, n_chars, text)."""
    rows = sorted(rows, key=lambda r: (r[1] is not None, (r[1] or "").encode(), r[0]))
    trees = [(list(own), *climb([leaf_of(r) for r in own])) for own in (list(g) for _, g in groupby(rows, key=lambda r: r[1]))]
    root, above = climb([subroot for _, subroot, _ in trees])
    out = {}
    for (own, subroot, paths), over in zip(trees, above):
        for row, path in zip(own, paths):
            steps, text = path + over, row[4]
            if crc32(str(row[0]).encode()) % 5 == 0 and text is not None:
                text = "".join(c.lower() if "A" <= c <= "Z" else c for c in text)
            end = leaf_of((*row[:4], text))
            for before, after in steps:
                end = digest(before + end + after)
            out[row[0]] = (leaf_of(row), subroot, root, digest("".join(b + a for b, a in steps)), end, end == root)
    return out


SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, root string"


@pytest.mark.parametrize("sizes", [[1], [1, 1], [16], [17, 1], [300, 1, 16, 33], [2] * 40])
def test_equals_a_manifest_worked_out_row_by_row(spark, scratch, sizes):
    names = [None, "é", "z", "Z", *[f"s{k}" for k in range(40)]]
    rows, k = [], 0
    for name, size in zip(names, sizes):
        for _ in range(size):
            rows.append((k * 7 % 1009, name, None if k % 3 else "en", None if k % 4 == 0 else k, [None, "", "Ä Big Word", "small"][k % 4]))
            k += 1
    spark.createDataFrame([(*r, "clash") for r in rows], SCHEMA).repartition(3).write.parquet(f"{scratch}/documents.parquet")
    got = document_manifest(spark, scratch).collect()
    assert {r[0]: tuple(r[1:]) for r in got} == expected(rows) and len(got) == len(rows)


def test_empty_table(spark, scratch):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{scratch}/documents.parquet")
    assert document_manifest(spark, scratch).collect() == []


def test_repeated_rows_and_missing_keys_are_leaves_of_their_own(spark):
    rows = spark.createDataFrame([(None, "a", "x")] * 20 + [(3, "a", "y")] * 20 + [(3, "a", "Y")], "id long, path string, low string")
    leaves = rows.withColumn("leaf", row_digest([F.col("id"), F.col("low")]))
    got = manifest(leaves, "id", "path", "leaf", ["low"]).withColumn("end", folded(F.col("leaf"), F.col("path"))).collect()
    assert len(got) == 41 and all(r["end"] == r["root"] for r in got)
    assert got[0]["root"] == climb([leaf_of((None, "x"))] * 20 + sorted([leaf_of((3, "y"))] * 20 + [leaf_of((3, "Y"))]))[0]
