"""From raw documents to packed training sequences.

Each stage takes (spark, docs, sf_dir) and returns what it keeps, with the columns of
``documents``; the last one returns the packing.  ``run`` writes every stage below the shared
checkpoint folder and reads it again for the next.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from attrition.llm.near_duplicates import near_duplicates
from attrition.llm.packing import pack_documents
from attrition.llm.quality_lines import fit_quality, held_out, quality_score
from attrition.llm.quality_rules import MAX_REPEAT_PERCENT, MIN_WORDS, judge_quality
from attrition.session import checkpoint_root
from attrition.sources.tables import read_table


def keep_good_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the line classifier, fitted on the stored labels, takes for good."""
    labels = read_table(spark, sf_dir, "labels").filter(~held_out(F.col("doc_id")))
    model = fit_quality(read_table(spark, sf_dir, "documents").select("doc_id", "text"), labels)
    return docs.filter(quality_score(F.col("text"), model) >= 0.5)


def keep_by_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the weighed rules take for good and that don't mostly repeat themselves.

    Short documents stay: packing has use for them.
    """
    judged = judge_quality(docs.select(F.struct("*").alias("document")), text="document.text")
    words, repeated = F.col("rule_stats.n_words"), F.col("rule_stats.n_repeat_words")
    repeats = (words >= MIN_WORDS) & (100 * repeated > MAX_REPEAT_PERCENT * words)
    return judged.filter(F.col("good") & ~repeats).select("document.*")


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest key of each near-duplicate class.

    Documents without a key are all kept.  Different texts that share a key are different
    documents; rows that repeat both key and text count once.
    """
    row = "_row"
    while row in docs.columns:
        row += "_"
    rows = docs.withColumn(row, F.xxhash64("doc_id", "text"))
    texts = rows.select(row, F.when(F.col("doc_id").isNotNull(), F.col("text")).alias("text"))
    classes = near_duplicates(texts, key=row).select(row, "class_id").distinct()
    first = F.min(F.struct("doc_id", row)).alias("first")
    kept = rows.select(row, "doc_id").join(classes, row).groupBy("class_id").agg(first).select(f"first.{row}")
    return rows.join(kept, row, "left_semi").dropDuplicates([row, "doc_id", "text"]).select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token pieces of all documents with the sequence and offset of each."""
    return pack_documents(docs)


STAGES = [
    ("quality_classifier", keep_good_lines),
    ("quality_rules", keep_by_rules),
    ("near_duplicates", keep_one_of_each),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``."""
    folder = f"{checkpoint_root(spark)}/corpus-{uuid.uuid4().hex}"
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
