"""Sharding by jump consistent hashing: a key and the number of shards decide, without a table.

When shards are appended, only the share of keys that the new shards need moves, and only there.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from attrition.llm.grouping import numbered
from attrition.sources.tables import read_table

SHARDS = 8


def jump_hash(keys: np.ndarray, shards: int) -> np.ndarray:
    """Shard of each unsigned 64-bit key: the last jump of its random sequence that stays below ``shards``."""
    state, shard, ahead = keys.copy(), np.zeros(len(keys), np.int64), np.zeros(len(keys), np.int64)
    going = np.ones(len(keys), bool)
    while going.any():
        shard[going] = ahead[going]
        state[going] = state[going] * np.uint64(2862933555777941757) + np.uint64(1)
        ahead[going] = ((shard[going] + 1) * (2.0**31 / ((state[going] >> np.uint64(33)) + np.uint64(1)))).astype(np.int64)
        going &= ahead < shards
    return shard


def shard_of(key: Column, shards: int) -> Column:
    """Shard from 0 to ``shards - 1`` of a stable key of any type; null keys share one shard."""

    @F.pandas_udf(IntegerType())
    def jump(hashes: pd.Series) -> pd.Series:
        return pd.Series(jump_hash(hashes.to_numpy().astype(np.int64).view(np.uint64), shards).astype(np.int32))

    return jump(F.xxhash64(key.cast("string")))


def sharded(rows: DataFrame, key: str, shards: int = SHARDS) -> DataFrame:
    """Adds ``shard``, ``slot`` (gapless from 0 in each shard) and ``grown_shard`` (with one shard more).

    Equal keys share a shard; repeated rows get slots of their own.
    """
    placed = rows.withColumn("shard", shard_of(F.col(key), shards)).withColumn("grown_shard", shard_of(F.col(key), shards + 1))
    return numbered(placed, "shard", [key]).withColumnRenamed("number", "slot")


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shard and slot of every document, with its size and checksum."""
    text = F.coalesce("text", F.lit("")).cast("binary")
    docs = read_table(spark, tables_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32")
    )
    return sharded(docs, "doc_id").select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", F.col("slot").cast("long").alias("slot"), "grown_shard"
    )
