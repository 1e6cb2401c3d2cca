"""Reading the stored Parquet tables by name from a folder given by the caller."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Lazily scan ``<tables_dir>/<name>.parquet``; Catalyst prunes columns and pushes filters."""
    return spark.read.parquet(table_path(tables_dir, name))


def files_fingerprint(spark: SparkSession, path: str) -> tuple:
    """Names, sizes and modification times of the files under ``path`` (a file or a folder).

    Cheap (one listing, no data read); jobs use it to tell whether a table
    changed since they last derived something from it in this application.
    """
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    files = fs.listFiles(p, True)
    out = []
    while files.hasNext():
        f = files.next()
        out.append((f.getPath().toString(), f.getLen(), f.getModificationTime()))
    return tuple(sorted(out))


def spread(df: DataFrame) -> DataFrame:
    """Round-robin ``df`` over the cluster when its scan gives fewer partitions than cores.

    For CPU-heavy per-row work (parsing JSON) on a table stored in few large
    row groups; a large table already has enough partitions and is returned
    unchanged, without a shuffle.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if df.rdd.getNumPartitions() < cores else df
