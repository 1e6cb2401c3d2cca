"""Session helpers: a tuned local session for tests and tools, and the shared checkpoint root."""

from __future__ import annotations

import os
import shutil
import tempfile

from pyspark.sql import DataFrame, SparkSession


def build_session(master: str = "local[8]", shuffle_partitions: int = 8, app: str = "attrition") -> SparkSession:
    """A session with AQE on, UTC time, Arrow transfer and the web UI off."""
    return (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", os.environ.get("ATTRITION_DRIVER_MEMORY", "8g"))
        .getOrCreate()
    )


def ship_package(spark: SparkSession) -> None:
    """Send this package to the Python workers of a cluster that hasn't got it installed.

    Jobs that run Python on executors import it there.  Executors fetch the archive from the
    driver when they start, so it stays for as long as the application runs.
    """
    package = os.path.dirname(os.path.abspath(__file__))
    name = os.path.join(tempfile.mkdtemp(prefix="attrition-package-"), "attrition")
    spark.sparkContext.addPyFile(shutil.make_archive(name, "zip", os.path.dirname(package), os.path.basename(package)))


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Streaming checkpoints, staged tables and lineage cuts live below it, so a
    lost executor or a restarted job finds them again.  Raises when the
    setting is missing: a machine-local fallback would not survive on a cluster.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.sparkContext.getCheckpointDir()
        except Exception:
            root = None
    if not root:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    return root.rstrip("/")


#: Bytes of rows that a Python worker gets at once.
TEXT_BATCH = "2m"


def bound_text_batches(spark: SparkSession) -> None:
    """Send texts to Python workers a few megabytes at a time.

    By default a batch has 10,000 rows, whatever their length.  Spark and the worker each hold a
    whole batch and what is made of it, and both keep that memory for later tasks.
    """
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", TEXT_BATCH)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` once below the shared checkpoint folder and continue from there.

    Used where one frame feeds several actions (quantile edges, then ranks,
    then joins): the plan above it runs once, and a lost executor re-reads the
    checkpoint instead of recomputing the lineage.
    """
    spark = df.sparkSession
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(f"{checkpoint_root(spark)}/lineage")
    return df.checkpoint(eager=True)
