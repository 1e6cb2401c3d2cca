"""Running the request stream stages against a folder, checkpointed below a run folder.

:class:`RequestStreams` wires the stages of :mod:`attrition.streaming.requests`
to file sinks.  Each ``run_*`` call processes what is available and stops
(``availableNow``); calling it again resumes from the checkpoint, so a stop,
crash or restart never repeats or loses output.  ``close`` writes a heartbeat
at the end of time and lets every stage finish its open windows.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from attrition.session import checkpoint_root
from attrition.streaming import requests as rs
from attrition.streaming.known_ids import id_filters, suspected_batches

#: An empty batch, there from the start.
START = "start"
FILTER_SCHEMA = "batch string, slice int, low long, high long, bits binary"


def new_run_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder for one job's checkpoints and sinks, below the shared checkpoint root."""
    return f"{checkpoint_root(spark)}/streams/{name}-{uuid.uuid4().hex}"


def run_available(writer) -> None:
    """Process everything available now, then stop; raise what the query raised."""
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(str(error))


def complete_folders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders below ``path`` whose write has finished."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = [x.getPath() for x in fs.listStatus(folder)]
    return sorted(x.getName() for x in found if fs.exists(x.suffix("/_SUCCESS")))


class RequestStreams:
    """Stage 1 (first deliveries) and any number of hourly monitors over one request source."""

    def __init__(
        self,
        spark: SparkSession,
        source: str | Callable[[SparkSession], DataFrame],
        run_folder: str,
        max_files_per_trigger: int = 64,
    ):
        """``source`` is a Parquet table (folder or file) or a function building the request stream.

        A function lets a deployment read a message queue instead; it must
        return a streaming frame with the request columns.
        """
        self.spark = spark
        self.source = source
        self.run = run_folder.rstrip("/")
        self.max_files = max_files_per_trigger
        self.heartbeats = f"{self.run}/heartbeats"
        self.deliveries_path = f"{self.run}/deliveries"
        self.filters_path = f"{self.run}/filters"
        # Folders must exist before a stream can watch them.
        spark.createDataFrame([], rs.REQUEST_SCHEMA).write.mode("ignore").parquet(self.heartbeats)
        spark.createDataFrame([], rs.DELIVERY_SCHEMA).write.mode("ignore").parquet(f"{self.deliveries_path}/{START}")

    def run_first_deliveries(self) -> None:
        if callable(self.source):
            requests = self.source(self.spark).select(*rs.REQUEST_COLUMNS)
        else:
            requests = rs.stream_parquet(self.spark, self.source, rs.REQUEST_SCHEMA, self.max_files)
        merged = requests.unionByName(rs.heartbeat_stream(self.spark, self.heartbeats))
        run_available(
            merged.writeStream.foreachBatch(self._store).option("checkpointLocation", f"{self.run}/checkpoints/deliveries")
        )

    def _store(self, batch: DataFrame, number: int) -> None:
        """Write one batch to a folder of its own; a batch that is run again after a crash changes nothing."""
        spark, target = batch.sparkSession, f"{number:012d}"
        folders = complete_folders(spark, self.deliveries_path)
        if target not in folders:
            known = spark.read.schema(rs.DELIVERY_SCHEMA).parquet(*self._may_hold(batch, folders))
            id_filters(batch).withColumn("batch", F.lit(target)).write.mode("overwrite").parquet(f"{self.filters_path}/{target}")
            repeated = rs.repeated_ids(batch, known).persist()
            few = repeated.count() <= rs.MAX_BROADCAST_REPEATS
            rs.batch_deliveries(batch, repeated, few).write.mode("overwrite").parquet(f"{self.deliveries_path}/{target}")
            repeated.unpersist()

    def _may_hold(self, batch: DataFrame, folders: list[str]) -> list[str]:
        """Stored batches that may hold a request of ``batch``, and the empty one that every run starts with."""
        stored = [f"{self.filters_path}/{name}" for name in folders if name != START]
        found = suspected_batches(batch, batch.sparkSession.read.schema(FILTER_SCHEMA).parquet(*stored)) if stored else []
        return [f"{self.deliveries_path}/{name}" for name in [START, *found]]

    def run_outputs(self, name: str, prepare: Callable[[DataFrame], DataFrame], outputs: dict[str, Callable[[DataFrame], DataFrame]]) -> None:
        """Write several tables from one stream: each of ``outputs`` is built on what ``prepare`` makes of a batch.

        Every table reads the stored batch for itself.  Prepared rows are many times larger than stored
        ones, so they pass through and are never kept.  Each batch has a folder of its own in every
        table, so one that runs again changes nothing.
        """

        def store(batch: DataFrame, number: int) -> None:
            for output, build in outputs.items():
                build(prepare(batch)).write.mode("overwrite").parquet(f"{self.run}/outputs/{output}/{number:012d}")

        stream = rs.stream_parquet(self.spark, self.deliveries_path, rs.DELIVERY_SCHEMA, self.max_files)
        run_available(stream.writeStream.foreachBatch(store).option("checkpointLocation", f"{self.run}/checkpoints/{name}"))

    def output(self, name: str) -> DataFrame:
        return self.spark.read.option("recursiveFileLookup", "true").parquet(f"{self.run}/outputs/{name}")

    def run_monitor(self, name: str, build: Callable[[DataFrame], DataFrame]) -> None:
        # Every file of a stored batch may span all its hours, so a part of them would make the rest late.
        stream = rs.stream_parquet(self.spark, self.deliveries_path, rs.DELIVERY_SCHEMA)
        run_available(
            build(stream)
            .writeStream.format("parquet")
            .outputMode("append")
            .option("path", f"{self.run}/monitors/{name}")
            .option("checkpointLocation", f"{self.run}/checkpoints/{name}")
        )

    def close(self) -> None:
        """Mark the end of input, which lets the monitors finish their last hours."""
        rs.write_heartbeat(self.spark, self.heartbeats)
        self.run_first_deliveries()

    def deliveries(self) -> DataFrame:
        return self.spark.read.schema(rs.DELIVERY_SCHEMA).option("recursiveFileLookup", "true").parquet(self.deliveries_path)

    def deduplicated(self) -> DataFrame:
        return rs.deduplicated(self.deliveries())

    def monitor(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.run}/monitors/{name}")
