"""Scoring requests as a stream: exactly-once de-duplication and hourly monitors.

The flow is two checkpointed stages joined by a table, so each stage can be
restarted on its own:

1. Every micro-batch is reduced to the earliest row of each request_id it
   holds, with the number of deliveries, and to whether the request was new:
   its ids are looked up in the earlier batches that may hold them.  The
   stored table takes the place of streaming state, so a request is
   recognised however late it comes again, and nothing is dropped for being
   out of order.  The stored rows merge into the exact de-duplicated table
   (:func:`deduplicated`): the minimum row and the summed counts do not
   depend on batch boundaries.
2. Monitors read that table as a stream and count per hour with Spark's
   windowed aggregation in append mode, so each finished hour is written once.

A heartbeat (a row with no request_id) advances the watermarks without being
counted; writing one far in the future closes every open hour at the end of
a replay.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from attrition.sources.requests import PARSED, request_reasons, with_parsed_payload

REQUEST_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("event_time", T.TimestampType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("channel", T.StringType()),
        T.StructField("payload", T.StringType()),
    ]
)
DELIVERY_SCHEMA = T.StructType(
    REQUEST_SCHEMA.fields
    + [T.StructField("deliveries", T.LongType()), T.StructField("is_first", T.BooleanType())]
)
REQUEST_COLUMNS = [f.name for f in REQUEST_SCHEMA.fields]
# The time a heartbeat carries to close every open window at the end of a replay
# (later than any data).
END_OF_INPUT = "2200-01-01 00:00:00"


# ---------------------------------------------------------------- sources


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.getFileStatus(p).isDirectory()


def stream_parquet(spark: SparkSession, path: str, schema: T.StructType, max_files_per_trigger: int | None = None) -> DataFrame:
    """A Parquet table (a folder of files at any depth, or one file) as a stream, in file order."""
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_dir(spark, path):
        return reader.parquet(path)
    folder, _, name = path.rstrip("/").rpartition("/")
    return reader.option("pathGlobFilter", name).parquet(folder)


def heartbeat_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Heartbeat rows written to ``folder``, shaped like requests with no request_id."""
    return spark.readStream.schema(REQUEST_SCHEMA).parquet(folder)


def write_heartbeat(spark: SparkSession, folder: str, at: str = END_OF_INPUT) -> None:
    """Append one heartbeat at time ``at`` (received and sent); the default closes all windows."""
    ts = F.to_timestamp(F.lit(at))
    row = spark.range(1).select(
        F.lit(None).cast("long").alias("request_id"),
        ts.alias("received_at"),
        ts.alias("event_time"),
        F.lit(None).cast("long").alias("customer_id"),
        F.lit(None).cast("string").alias("channel"),
        F.lit(None).cast("string").alias("payload"),
    )
    row.coalesce(1).write.mode("append").parquet(folder)


# ---------------------------------------------------------------- stage 1: first deliveries


# Up to this many repeated ids of a batch are sent to its rows; with more, the rows are sorted by id.
MAX_BROADCAST_REPEATS = 2_000_000


def repeated_ids(batch: DataFrame, known: DataFrame) -> DataFrame:
    """Ids that ``batch`` holds twice or ``known`` holds already, with whether ``known`` lacks them (``is_first``)."""
    counts = batch.where(F.col("request_id").isNotNull()).groupBy("request_id").agg(F.count("*").alias("n"))
    seen = known.select("request_id").distinct().withColumn("seen", F.lit(True))
    repeated = counts.join(seen, "request_id", "left").where((F.col("n") > 1) | F.col("seen").isNotNull())
    return repeated.select("request_id", F.col("seen").isNull().alias("is_first"))


def batch_deliveries(batch: DataFrame, repeated: DataFrame, few: bool) -> DataFrame:
    """The earliest delivery of each request in ``batch``, its deliveries, and whether it is new.

    ``repeated`` comes from :func:`repeated_ids`.  If it is ``few`` rows, all other requests pass
    as they are, and only repeated ones are sorted and moved with their payloads.  A request that
    is sent very often is reduced before the shuffle.  Heartbeats (no request_id) pass with no
    deliveries, so that later stages see the time move on.
    """
    rows = batch.where(F.col("request_id").isNotNull()).select(*REQUEST_COLUMNS)
    marks = F.broadcast(repeated.select("request_id"))
    first = F.min(F.struct(*REQUEST_COLUMNS[1:])).alias("first")
    again = rows.join(marks, "request_id", "left_semi") if few else rows
    firsts = again.groupBy("request_id").agg(first, F.count("*").alias("deliveries"))
    new = firsts.join(repeated, "request_id", "left").select(
        "request_id", "first.*", "deliveries", F.coalesce("is_first", F.lit(True)).alias("is_first")
    )
    if few:
        once = rows.join(marks, "request_id", "left_anti")
        new = new.unionByName(once.select("*", F.lit(1).cast("long").alias("deliveries"), F.lit(True).alias("is_first")))
    beats = batch.where(F.col("request_id").isNull()).select(*REQUEST_COLUMNS, F.lit(0).cast("long").alias("deliveries"), F.lit(False).alias("is_first"))
    return new.unionByName(beats)


def deduplicated(deliveries: DataFrame) -> DataFrame:
    """The exact de-duplicated table from emitted first-delivery rows.

    One row per request_id: its earliest delivery and the count of all its
    deliveries.  A partial aggregate on a near-unique key.
    """
    first = F.min(F.struct(*REQUEST_COLUMNS[1:])).alias("first")
    return (
        deliveries.where(F.col("request_id").isNotNull())
        .groupBy("request_id")
        .agg(first, F.sum("deliveries").cast("long").alias("deliveries"))
        .select("request_id", *[F.col(f"first.{c}").alias(c) for c in REQUEST_COLUMNS[1:]], "deliveries")
    )


# ---------------------------------------------------------------- stage 2: hourly monitors


def _new_requests(deliveries: DataFrame, time_col: str) -> DataFrame:
    """First deliveries only, dropping heartbeats after they have moved the watermark.

    The condition is one predicate on the event-time column, which Catalyst
    keeps above the watermark node; split into plain conjuncts it would be
    pushed below it and the heartbeat would never close the last windows.
    """
    keep = F.coalesce(F.col(time_col).isNotNull() & F.col("request_id").isNotNull() & F.col("is_first"), F.lit(False))
    return deliveries.where(keep)


def _delay_seconds() -> Column:
    return (F.unix_micros("received_at") - F.unix_micros("event_time")).cast("double") / F.lit(1e6)


def hourly_volume(deliveries: DataFrame) -> DataFrame:
    """New requests and failed validations per UTC arrival hour and channel (append mode).

    Rows arrive in received_at order, so the watermark needs no delay and an
    hour is final as soon as a later row (or heartbeat) is seen.
    """
    new = _new_requests(deliveries.withWatermark("received_at", "0 seconds"), "received_at")
    checked = with_parsed_payload(new).withColumn("_rejected", F.size(request_reasons(PARSED)) > 0)
    return (
        checked.groupBy(F.window("received_at", "1 hour").alias("w"), "channel")
        .agg(F.count(F.lit(1)).alias("requests"), F.count_if("_rejected").alias("rejected"))
        .select(
            F.col("w.start").alias("hour_start"),
            "channel",
            "requests",
            "rejected",
            (F.col("rejected") / F.col("requests")).alias("reject_rate"),
        )
    )


def hourly_delays(deliveries: DataFrame, late_s: float = 300.0, very_late_s: float = 86_400.0) -> DataFrame:
    """Per UTC arrival hour: new requests, how many arrived late or very late, and the worst delay."""
    delay = _delay_seconds()
    return (
        _new_requests(deliveries.withWatermark("received_at", "0 seconds"), "received_at")
        .groupBy(F.window("received_at", "1 hour").alias("w"))
        .agg(
            F.count(F.lit(1)).alias("requests"),
            F.count_if(delay > F.lit(late_s)).alias("late"),
            F.count_if(delay > F.lit(very_late_s)).alias("very_late"),
            F.max(delay).alias("max_delay_s"),
        )
        .select(F.col("w.start").alias("hour_start"), "requests", "late", "very_late", "max_delay_s")
    )


def event_time_hourly(deliveries: DataFrame, lateness: str = "2 hours") -> DataFrame:
    """New requests per UTC hour of event_time, accepting rows up to ``lateness`` behind (append mode).

    A redelivery carries its request's event_time, so it falls in the same
    hour whichever delivery is kept.
    """
    return (
        _new_requests(deliveries.withWatermark("event_time", lateness), "event_time")
        .groupBy(F.window("event_time", "1 hour").alias("w"))
        .agg(F.count(F.lit(1)).alias("requests"))
        .select(F.col("w.start").alias("hour_start"), "requests")
    )
