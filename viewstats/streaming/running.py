"""Running aggregates over logs read as streams of files.

Each job reads a folder (or file pattern) of Parquet log files with Spark's
file stream source, keeps its aggregation state in Spark's state store, and
saves progress in a checkpoint folder, so a restart resumes where the last
committed micro-batch ended.  No watermark is set: a row that arrives weeks
after others of its bucket still updates that bucket, and no row is dropped.

Results are written per micro-batch with ``foreachBatch`` into a new folder
named for the batch and the attempt; the newest committed folder is the
current result.  Writing a new folder instead of replacing one keeps the
previous result readable if a batch stops half way; a replayed batch writes
the same result into a folder of its own.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..folders import attempt_token, is_committed, list_children
from ..functions.numbers import total_amount, truncating_div
from ..functions.times import HOUR_MS, compact_local_to_epoch_ms, dashed_local_to_epoch_ms
from ..operators.channel_audience import with_latest_tune
from ..operators.device_use import device_visits
from ..operators.events import dedupe_events
from ..operators.purchases import daily_partials
from ..plans.incremental import LandedFileLoader
from ..plans.reports import rank_named_channels
from ..session import broadcast_if_small
from ..sources import tables as t
from ..sources.landed import landed_text_stream, numbered_lines

BatchFn = Callable[[DataFrame], DataFrame]


def read_log_stream(
    spark: SparkSession,
    source: str,
    max_files_per_trigger: int | None = None,
    schema: T.StructType | str | None = None,
) -> DataFrame:
    """A streaming DataFrame over the Parquet files at ``source`` (a folder
    or a file pattern).  Without ``schema`` it is taken from the files
    already there (a metadata read); pass it for a landing folder that may
    still be empty."""
    schema = schema or spark.read.parquet(source).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source)


def _latest(spark: SparkSession, out_dir: str) -> str | None:
    done = [n for n in list_children(spark, out_dir) if n.startswith("batch=") and is_committed(spark, f"{out_dir}/{n}")]
    return f"{out_dir}/{max(done)}" if done else None


def run_until_caught_up(
    stream: DataFrame,
    state_dir: str,
    output_mode: str = "complete",
    finish: BatchFn | None = None,
    name: str = "result",
) -> None:
    """Run ``stream`` over everything available now, then stop (see
    ``start_until_caught_up``)."""
    start_until_caught_up(stream, state_dir, output_mode, finish, name).awaitTermination()


def start_until_caught_up(
    stream: DataFrame,
    state_dir: str,
    output_mode: str = "complete",
    finish: BatchFn | None = None,
    name: str = "result",
):
    """Start ``stream`` over everything available now; it stops by itself
    once caught up.  Returns the running query.

    Each micro-batch's output (after ``finish``) is written to a new folder
    ``<state_dir>/<name>/batch=<id>.<attempt>``; progress is checkpointed in
    ``<state_dir>/checkpoint-<name>``.  Older result folders are superseded,
    not removed; a retention policy on the state folder can expire them."""
    out_dir = f"{state_dir}/{name}"

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        result = finish(batch) if finish else batch
        result.write.parquet(f"{out_dir}/batch={batch_id:012d}.{attempt_token()}")

    return (
        stream.writeStream.outputMode(output_mode)
        .option("checkpointLocation", f"{state_dir}/checkpoint-{name}")
        .foreachBatch(write_batch)
        .trigger(availableNow=True)
        .start()
    )


def current_result(spark: SparkSession, state_dir: str, schema: T.StructType, name: str = "result") -> DataFrame:
    """The newest committed result, or an empty one if nothing ran yet."""
    path = _latest(spark, f"{state_dir}/{name}")
    return spark.read.parquet(path) if path else spark.createDataFrame([], schema)


# --- the running aggregates ------------------------------------------------------

def purchases_by_day(stream: DataFrame) -> DataFrame:
    return daily_partials(stream).select("day", "purchase_count", total_amount().alias("total_amount"))


def channel_tune_counts(stream: DataFrame) -> DataFrame:
    return (
        stream.where(F.col("channel_id").isNotNull())
        .groupBy("channel_id")
        .agg(F.count(F.lit(1)).alias("tune_count"))
    )


def devices_online(stream: DataFrame) -> DataFrame:
    """Distinct devices per bucket: the state keeps each (bucket, device)
    pair once, and the count per bucket is over those pairs."""
    pairs = stream.where(F.col("bucket").isNotNull()).select("bucket", "device_id").dropDuplicates(["bucket", "device_id"])
    return pairs.groupBy("bucket").agg(F.count("device_id").alias("device_count"))


def watch_seconds(stream: DataFrame) -> DataFrame:
    return (
        stream.where(F.col("bucket").isNotNull())
        .select("bucket", truncating_div("duration_ms", 1000).alias("seconds"))
        .groupBy("bucket")
        .agg(F.coalesce(F.sum("seconds"), F.lit(0)).cast("bigint").alias("watch_seconds"))
    )


def watch_records_per_device(stream: DataFrame) -> DataFrame:
    return stream.where(F.col("bucket").isNotNull()).groupBy("bucket", "device_id").agg(F.count(F.lit(1)).alias("n"))


def hourly_channel_tunes(stream: DataFrame) -> DataFrame:
    return (
        stream.where(F.col("event_time").isNotNull() & F.col("channel_id").isNotNull())
        .groupBy(F.substring("event_time", 1, 10).alias("hour"), "channel_id")
        .agg(F.count(F.lit(1)).alias("tune_count"))
    )


# --- jobs over a source folder ----------------------------------------------------

def _run_simple(spark, source, state_dir, build, schema, max_files=None) -> DataFrame:
    run_until_caught_up(build(read_log_stream(spark, source, max_files)), state_dir)
    return current_result(spark, state_dir, schema)


def stream_purchases_by_day(spark: SparkSession, source: str, state_dir: str, max_files: int | None = None) -> DataFrame:
    schema = T.StructType.fromDDL("day string, purchase_count bigint, total_amount double")
    return _run_simple(spark, source, state_dir, purchases_by_day, schema, max_files)


def stream_channel_tune_counts(spark: SparkSession, source: str, state_dir: str, max_files: int | None = None) -> DataFrame:
    schema = T.StructType.fromDDL("channel_id string, tune_count bigint")
    return _run_simple(spark, source, state_dir, channel_tune_counts, schema, max_files)


def stream_devices_online(spark: SparkSession, source: str, state_dir: str, max_files: int | None = None) -> DataFrame:
    schema = T.StructType.fromDDL("bucket string, device_count bigint")
    return _run_simple(spark, source, state_dir, devices_online, schema, max_files)


def stream_watch_seconds(spark: SparkSession, source: str, state_dir: str, max_files: int | None = None) -> DataFrame:
    schema = T.StructType.fromDDL("bucket string, watch_seconds bigint")
    return _run_simple(spark, source, state_dir, watch_seconds, schema, max_files)


def stream_hourly_channel_tunes(spark: SparkSession, source: str, state_dir: str, max_files: int | None = None) -> DataFrame:
    schema = T.StructType.fromDDL("hour string, channel_id string, tune_count bigint")
    return _run_simple(spark, source, state_dir, hourly_channel_tunes, schema, max_files)


def stream_channel_change_totals(spark: SparkSession, source: str, state_dir: str, max_files: int | None = None) -> DataFrame:
    """Records and distinct devices per bucket.  The stream counts records per
    (bucket, device); each micro-batch adds them up, so both measures always
    describe the same input."""

    def per_bucket(counts: DataFrame) -> DataFrame:
        return counts.groupBy("bucket").agg(F.sum("n").alias("record_count"), F.count("device_id").alias("device_count"))

    run_until_caught_up(watch_records_per_device(read_log_stream(spark, source, max_files)), state_dir, finish=per_bucket)
    return current_result(spark, state_dir, T.StructType.fromDDL("bucket string, record_count bigint, device_count bigint"))


def stream_channel_ranking(
    spark: SparkSession, source: str, channels: DataFrame, state_dir: str, max_files: int | None = None
) -> DataFrame:
    """The named channel ranking kept current: running counts per channel
    id, joined in each micro-batch to the fixed channel dimension."""
    cached = channels.cache()
    dim = broadcast_if_small(cached)

    def finish(counts: DataFrame) -> DataFrame:
        return rank_named_channels(counts, dim)

    try:
        run_until_caught_up(channel_tune_counts(read_log_stream(spark, source, max_files)), state_dir, finish=finish)
    finally:
        cached.unpersist()
    return current_result(spark, state_dir, T.StructType.fromDDL("position bigint, label string, value bigint"))


def _events(table: str, rows: DataFrame) -> DataFrame:
    """Rows of any log as ``log``, ``event_id``, ``arrived_at``, ``device_id``, ``ms``, ``duration_ms`` and ``item``: channel, programme or product."""
    log, ms, duration, item = {
        t.TUNE_LOG: ("tune", compact_local_to_epoch_ms("event_time"), F.lit(None), "channel_id"),
        t.WATCH_LOG: ("watch", F.col("start_ms"), F.col("duration_ms"), "program_id"),
        t.PURCHASE_LOG: ("purchase", dashed_local_to_epoch_ms("purchased_at"), F.lit(None), "product_code"),
    }[table]
    return rows.select(
        F.lit(log).alias("log"), "event_id", "arrived_at", "device_id", ms.alias("ms"), duration.cast("bigint").alias("duration_ms"),
        F.col(item).alias("item"))


def _run_joined(
    spark: SparkSession, sources: dict[str, str], state_dir: str, join: BatchFn, schema: str, max_files: int | None
) -> DataFrame:
    """The result of ``join`` over the first copies of all events of several logs, kept by one stream.

    Each micro-batch adds its rows to a table of events and joins those known
    so far anew.  Of each event the earliest-arrived copy counts, so resends
    and replayed batches change nothing and late rows take their place."""
    logs = [_events(table, read_log_stream(spark, source, max_files)) for table, source in sources.items()]
    stream = reduce(DataFrame.unionByName, logs)
    events = f"{state_dir}/events"

    def take_up(batch: DataFrame) -> DataFrame:
        batch.write.mode("append").parquet(events)
        return join(dedupe_events(spark.read.schema(stream.schema).parquet(events), "log"))

    run_until_caught_up(stream, state_dir, "append", finish=take_up, name="joined")
    return current_result(spark, state_dir, T.StructType.fromDDL(schema), name="joined")


def stream_device_visits(spark: SparkSession, sources: dict[str, str], state_dir: str, max_files: int | None = None) -> DataFrame:
    """Visits to each device, kept by a stream over all three logs (``sources``: table name to files).

    A late row may join two visits that were reported apart."""
    schema = "device_id string, started_ms bigint, ended_ms bigint, tunes bigint, viewings bigint, purchases bigint"
    return _run_joined(spark, sources, state_dir, device_visits, schema, max_files)


def stream_watch_channels(
    spark: SparkSession, sources: dict[str, str], state_dir: str, max_files: int | None = None, longest_ms: int = 2 * HOUR_MS
) -> DataFrame:
    """The channel behind each programme viewing, kept by a stream over the tune and watch logs.

    It is the device's latest tune at or before the start, if at most
    ``longest_ms`` old.  A late tune corrects viewings that were matched before."""

    def match(events: DataFrame) -> DataFrame:
        tunes = events.where("log = 'tune' AND item IS NOT NULL").select("device_id", "ms", "event_id", F.col("item").alias("channel_id"))
        viewings = events.where("log = 'watch'").select("event_id", "device_id", F.col("item").alias("program_id"), "ms")
        found = with_latest_tune(viewings.select("device_id", "ms", F.struct("event_id", "program_id").alias("row")), tunes, longest_ms)
        return found.select("row.event_id", "device_id", "row.program_id", "tune.channel_id", F.col("tune.event_id").alias("tune_event_id"))

    schema = "event_id bigint, device_id string, program_id string, channel_id string, tune_event_id bigint"
    return _run_joined(spark, sources, state_dir, match, schema, max_files)


def stream_landed_files(spark: SparkSession, source: str, state_dir: str, max_files: int | None = None) -> DataFrame:
    """Landed lines read as a stream; each micro-batch goes through the same
    once-per-file loader as the batch ingest, so replayed batches and
    re-delivered files are skipped."""
    loader = LandedFileLoader(spark, f"{state_dir}/tables")

    def load(batch: DataFrame, batch_id: int) -> None:
        # The loader reads the micro-batch twice (earliest deliveries, then
        # their lines); keep it for the duration of the batch.
        batch.persist()
        try:
            loader.load(batch)
        finally:
            batch.unpersist()

    query = (
        read_log_stream(spark, source, max_files)
        .writeStream.option("checkpointLocation", f"{state_dir}/checkpoint-landed")
        .foreachBatch(load)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return loader.summary()


def stream_landed_text(spark: SparkSession, root: str, state_dir: str, max_files: int | None = None) -> DataFrame:
    """Landed text files under ``root`` (``<log>/<day>/<name>.csv``), read as
    a stream of new files and loaded once per file name like
    ``stream_landed_files``; returns the loader's summary."""
    loader = LandedFileLoader(spark, f"{state_dir}/tables")

    def load(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            loader.load(numbered_lines(batch, root))
        finally:
            batch.unpersist()

    query = (
        landed_text_stream(spark, root, max_files)
        .writeStream.option("checkpointLocation", f"{state_dir}/checkpoint-landed-text")
        .foreachBatch(load)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return loader.summary()
