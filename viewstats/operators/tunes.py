"""Aggregates over the channel-tune log.

Input columns: ``bucket`` (local day label), ``device_id``, ``channel_id``,
``event_time`` (compact local time), ``event_id`` and ``arrived_at``.  Ids
compare as exact text: ``''`` is a device and a stray space makes a
different id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..functions.periods import period_order_columns, quarter_label, year_label
from ..functions.times import compact_local_to_epoch_ms
from ..session import broadcast_if_small
from .events import dedupe_events

# Rank error of the arrival-lag quantile sketches is 1 / accuracy = 0.0005,
# a tenth of the 0.005 the sizing use needs; sketches stay small per day.
QUANTILE_ACCURACY = 2_000
# log2 of the number of HLL buckets in the distinct-count sketches: 2^16
# buckets give a relative standard error of about 0.4%, and a sketch of at
# most 32 KB whatever the number of devices.
SKETCH_LG_K = 16


def distinct_bucket_devices(tunes: DataFrame) -> DataFrame:
    """Distinct ``(bucket, device_id)`` pairs, nulls left out.  The map-side
    partial aggregation collapses a very active box before the shuffle."""
    return (
        tunes.where(F.col("bucket").isNotNull() & F.col("device_id").isNotNull())
        .select("bucket", "device_id")
        .distinct()
    )


def devices_online(tunes: DataFrame) -> DataFrame:
    """``(bucket, device_count)``: exact distinct devices per bucket.  One
    tune event makes a device online; there is no session logic."""
    return (
        tunes.where(F.col("bucket").isNotNull())
        .groupBy("bucket")
        .agg(F.count_distinct("device_id").alias("device_count"))
    )


def approx_devices_online(tunes: DataFrame, lg_k: int = SKETCH_LG_K) -> DataFrame:
    """``(bucket, device_count)`` estimated with an HLL sketch per bucket.
    Sketches are built map-side and merged, so no device list is shuffled;
    small buckets are counted exactly by the sketch's list mode.  Sketches pass over
    empty text, so each id gets a letter before it."""
    return (
        tunes.where(F.col("bucket").isNotNull())
        .groupBy("bucket")
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg(F.concat(F.lit("d"), "device_id"), lg_k)).alias("device_count"))
    )


def channel_tune_counts(tunes: DataFrame) -> DataFrame:
    """``(channel_id, tune_count)`` over the whole log, unknown ids kept."""
    return (
        tunes.where(F.col("channel_id").isNotNull())
        .groupBy("channel_id")
        .agg(F.count(F.lit(1)).alias("tune_count"))
    )


def join_channel_names(counts: DataFrame, channels: DataFrame) -> DataFrame:
    """Counts of listed channels with their names; unknown ids dropped.

    ``channels`` is the small dimension from ``read_channel_dim``; callers
    pass it through ``broadcast_if_small``.  Counts are aggregated before the
    join, so only one row per channel meets the dimension."""
    return counts.join(channels, "channel_id", "inner").select("channel_id", "channel_name", "tune_count")


def unknown_channel_tunes(counts: DataFrame, channels: DataFrame) -> DataFrame:
    """Counts of channel ids the list does not know (the ranking's drops)."""
    return counts.join(channels.select("channel_id"), "channel_id", "left_anti").select("channel_id", "tune_count")


def order_by_weight(counts: DataFrame) -> DataFrame:
    """``(position, channel_id, tune_count)`` ranked by count descending,
    then id.  The input has one row per channel, so the single ordered
    window sees only a few hundred rows."""
    w = Window.orderBy(F.col("tune_count").desc(), F.col("channel_id").asc())
    return counts.select(F.row_number().over(w).cast("bigint").alias("position"), "channel_id", "tune_count")


def devices_online_rollup(tunes: DataFrame) -> DataFrame:
    """``(grain, period, device_count)`` at day, quarter and year grain.

    Distinct pairs are formed first; each pair then expands into its three
    period labels and is counted once per period, so a device online on many
    days of a quarter counts once for the quarter.  Labels are parsed once per
    bucket, not per pair."""
    pairs = distinct_bucket_devices(tunes)
    periods = _buckets(tunes).select("bucket", quarter_label("bucket").alias("quarter"), year_label("bucket").alias("year"))
    labelled = pairs.join(broadcast_if_small(periods), "bucket").withColumnRenamed("bucket", "day")
    agg = labelled.groupingSets([["day"], ["quarter"], ["year"]], "day", "quarter", "year").agg(
        F.count_distinct("device_id").alias("device_count"), F.grouping_id().alias("gid")
    )
    # grouping_id bits are (day, quarter, year); a set bit means "rolled up".
    grain = F.when(F.col("gid") == 3, "day").when(F.col("gid") == 5, "quarter").otherwise("year")
    return agg.select(
        grain.alias("grain"), F.coalesce("day", "quarter", "year").alias("period"), "device_count"
    )


def _buckets(tunes: DataFrame) -> DataFrame:
    """The distinct buckets in which a known device was online."""
    return tunes.where(F.col("bucket").isNotNull() & F.col("device_id").isNotNull()).select("bucket").distinct()


def device_active_days(tunes: DataFrame) -> DataFrame:
    """Per device: distinct buckets, tune count and first and last bucket in
    period order.  Counts per (device, bucket) come first, so the per-device
    step sees at most one row per bucket even for a very busy box.  Buckets are
    numbered in period order once, and devices compare the numbers."""
    per_bucket = (
        tunes.where(F.col("bucket").isNotNull() & F.col("device_id").isNotNull())
        .groupBy("device_id", "bucket")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    in_order = Window.orderBy(*period_order_columns("bucket"))
    places = broadcast_if_small(_buckets(tunes).select("bucket", F.row_number().over(in_order).alias("place")))
    devices = per_bucket.join(places, "bucket").groupBy("device_id").agg(
        F.count(F.lit(1)).alias("active_buckets"),
        F.sum("n").alias("tunes"),
        F.min("place").alias("first"),
        F.max("place").alias("last"),
    )
    first = places.select(F.col("place").alias("first"), F.col("bucket").alias("first_bucket"))
    last = places.select(F.col("place").alias("last"), F.col("bucket").alias("last_bucket"))
    return devices.join(first, "first").join(last, "last").select(
        "device_id", "active_buckets", "tunes", "first_bucket", "last_bucket"
    )


def top_channels_per_bucket(tunes: DataFrame, channels: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` most-tuned listed channels in each bucket with names.

    Counts per (bucket, channel) are aggregated first; the per-bucket
    ranking window then holds at most one row per channel."""
    counts = (
        tunes.where(F.col("bucket").isNotNull() & F.col("channel_id").isNotNull())
        .groupBy("bucket", "channel_id")
        .agg(F.count(F.lit(1)).alias("tune_count"))
    )
    named = counts.join(channels, "channel_id", "inner")
    w = Window.partitionBy("bucket").orderBy(F.col("tune_count").desc(), F.col("channel_id").asc())
    return (
        named.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= top)
        .select("bucket", F.col("rank").cast("int"), "channel_id", "channel_name", "tune_count")
    )


def channel_switches_per_bucket(tunes: DataFrame) -> DataFrame:
    """``(bucket, switches, devices)``: tune events that move a device to a
    different channel than its previous event.

    Events are first reduced to one per ``event_id`` (earliest arrival).  A
    device's events are ordered by ``event_time`` then ``event_id``.  To keep
    one busy box from landing in a single task, switches are first counted
    inside each (device, local hour) chunk, which leaves one row per chunk and
    bucket.  A device's rows then meet in time order, and the first event of
    each chunk is compared with the last one before it.  Chunks are named by the
    hour prefix of the event time, which agrees with the text order of the full
    time.
    """
    kept = dedupe_events(tunes).where(
        F.col("event_time").isNotNull() & F.col("device_id").isNotNull() & F.col("channel_id").isNotNull()
    ).select("bucket", "device_id", F.substring("event_time", 1, 10).alias("chunk"),
             F.struct("event_time", "event_id", "channel_id").alias("event"))

    in_chunk = Window.partitionBy("device_id", "chunk").orderBy("event")
    moved = F.lag("event.channel_id").over(in_chunk) != F.col("event.channel_id")
    chunks = kept.withColumn("moved", moved).groupBy("device_id", "chunk", "bucket").agg(
        F.count_if("moved").alias("moves"), F.min("event").alias("first"), F.max("event").alias("last")
    )

    by_device = Window.partitionBy("device_id").orderBy("first")
    before = F.max("last").over(by_device.rowsBetween(Window.unboundedPreceding, -1))
    opens = ~F.lag("chunk").over(by_device).eqNullSafe(F.col("chunk"))
    linked = chunks.select("bucket", "device_id", "moves", "first", before.alias("before"), opens.alias("opens"))
    crossing = F.col("opens") & F.coalesce(F.col("before.channel_id") != F.col("first.channel_id"), F.lit(False))
    return (
        linked.where(F.col("bucket").isNotNull())
        .groupBy("bucket")
        .agg(F.sum(F.col("moves") + crossing.cast("int")).cast("bigint").alias("switches"),
             F.count_distinct("device_id").alias("devices"))
    )


def arrival_lag_quantiles(tunes: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per local event day (first eight characters of ``event_time``): the
    approximate 50th, 95th and 99th percentile and exact maximum of arrival
    delay in milliseconds (arrival instant minus event instant at GMT+8)."""
    lag = F.unix_millis("arrived_at") - compact_local_to_epoch_ms("event_time")
    rows = tunes.where(F.col("event_time").isNotNull()).select(
        F.substring("event_time", 1, 8).alias("day"), lag.alias("lag_ms")
    )
    q = F.percentile_approx("lag_ms", [0.5, 0.95, 0.99], accuracy)
    return rows.groupBy("day").agg(q.alias("q"), F.max("lag_ms").alias("max_lag_ms")).select(
        "day",
        F.col("q")[0].cast("bigint").alias("p50"),
        F.col("q")[1].cast("bigint").alias("p95"),
        F.col("q")[2].cast("bigint").alias("p99"),
        F.col("max_lag_ms").cast("bigint"),
    )


def normalize_event_times(tunes: DataFrame) -> DataFrame:
    """``(event_id, event_time, epoch_ms)`` from compact local time at
    GMT+8; null or malformed text gives null."""
    return tunes.select("event_id", "event_time", compact_local_to_epoch_ms("event_time").alias("epoch_ms"))


def channel_ranking_by_quarter(tunes: DataFrame, channels: DataFrame) -> DataFrame:
    """Listed channels ranked by tune events within each quarter of the tune
    buckets (``year-q`` labels as for purchases).  Counts per (bucket,
    channel) come first, so quarter labels are parsed once per day and
    channel; the join and the per-quarter window then see one row per
    channel."""
    per_bucket = (
        tunes.where(F.col("bucket").isNotNull() & F.col("channel_id").isNotNull())
        .groupBy("bucket", "channel_id")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    counts = (
        per_bucket.select(quarter_label("bucket").alias("quarter"), "channel_id", "n")
        .groupBy("quarter", "channel_id")
        .agg(F.sum("n").alias("tune_count"))
    )
    named = counts.join(channels, "channel_id", "inner")
    w = Window.partitionBy("quarter").orderBy(F.col("tune_count").desc(), F.col("channel_id").asc())
    return named.select(
        "quarter", F.row_number().over(w).cast("int").alias("rank"), "channel_id", "channel_name", "tune_count"
    )
