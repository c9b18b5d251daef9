"""Aggregates over the programme-viewing (watch) log.

Input columns: ``bucket`` (local hour label, kept as text so ``'07'`` and
``'7'`` stay apart), ``device_id``, ``duration_ms``, ``start_ms`` and
``event_id``.  Durations are truncated to whole seconds per record, toward
zero, before any sum.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..functions.numbers import truncating_div
from ..functions.times import epoch_ms_to_compact_local, epoch_ms_to_dashed_local, local_date_text

# Rank error of the duration quantile sketches is 1 / accuracy = 0.001, a
# tenth of the 0.01 a percentile dashboard needs.
QUANTILE_ACCURACY = 1_000


def derive_watch_seconds(watch: DataFrame) -> DataFrame:
    """Add ``seconds`` = ``duration_ms`` div 1000, truncated toward zero."""
    return watch.withColumn("seconds", truncating_div("duration_ms", 1000))


def watch_seconds(watch: DataFrame) -> DataFrame:
    """``(bucket, watch_seconds)``: per-record whole seconds summed per
    bucket; null durations add nothing and an all-null bucket gives 0."""
    return (
        watch.where(F.col("bucket").isNotNull())
        .select("bucket", truncating_div("duration_ms", 1000).alias("seconds"))
        .groupBy("bucket")
        .agg(F.coalesce(F.sum("seconds"), F.lit(0)).cast("bigint").alias("watch_seconds"))
    )


def watch_records_per_device(watch: DataFrame) -> DataFrame:
    """``(bucket, device_id, record_count)`` for non-null pairs."""
    return (
        watch.where(F.col("bucket").isNotNull() & F.col("device_id").isNotNull())
        .groupBy("bucket", "device_id")
        .agg(F.count(F.lit(1)).alias("record_count"))
    )


def channel_change_totals(watch: DataFrame) -> DataFrame:
    """``(bucket, record_count, device_count)``: every watch record counts as
    one change; devices are the distinct non-null ids active in the bucket.
    Planned as two aggregation steps (per bucket and device, then per
    bucket) with no ``Expand``."""
    return (
        watch.where(F.col("bucket").isNotNull())
        .groupBy("bucket")
        .agg(F.count(F.lit(1)).alias("record_count"), F.count_distinct("device_id").alias("device_count"))
    )


def watch_seconds_per_device(watch: DataFrame) -> DataFrame:
    """``(device_id, records, watch_seconds)`` over the whole log."""
    return (
        watch.where(F.col("device_id").isNotNull())
        .select("device_id", truncating_div("duration_ms", 1000).alias("seconds"))
        .groupBy("device_id")
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.coalesce(F.sum("seconds"), F.lit(0)).cast("bigint").alias("watch_seconds"),
        )
    )


def top_devices_by_watch_time(per_device: DataFrame, top: int = 100) -> DataFrame:
    """The ``top`` devices by whole seconds watched, then id.  ``orderBy`` +
    ``limit`` plans a per-partition top-k and a small merge, so the device
    list is never sorted in one task; ranks are numbered on the ``top``
    survivors only."""
    order = [F.col("watch_seconds").desc(), F.col("device_id").asc()]
    best = per_device.orderBy(*order).limit(top)
    return best.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "device_id", "records", "watch_seconds"
    )


def daily_viewing_summary(watch: DataFrame) -> DataFrame:
    """Per local (GMT+8) calendar day of the viewing start: records,
    distinct devices and whole seconds watched."""
    return (
        watch.where(F.col("start_ms").isNotNull())
        .select(
            local_date_text("start_ms").alias("day"),
            "device_id",
            truncating_div("duration_ms", 1000).alias("seconds"),
        )
        .groupBy("day")
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.count_distinct("device_id").alias("devices"),
            F.coalesce(F.sum("seconds"), F.lit(0)).cast("bigint").alias("watch_seconds"),
        )
    )


def approx_watch_duration_quantiles(watch: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile duration per bucket."""
    rows = watch.where(F.col("bucket").isNotNull() & F.col("duration_ms").isNotNull())
    q = F.percentile_approx("duration_ms", [0.5, 0.9, 0.99], accuracy)
    return rows.groupBy("bucket").agg(q.alias("q")).select(
        "bucket",
        F.col("q")[0].cast("bigint").alias("p50"),
        F.col("q")[1].cast("bigint").alias("p90"),
        F.col("q")[2].cast("bigint").alias("p99"),
    )


def localize_event_times(watch: DataFrame) -> DataFrame:
    """``(event_id, start_ms, local_time, compact_time)`` at GMT+8."""
    return watch.select(
        "event_id",
        "start_ms",
        epoch_ms_to_dashed_local("start_ms").alias("local_time"),
        epoch_ms_to_compact_local("start_ms").alias("compact_time"),
    )


def programme_popularity(watch: DataFrame) -> DataFrame:
    """Per programme code: watch records, distinct devices (non-null ids),
    whole seconds watched (per-record truncation) and those seconds as whole
    hours.  Rows without a programme code are left out."""
    per_programme = (
        watch.where(F.col("program_id").isNotNull())
        .select("program_id", "device_id", truncating_div("duration_ms", 1000).alias("seconds"))
        .groupBy("program_id")
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.count_distinct("device_id").alias("devices"),
            F.coalesce(F.sum("seconds"), F.lit(0)).cast("bigint").alias("watch_seconds"),
        )
    )
    return per_programme.withColumn("watch_hours", F.expr("watch_seconds div 3600"))
