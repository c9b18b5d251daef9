"""When devices watch: sessions, simultaneous viewers and retention.

Device ids compare as exact text, ``''`` included.  Days and months are local
(GMT+8).  Repeated rows change nothing.  Rows without a device or a valid time
are left out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..functions.times import (
    DAY_MS,
    LOCAL_OFFSET_MS,
    compact_local_to_epoch_ms,
    local_date_text,
    local_day_number,
)
from ..session import dealt

SESSION_GAP_MS = 2 * 3600 * 1000


def _joined(spans: DataFrame, keys: list[str], gap_ms: int) -> DataFrame:
    """Spans (``start``, ``end``) of the same ``keys``, joined where the next starts at most ``gap_ms`` after the last."""
    in_order = Window.partitionBy(*keys).orderBy("start", "end")
    opens = F.coalesce(F.col("start") - F.lag("end").over(in_order) > gap_ms, F.lit(True)).cast("int")
    numbered = spans.withColumn("opens", opens).withColumn("nth", F.sum("opens").over(in_order))
    return numbered.groupBy(*keys, "nth").agg(F.min("start").alias("start"), F.max("end").alias("end")).drop("nth")


def device_tune_sessions(tunes: DataFrame, gap_ms: int = SESSION_GAP_MS) -> DataFrame:
    """``(device_id, day, sessions, total_ms, longest_ms)``: tune events no more
    than ``gap_ms`` apart form a session, which belongs to the day it starts on.

    Events are joined within each day first.  That leaves at most a dozen spans
    a day for the pass over a whole device, however busy the box is."""
    events = tunes.select("device_id", compact_local_to_epoch_ms("event_time").alias("start")).where(
        F.col("device_id").isNotNull() & F.col("start").isNotNull()
    )
    events = events.select("device_id", local_day_number("start").alias("on_day"), "start", F.col("start").alias("end"))
    rows = tunes.count()
    spans = _joined(dealt(events, rows, "device_id", "on_day"), ["device_id", "on_day"], gap_ms).drop("on_day")
    length = F.col("end") - F.col("start")
    return _joined(dealt(spans, rows, "device_id"), ["device_id"], gap_ms).groupBy("device_id", local_date_text("start").alias("day")).agg(
        F.count(F.lit(1)).alias("sessions"), F.sum(length).alias("total_ms"), F.max(length).alias("longest_ms")
    )


def peak_concurrent_viewers(watch: DataFrame) -> DataFrame:
    """``(day, peak_devices, peak_ms)``: the most devices watching at one
    instant of each local day, and the first such instant.

    Records are cut at midnight, and of each only the time that the device's
    earlier records leave free counts.  Starts and ends are summed per instant;
    the running total is taken per minute first and then within the minutes, so
    no task holds a whole day."""
    start, end = F.col("start_ms"), F.col("start_ms") + F.col("duration_ms")
    records = watch.where(start.isNotNull() & F.col("device_id").isNotNull() & (F.col("duration_ms") > 0)).select(
        "device_id", start.alias("start"), end.alias("end"),
        F.explode(F.sequence(local_day_number(start), local_day_number(end - 1))).alias("day"),
    )
    midnight = F.col("day").cast("bigint") * DAY_MS - LOCAL_OFFSET_MS
    views = records.select(
        "device_id", "day", F.greatest("start", midnight).alias("start"), F.least("end", midnight + DAY_MS).alias("end")
    )
    earlier = Window.partitionBy("device_id", "day").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    free = views.withColumn("start", F.greatest("start", F.max("end").over(earlier))).where("start < end")

    def change(at: str, by: int) -> Column:
        return F.struct(F.col(at).alias("ms"), F.lit(by).alias("by"))

    changes = free.select("day", F.explode(F.array(change("start", 1), change("end", -1))).alias("c"))
    changes = changes.groupBy("day", F.expr("c.ms div 60000").alias("minute"), "c.ms").agg(F.sum("c.by").alias("by"))
    by_minute = Window.partitionBy("day").orderBy("minute").rowsBetween(Window.unboundedPreceding, -1)
    minutes = changes.groupBy("day", "minute").agg(F.sum("by").alias("by")).select(
        "day", "minute", F.coalesce(F.sum("by").over(by_minute), F.lit(0)).alias("before")
    )
    in_minute = F.sum("by").over(Window.partitionBy("day", "minute").orderBy("ms"))
    watching = changes.withColumn("since", in_minute).join(minutes, ["day", "minute"])
    peak = F.max(F.struct((F.col("before") + F.col("since")).alias("devices"), (-F.col("ms")).alias("ms")))
    return watching.groupBy("day").agg(peak.alias("peak")).select(
        F.date_add(F.lit("1970-01-01").cast("date"), F.col("day")).cast("string").alias("day"),
        F.col("peak.devices").alias("peak_devices"), (-F.col("peak.ms")).alias("peak_ms"),
    )


def device_retention(tunes: DataFrame, watch: DataFrame) -> DataFrame:
    """``(cohort, month, cohort_devices, active_devices)``: of the devices first
    active in month ``cohort``, how many are active in ``month``.

    Both logs are reduced to distinct (device, month) pairs before devices are
    looked at as a whole."""
    times = tunes.select("device_id", compact_local_to_epoch_ms("event_time").alias("ms")).unionByName(
        watch.select("device_id", F.col("start_ms").alias("ms"))
    )
    active = times.where(F.col("device_id").isNotNull() & F.col("ms").isNotNull()).select(
        "device_id", F.substring(local_date_text("ms"), 1, 7).alias("month")
    ).distinct()
    cohorts = active.withColumn("cohort", F.min("month").over(Window.partitionBy("device_id")))
    counts = cohorts.groupBy("cohort", "month").agg(F.count(F.lit(1)).alias("active_devices"))
    # Every device of a cohort is active in its first month.
    size = F.max(F.when(F.col("month") == F.col("cohort"), F.col("active_devices"))).over(Window.partitionBy("cohort"))
    return counts.select("cohort", "month", size.alias("cohort_devices"), "active_devices")
