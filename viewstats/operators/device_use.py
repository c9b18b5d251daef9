"""How long and how plausibly devices are in use.

Device ids compare as exact text, ``''`` included.  Rows without a device or a
valid time are left out.  Days are local (GMT+8).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..functions.times import HOUR_MS, compact_local_to_epoch_ms, hour_number, local_day_number
from .events import dedupe_events


def device_survival_curve(tunes: DataFrame, watch: DataFrame, lost_after_days: int = 60) -> DataFrame:
    """``(age, at_risk, lost, survival)``: the share of devices still in use so many days after their first use.

    A device is lost at the age of its last active day if that lies more than
    ``lost_after_days`` before the latest active day of any device.  Others have
    lasted at least that long and count as at risk until then (the
    Kaplan-Meier estimate).

    Each device shrinks to its first and last day before any shuffle; the
    curve is then drawn over one row per age."""
    days = tunes.select("device_id", local_day_number(compact_local_to_epoch_ms("event_time")).alias("day")).unionByName(
        watch.select("device_id", local_day_number("start_ms").alias("day")))
    devices = days.where(F.col("device_id").isNotNull() & F.col("day").isNotNull()).groupBy("device_id").agg(
        F.min("day").alias("first"), F.max("day").alias("last"))
    spans = devices.groupBy((F.col("last") - F.col("first")).alias("age"), "last").agg(F.count(F.lit(1)).alias("devices"))
    gone = F.col("last") < F.max("last").over(Window.partitionBy()) - lost_after_days
    ages = spans.withColumn("gone", gone).groupBy("age").agg(
        F.sum("devices").alias("devices"), F.sum(F.when(F.col("gone"), F.col("devices")).otherwise(0)).alias("lost"))
    at_risk = F.sum("devices").over(Window.orderBy(F.col("age").desc()))
    curve = ages.withColumn("at_risk", at_risk)
    survival = F.product(1 - F.col("lost") / F.col("at_risk")).over(Window.orderBy("age"))
    return curve.select("age", "at_risk", "lost", survival.alias("survival"))


def overlapping_viewing(watch: DataFrame) -> DataFrame:
    """``(device_id, records, recorded_ms, covered_ms, most_at_once)`` of devices with viewing records that overlap in time.

    Records that only touch do not overlap.  Starts and ends are added up per
    instant, then within each hour of a device, and one row per hour carries
    the running number on, so a box with very many records is spread over tasks."""
    length = F.col("duration_ms")
    records = dedupe_events(watch).where(F.col("device_id").isNotNull() & F.col("start_ms").isNotNull() & (length > 0))
    ends = F.array(
        F.struct(F.col("start_ms").alias("ms"), F.lit(1).alias("by"), length.alias("recorded")),
        F.struct((F.col("start_ms") + length).alias("ms"), F.lit(-1).alias("by"), F.lit(0).cast("bigint").alias("recorded")))
    changes = records.select("device_id", F.explode(ends).alias("c")).groupBy("device_id", hour_number("c.ms").alias("hour"), "c.ms").agg(
        F.sum("c.by").alias("by"), F.count_if(F.col("c.by") > 0).alias("records"), F.sum("c.recorded").alias("recorded"))

    in_hour = Window.partitionBy("device_id", "hour").orderBy("ms")
    changes = changes.withColumns({"since": F.sum("by").over(in_hour), "next": F.lead("ms").over(in_hour)})
    by_device = Window.partitionBy("device_id").orderBy("hour")
    hours = changes.groupBy("device_id", "hour").agg(F.sum("by").alias("by"), F.min("ms").alias("first")).select(
        "device_id", "hour", (F.sum("by").over(by_device) - F.col("by")).alias("before"), F.lead("first").over(by_device).alias("then"))
    running = changes.join(hours, ["device_id", "hour"]).withColumn("running", F.col("before") + F.col("since"))
    until = F.coalesce("next", "then")
    return running.groupBy("device_id").agg(
        F.sum("records").alias("records"), F.sum("recorded").alias("recorded_ms"),
        F.sum(F.when(F.col("running") > 0, until - F.col("ms"))).alias("covered_ms"), F.max("running").alias("most_at_once"),
    ).where("most_at_once > 1")


def device_visits(activities: DataFrame, gap_ms: int = 2 * HOUR_MS) -> DataFrame:
    """``(device_id, started_ms, ended_ms, tunes, viewings, purchases)``: spells of activity on a device.

    ``activities`` has ``log``, ``device_id``, ``ms`` and ``duration_ms``.  An
    activity begins a new visit if it starts more than ``gap_ms`` after all
    earlier ones of the device have ended.

    Activities of one day are joined first, which leaves at most a dozen spans
    a day for the pass over a whole device."""
    counts = {"tunes": "tune", "viewings": "watch", "purchases": "purchase"}
    length = F.greatest(F.coalesce("duration_ms", F.lit(0)), F.lit(0))
    spans = activities.where(F.col("device_id").isNotNull() & F.col("ms").isNotNull()).select(
        "device_id", local_day_number("ms").alias("day"), F.col("ms").alias("started_ms"), (F.col("ms") + length).alias("ended_ms"),
        *[(F.col("log") == log).cast("bigint").alias(name) for name, log in counts.items()])
    for keys in (["device_id", "day"], ["device_id"]):
        in_order = Window.partitionBy(*keys).orderBy("started_ms", "ended_ms")
        ended = F.max("ended_ms").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
        opens = F.coalesce(F.col("started_ms") - ended > gap_ms, F.lit(True)).cast("int")
        numbered = spans.withColumn("opens", opens).withColumn("nth", F.sum("opens").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
        spans = numbered.groupBy(*keys, "nth").agg(
            F.min("started_ms").alias("started_ms"), F.max("ended_ms").alias("ended_ms"), *[F.sum(c).alias(c) for c in counts]).drop("nth")
    return spans.select("device_id", "started_ms", "ended_ms", *counts)
