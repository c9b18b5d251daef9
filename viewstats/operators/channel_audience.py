"""What devices tune to: viewing time, purchases, shifts and paths of channels.

Input columns of the tune log: ``event_id``, ``event_time``, ``device_id``,
``channel_id`` and ``arrived_at``.  Device and channel ids compare as exact
text, ``''`` included.  One box may send a large share of all events, so no
step sorts all events of such a device at once: they are ordered within its
hours or days, and at most one summary per hour meets its other hours.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..functions.numbers import amount_sums, sum_amount_sums, total_amount
from ..functions.times import (
    DAY_MS,
    HOUR_MS,
    LOCAL_OFFSET_MS,
    compact_local_to_epoch_ms,
    dashed_local_to_epoch_ms,
    hour_number,
    local_date_text,
)
from ..session import ROWS_PER_TASK, broadcast_if_small, dealt, staged
from .events import dedupe_events

LONGEST_VIEW_HOURS = 2
# Tunes of one device that are sorted together, see ``_channel_steps``.
TUNES_AT_ONCE = ROWS_PER_TASK // 25


def _timed_tunes(tunes: DataFrame) -> DataFrame:
    """Each tune event of a known device and time once: ``device_id``, ``hour``, ``channel_id``
    and ``at``, which orders the events of a device."""
    ms = compact_local_to_epoch_ms("event_time")
    events = dedupe_events(tunes.select("device_id", "channel_id", "event_id", "arrived_at", ms.alias("ms")))
    return events.where(F.col("device_id").isNotNull() & F.col("ms").isNotNull()).select(
        "device_id", hour_number("ms").alias("hour"), "channel_id", F.struct("ms", "event_id").alias("at")
    )


def channel_audience_by_hour(tunes: DataFrame, channels: DataFrame) -> DataFrame:
    """``(channel_id, hour, channel_name, viewing_ms, devices, share)`` per listed channel and local hour of day.

    A device views a channel until its next tune, at most two hours; the time
    is split at full hours.  ``share`` is the channel's part of all viewing of
    listed channels in that hour of day.

    Most tunes end with the next one of their hour.  Only the last tune of an
    hour looks at the device's next two hours."""
    rows = tunes.count()
    in_hour = Window.partitionBy("device_id", "hour").orderBy("at")
    events = dealt(_timed_tunes(tunes), rows, "device_id", "hour").select(
        "device_id", "hour", "channel_id", F.col("at.ms").alias("ms"),
        F.lead("at.ms").over(in_hour).alias("next"), F.first("at.ms").over(in_hour).alias("first"))

    # The last tunes of all hours of a device meet; the others stay with those of their hour.
    events = events.withColumn("ended_in", F.when(F.col("next").isNotNull(), F.col("hour")))
    following = Window.partitionBy("device_id", "ended_in").orderBy("hour").rangeBetween(1, LONGEST_VIEW_HOURS)
    latest_end = F.col("ms") + LONGEST_VIEW_HOURS * HOUR_MS
    until = F.coalesce("next", F.least(F.min("first").over(following), latest_end))
    views = dealt(events, rows, "device_id", "ended_in").withColumn("until", until).where(F.col("until") > F.col("ms"))

    split = F.transform(F.sequence("hour", hour_number(F.col("until") - 1)), lambda h: F.struct(
        h.alias("hour"), (F.least("until", (h + 1) * HOUR_MS) - F.greatest("ms", h * HOUR_MS)).alias("ms")))
    views = views.select("device_id", "channel_id", F.explode(split).alias("part"))

    hour_of_day = F.pmod(F.col("part.hour") + LOCAL_OFFSET_MS // HOUR_MS, F.lit(24)).cast("int")
    per_device = views.groupBy("channel_id", hour_of_day.alias("hour"), "device_id").agg(F.sum("part.ms").alias("ms"))
    totals = per_device.groupBy("channel_id", "hour").agg(F.sum("ms").alias("viewing_ms"), F.count(F.lit(1)).alias("devices"))
    share = F.col("viewing_ms") / F.sum("viewing_ms").over(Window.partitionBy("hour"))
    return totals.join(channels, "channel_id").select(
        "channel_id", "hour", "channel_name", "viewing_ms", "devices", share.alias("share"))


def with_latest_tune(rows: DataFrame, tunes: DataFrame, longest_ms: int | None = None) -> DataFrame:
    """``rows`` (``device_id``, ``ms`` and a struct ``row``) with ``tune``, the device's latest tune at or before ``ms``.

    ``tunes`` has ``device_id``, ``ms``, ``event_id`` and ``channel_id``, and
    ``tune`` holds the last three; of tunes at one instant it is the one with
    the highest ``event_id``.  Rows and tunes without a device or time are left out.

    Rows look for a tune within their own hour first, then take the last one
    of the device's earlier hours.

    With ``longest_ms`` only tunes at most that old count, and all rows stay,
    ``tune`` being null for those without a device or time.  This needs one
    pass: rows meet the tunes of their day and those shortly before it."""
    if longest_ms is not None:
        return _with_recent_tune(rows, tunes, longest_ms)
    known = F.col("device_id").isNotNull() & F.col("ms").isNotNull()
    hour = hour_number("ms").alias("hour")
    events = tunes.where(known).select("device_id", hour, "ms", F.struct("ms", "event_id", "channel_id").alias("tune")).unionByName(
        rows.where(known).select("device_id", hour, "ms", "row"), allowMissingColumns=True)
    so_far = Window.partitionBy("device_id", "hour").orderBy("ms").rangeBetween(Window.unboundedPreceding, 0)
    latest = events.withColumn("latest", F.max("tune").over(so_far)).where(F.col("row").isNotNull())

    earlier = Window.partitionBy("device_id").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = events.groupBy("device_id", "hour").agg(F.max("tune").alias("last"), F.count("row").alias("asking"))
    before = hours.withColumn("before", F.max("last").over(earlier)).where("asking > 0").select("device_id", "hour", "before")
    return latest.join(before, ["device_id", "hour"]).select("device_id", "ms", "row", F.coalesce("latest", "before").alias("tune"))


def _with_recent_tune(rows: DataFrame, tunes: DataFrame, longest_ms: int) -> DataFrame:
    def day(ms: Column) -> Column:
        return F.floor(ms / DAY_MS)

    ms = F.col("ms")
    # A tune also counts on a later day that starts before it is too old.
    days = F.explode(F.sequence(day(ms), day(ms + longest_ms)))
    recent = tunes.where("device_id IS NOT NULL AND ms IS NOT NULL").select(
        "device_id", days.alias("day"), "ms", F.struct("ms", "event_id", "channel_id").alias("tune"))
    # Rows without a device or time meet no tune; they are spread over all tasks.
    unknown = F.col("device_id").isNull() | ms.isNull()
    asking = rows.select("device_id", F.when(unknown, F.xxhash64("row")).otherwise(day(ms)).alias("day"), "ms", "row")

    so_far = Window.partitionBy("device_id", "day").orderBy("ms").rangeBetween(Window.unboundedPreceding, 0)
    latest = recent.unionByName(asking, allowMissingColumns=True).withColumn("latest", F.max("tune").over(so_far))
    tune = F.when(ms - F.col("latest.ms") <= longest_ms, F.col("latest"))
    return latest.where(F.col("row").isNotNull()).select("device_id", "ms", "row", tune.alias("tune"))


def purchases_by_last_channel(purchases: DataFrame, tunes: DataFrame, channels: DataFrame) -> DataFrame:
    """``(channel_id, channel_name, purchases, devices, total_amount)`` by the channel a buying device was last tuned to.

    The latest tune at or before the purchase counts, however old.  Purchases
    without such a tune form a row with a null channel."""
    bought_at = dashed_local_to_epoch_ms("purchased_at")
    bought = dedupe_events(purchases).select("device_id", "amount", bought_at.alias("ms"))
    tuned = _timed_tunes(tunes).where(F.col("channel_id").isNotNull()).select("device_id", "channel_id", "at.*")
    matched = with_latest_tune(bought.select("device_id", "ms", F.struct("amount").alias("row")), tuned)
    known = matched.select("tune.channel_id", "device_id", "row.amount")

    undated = bought.where(F.col("device_id").isNull() | F.col("ms").isNull()).select(
        F.lit(None).cast("string").alias("channel_id"), "device_id", "amount")
    per_device = known.unionByName(undated).groupBy("channel_id", "device_id").agg(
        F.count(F.lit(1)).alias("purchases"), *amount_sums("amount"))
    totals = per_device.groupBy("channel_id").agg(
        F.sum("purchases").alias("purchases"), F.count("device_id").alias("devices"), *sum_amount_sums())
    return totals.join(channels, "channel_id", "left").select(
        "channel_id", "channel_name", "purchases", "devices", total_amount().alias("total_amount"))


def channel_audience_shifts(tunes: DataFrame, channels: DataFrame) -> DataFrame:
    """``(channel_id, channel_name, shift_day, mean_before, mean_after, explained)``: the day from which the
    daily audience of a listed channel changed most.

    The log's days are split in two so that the audiences of each part differ
    least from their mean (least squares); ``explained`` is the part of the
    variance that the split removes.  Of equal splits the earliest holds.
    Channels with the same audience on all days have no row.

    Within a run of days without audience the sum of squares is convex, so only
    the days around those with audience need a look."""
    ms = compact_local_to_epoch_ms("event_time")
    timed = tunes.select("device_id", "channel_id", local_date_text(ms).alias("day")).where(F.col("day").isNotNull())
    counts = timed.groupBy("channel_id", "day").agg(F.count_distinct("device_id").alias("n"))
    counts = staged(counts, "channel-days")
    all_days = counts.select("day").distinct().withColumn("place", F.row_number().over(Window.orderBy("day")))
    all_days = all_days.withColumn("days", F.count(F.lit(1)).over(Window.partitionBy()))

    whole, so_far = Window.partitionBy("channel_id"), Window.partitionBy("channel_id").orderBy("place")
    number = F.col("n").cast("decimal(19,0)")
    daily = counts.where("n > 0").join(channels, "channel_id").join(broadcast_if_small(all_days), "day").select(
        "channel_id", "channel_name", "place", "days", "n",
        F.sum(number).over(whole).cast("decimal(19,0)").alias("total"),
        F.sum(number * number).over(whole).cast("decimal(38,0)").alias("squares"),
        F.sum(number).over(so_far).cast("decimal(19,0)").alias("until"),
    )
    split = F.explode(F.array(
        F.struct((F.col("place") - 1).alias("k"), (F.col("until") - number).cast("decimal(19,0)").alias("sum")),
        F.struct(F.col("place").alias("k"), F.col("until").alias("sum"))))
    splits = daily.select("*", split.alias("split")).where("split.k > 0 AND split.k < days")

    # The squares between the parts are apart^2 / (days * k * (days - k)).  Whole part and
    # remainder compare exactly, so equal splits stay equal.
    apart = F.expr("CAST(days * split.sum - split.k * total AS DECIMAL(19,0))")
    square, sizes = (apart * apart).cast("decimal(38,0)"), F.expr("CAST(split.k AS BIGINT) * (days - split.k)")
    rest = square % sizes.cast("decimal(19,0)")
    gain = F.struct(
        ((square - rest).cast("decimal(38,0)") / sizes).alias("whole"), (rest.cast("double") / sizes).alias("rest"),
        (-F.col("split.k")).alias("k"))
    best = splits.groupBy("channel_id", "channel_name", "days", "total", "squares").agg(
        F.max(F.struct(gain.alias("gain"), F.col("split.sum").alias("sum"))).alias("best"))
    spread = F.expr("CAST(days * squares - total * total AS DECIMAL(38,0))")
    k = -F.col("best.gain.k")
    found = best.where(spread > 0).select(
        "channel_id", "channel_name", (k + 1).alias("place"), (F.col("best.sum").cast("double") / k).alias("mean_before"),
        ((F.col("total") - F.col("best.sum")).cast("double") / (F.col("days") - k)).alias("mean_after"),
        ((F.col("best.gain.whole").cast("double") + F.col("best.gain.rest")) / spread.cast("double")).alias("explained"))
    return found.join(broadcast_if_small(all_days), "place").select(
        "channel_id", "channel_name", F.col("day").alias("shift_day"), "mean_before", "mean_after", "explained")


def _channel_steps(tunes: DataFrame) -> DataFrame:
    """The channels of each device in order, repeats in a row as one: ``device_id``, ``place`` (from 1, without gaps),
    ``channel_id`` and ``next``, the channel after it (null at the end).

    Tunes of a device are put in order at once.  Only those of a very busy one
    are ordered within its hours, and a summary per hour links these."""
    busy = tunes.groupBy("device_id").agg(F.count(F.lit(1)).alias("tunes")).where(F.col("tunes") > TUNES_AT_ONCE)
    # At most one device for each TUNES_AT_ONCE rows of the log, so the list stays small.
    events = _timed_tunes(tunes).where(F.col("channel_id").isNotNull()).join(F.broadcast(busy), "device_id", "left")
    events = events.select("device_id", F.when(F.col("tunes").isNotNull(), F.col("hour")).alias("hour"), "channel_id", "at.*")

    together = Window.partitionBy("device_id", "hour").orderBy("ms", "event_id")
    moved = ~F.lag("channel_id").over(together).eqNullSafe(F.col("channel_id"))
    runs = events.withColumn("moved", moved).where("moved").select(
        "device_id", "hour", "channel_id", F.row_number().over(together).alias("nth"), F.lead("channel_id").over(together).alias("next"))
    runs = staged(runs, "channel-runs")

    hours = runs.where("hour IS NOT NULL").groupBy("device_id", "hour").agg(
        F.count(F.lit(1)).alias("runs"), F.min_by("channel_id", "nth").alias("first"), F.min_by("next", "nth").alias("second"),
        F.max_by("channel_id", "nth").alias("last"))
    by_device = Window.partitionBy("device_id").orderBy("hour")
    same = F.coalesce((F.lag("last").over(by_device) == F.col("first")).cast("int"), F.lit(0))
    hours = hours.withColumn("same", same).where("runs > same")
    before = F.sum(F.col("runs") - F.col("same")).over(by_device) - F.col("runs")
    after = F.lead(F.when(F.col("same") == 1, F.col("second")).otherwise(F.col("first"))).over(by_device)
    hours = staged(hours.select("device_id", "hour", "same", before.alias("before"), after.alias("after")), "channel-hours")
    return runs.join(broadcast_if_small(hours), ["device_id", "hour"], "left").where("hour IS NULL OR nth > same").select(
        "device_id", (F.coalesce("before", F.lit(0)) + F.col("nth")).alias("place"), "channel_id", F.coalesce("next", "after").alias("next"))


def frequent_channel_paths(tunes: DataFrame, least_percent: int = 5, least_devices: int = 2) -> DataFrame:
    """``(path, devices)``: channels that follow one another directly on many devices.

    A path has two or more channels and is kept if at least ``least_percent`` of
    all devices and ``least_devices`` of them have it.  Several tunes in a row
    to one channel count as one.

    Paths grow by one channel per round.  A longer path can only be frequent
    where two frequent ones overlap, so each round reads just the places of the
    last round's frequent paths."""
    steps = staged(_channel_steps(tunes), "channel-steps")
    needed = max(-(-steps.select("device_id").distinct().count() * least_percent // 100), least_devices)
    paths = steps.where("next IS NOT NULL").select("device_id", "place", F.array("channel_id", "next").alias("path"))
    found = None
    while True:
        devices = paths.select("path", "device_id").distinct().groupBy("path").agg(F.count(F.lit(1)).alias("devices"))
        frequent = staged(devices.where(F.col("devices") >= needed), "frequent-paths")
        found = frequent if found is None else found.unionByName(frequent)
        if frequent.isEmpty():
            return found
        places = paths.join(broadcast_if_small(frequent.select("path")), "path", "left_semi")
        following = places.select("device_id", (F.col("place") - 1).alias("place"), F.element_at("path", -1).alias("next"))
        longer = places.join(following, ["device_id", "place"]).select(
            "device_id", "place", F.concat("path", F.array("next")).alias("path"))
        paths = staged(longer, "channel-paths")
