"""Viewing over any range of days, answered from stored daily summaries.

A summary row holds a local day's number of records, a sketch of its devices
(HyperLogLog) and one of its durations (KLL).  Sketches of several days merge
into that of the whole range, so a range never reads the log again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..functions.times import local_day_number
from .incremental import VersionedTable, arrival_batches

# Standard errors of about 0.6% in devices and 0.4% in the rank of a duration.
DEVICES_LG_K = 15
DURATIONS_K = 800

_MERGED = {
    "records": F.sum,
    "devices": lambda c: F.hll_union_agg(c),
    "durations": lambda c: F.kll_merge_agg_bigint(c),
}


def summarise_days(watch: DataFrame) -> DataFrame:
    """``(day, records, devices, durations)``, one row per local day of ``start_ms``; ``day`` counts from 1970-01-01.

    Sketches pass over empty text, so each device id gets a letter before it."""
    return watch.where(F.col("start_ms").isNotNull()).groupBy(local_day_number("start_ms").alias("day")).agg(
        F.count(F.lit(1)).alias("records"),
        F.hll_sketch_agg(F.concat(F.lit("d"), "device_id"), DEVICES_LG_K).alias("devices"),
        F.kll_sketch_agg_bigint("duration_ms", DURATIONS_K).alias("durations"),
    )


def merge_new_rows(table: VersionedTable, watch: DataFrame) -> None:
    """Add the rows that arrived since the last merge to the stored summaries; late rows update their own day's.

    Each version of the table is named for its latest arrival, so a job that
    is run again after a stop goes on from there and counts no row twice."""
    merged = table.merged_batches()
    if merged:
        watch = watch.where(F.col("arrived_at") > F.timestamp_micros(F.lit(int(max(merged)))))
    latest = watch.agg(F.max(F.unix_micros("arrived_at"))).first()[0]
    if latest is None:
        return
    days, current = summarise_days(watch), table.current()
    if current is not None:
        days = days.unionByName(current).groupBy("day").agg(*[merge(name).alias(name) for name, merge in _MERGED.items()])
    table.commit(days, f"{latest:020d}")


def _answers(records: Column, devices: Column, durations: Column) -> list[Column]:
    """The columns of a report from merged measures."""
    known = F.kll_sketch_get_n_bigint(durations) > 0
    quantiles = [F.when(known, F.kll_sketch_get_quantile_bigint(durations, F.lit(q))).alias(f"p{q * 100:.0f}") for q in (0.5, 0.9, 0.99)]
    return [records.alias("records"), F.hll_sketch_estimate(devices).alias("devices"), *quantiles]


def viewing_between(summaries: DataFrame, first_day: str, last_day: str) -> DataFrame:
    """``(records, devices, p50, p90, p99)`` over the days ``first_day`` to ``last_day`` (``yyyy-MM-dd``), in one row."""
    number = [F.unix_date(F.lit(day).cast("date")) for day in (first_day, last_day)]
    merged = summaries.where(F.col("day").between(*number)).agg(*[merge(name).alias(name) for name, merge in _MERGED.items()])
    return merged.select(*_answers(*map(F.col, _MERGED)))


def viewing_up_to_each_day(summaries: DataFrame, lengths: Sequence[int] = (7, 28, 91)) -> DataFrame:
    """``(last_day, days, records, devices, p50, p90, p99)``: for each day with records, the ranges of so many days that end on it.

    The window reads one row per day of the log."""
    last_day = F.date_from_unix_date("day").cast("string").alias("last_day")
    reports = []
    for length in lengths:
        days = Window.orderBy("day").rangeBetween(1 - length, 0)
        merged = summaries.select("day", *[merge(name).over(days).alias(name) for name, merge in _MERGED.items()])
        reports.append(merged.select(last_day, F.lit(length).alias("days"), *_answers(*map(F.col, _MERGED))))
    report = reports[0]
    for other in reports[1:]:
        report = report.unionByName(other)
    return report


def viewing_over_date_ranges(spark: SparkSession, watch: DataFrame, state_dir: str, unit: str = "year") -> DataFrame:
    """Bring the summaries in ``state_dir`` up to date with ``watch``, one arrival period after the other, and report on them."""
    table = VersionedTable(spark, state_dir)
    for _, _, end in arrival_batches(watch, unit):
        merge_new_rows(table, watch if end is None else watch.where(F.col("arrived_at") < F.lit(end)))
    current = table.current()
    return viewing_up_to_each_day(summarise_days(watch.limit(0)) if current is None else current)
