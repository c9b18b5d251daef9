"""Exporting the seven reports as text folders or JSON arrays.

Report names are fixed by the report interface and kept for compatibility
with existing consumers of the export.
"""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.json import series_to_json
from ..functions.numbers import truncating_div
from ..functions.periods import day_label, quarter_label, readable_label, readable_quarter_label, year_label
from ..session import broadcast_if_small, new_run_dir, run_jobs
from ..sinks.series import write_series_text
from . import reports

# Output names of the seven reports, in the order they are produced.
REPORT_NAMES = (
    "PurchaseResultByYear",
    "PurchaseResultBySeason",
    "PurchaseResultByDay",
    "ProgramWatchedResultChannelChange",
    "ProgramWatchedResultTime",
    "ChannelTuneResultChannelWatched",
    "ChannelTuneResultDeviceOnline",
)


def report_inputs(purchases: DataFrame, tunes: DataFrame, watch: DataFrame, skip_unreadable: bool = False) -> dict[str, DataFrame]:
    """The three shared aggregates behind the seven reports, one scan of
    each log:

    * ``purchase_counts`` ``(grain, label, value)``: purchases per day,
      quarter and year label, from per-day counts expanded to the grains;
    * ``tune_counts`` ``(gid, bucket, device_id, channel_id, n)``: tune rows
      per (bucket, device) and per channel from one ``Expand`` over the tune
      rows (``gid`` 1 for the pairs, 6 for the channels);
    * ``watch_counts`` ``(bucket, device_id, n, seconds)``: watch records and
      whole seconds per (bucket, device).

    A purchase whose period label cannot be read fails the job; with
    ``skip_unreadable`` it is left out of that grain only.
    """
    per_day = (
        purchases.where(F.col("purchased_at").isNotNull())
        .groupBy(day_label("purchased_at").alias("day"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    day, quarter, year = F.col("day"), quarter_label("day"), year_label("day")
    if skip_unreadable:
        day, quarter, year = readable_label(day), readable_quarter_label("day"), readable_label(year)
    labelled = per_day.select(day.alias("day"), quarter.alias("quarter"), year.alias("year"), "n")
    by_grain = labelled.groupingSets([["day"], ["quarter"], ["year"]], "day", "quarter", "year").agg(
        F.sum("n").alias("value"), F.grouping_id().alias("gid")
    )
    purchase_counts = by_grain.select(
        F.when(F.col("gid") == 3, "day").when(F.col("gid") == 5, "quarter").otherwise("year").alias("grain"),
        F.coalesce("day", "quarter", "year").alias("label"),
        "value",
    ).where(F.col("label").isNotNull())
    tune_counts = tunes.groupingSets(
        [["bucket", "device_id"], ["channel_id"]], "bucket", "device_id", "channel_id"
    ).agg(F.count(F.lit(1)).alias("n"), F.grouping_id().alias("gid"))
    watch_counts = (
        watch.where(F.col("bucket").isNotNull())
        .select("bucket", "device_id", truncating_div("duration_ms", 1000).alias("seconds"))
        .groupBy("bucket", "device_id")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("seconds").alias("seconds"))
    )
    return {"purchase_counts": purchase_counts, "tune_counts": tune_counts, "watch_counts": watch_counts}


def series_from_inputs(inputs: dict[str, DataFrame], channels: DataFrame) -> dict[str, DataFrame]:
    """The seven series by output name, from ``report_inputs``."""
    pc = inputs["purchase_counts"]

    def purchases_at(grain: str) -> DataFrame:
        return reports.in_period_order(pc.where(F.col("grain") == grain), "label", "value")

    tc = inputs["tune_counts"]
    pairs = tc.where((F.col("gid") == 1) & F.col("bucket").isNotNull())
    online = pairs.groupBy("bucket").agg(F.count("device_id").alias("device_count"))
    per_channel = tc.where((F.col("gid") == 6) & F.col("channel_id").isNotNull()).select(
        "channel_id", F.col("n").alias("tune_count")
    )
    wc = inputs["watch_counts"]
    per_bucket = wc.groupBy("bucket").agg(
        F.sum("n").alias("record_count"),
        F.count("device_id").alias("device_count"),
        F.coalesce(F.sum("seconds"), F.lit(0)).alias("watch_seconds"),
    )
    series = {
        "PurchaseResultByYear": purchases_at("year"),
        "PurchaseResultBySeason": purchases_at("quarter"),
        "PurchaseResultByDay": purchases_at("day"),
        "ProgramWatchedResultChannelChange": reports.channel_changes_series(per_bucket),
        "ProgramWatchedResultTime": reports.watch_hours_series(per_bucket),
        "ChannelTuneResultChannelWatched": reports.rank_named_channels(per_channel, channels),
        "ChannelTuneResultDeviceOnline": reports.in_period_order(online, "bucket", "device_count"),
    }
    return {name: series[name] for name in REPORT_NAMES}


def build_report_series(
    purchases: DataFrame,
    tunes: DataFrame,
    watch: DataFrame,
    channels: DataFrame,
    stage_dir: str | None = None,
    skip_unreadable: bool = False,
) -> dict[str, DataFrame]:
    """The seven series by output name.

    ``purchases`` needs ``purchased_at``; ``tunes`` needs ``bucket``,
    ``device_id`` and ``channel_id``; ``watch`` needs ``bucket``,
    ``device_id`` and ``duration_ms``; ``channels`` is the dimension from
    ``read_channel_dim``.  With ``stage_dir`` (a new folder) the three
    shared aggregates are written there once and every series reads them back, so each log is
    scanned once for all seven reports."""
    inputs = report_inputs(purchases, tunes, watch, skip_unreadable)
    if stage_dir is not None:
        spark = purchases.sparkSession
        run_jobs([(lambda df=df, name=name: df.write.parquet(f"{stage_dir}/{name}")) for name, df in inputs.items()])
        inputs = {name: spark.read.parquet(f"{stage_dir}/{name}") for name in inputs}
    return series_from_inputs(inputs, broadcast_if_small(channels))


def export_series_text(spark: SparkSession, series: dict[str, DataFrame], out_dir: str) -> DataFrame:
    """Write every series as ``<out_dir>/<name>`` and return ``(report,
    lines)``.

    All series are computed in one job and staged in a run folder of their
    own (partitioned by report), so that a failing report stops the export
    before any earlier output is replaced.  Each staged series is then
    written as its text folder; the line counts are read from the stage."""
    stage = new_run_dir(spark, "export-stage")
    parts = [
        df.select(F.lit(name).alias("report"), "position", F.col("label").cast("string").alias("label"), "value")
        for name, df in series.items()
    ]
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    union.write.partitionBy("report").parquet(stage)
    staged = spark.read.parquet(stage)
    run_jobs(
        [
            (lambda name=name: write_series_text(
                staged.where(F.col("report") == name).drop("report"), f"{out_dir.rstrip('/')}/{name}"
            ))
            for name in series
        ]
    )
    names = spark.createDataFrame([(n,) for n in series], "report string")
    counts = staged.groupBy("report").agg(F.count(F.lit(1)).alias("lines"))
    return names.join(counts, "report", "left").select(
        "report", F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines")
    )


def export_series_json(series: dict[str, DataFrame]) -> DataFrame:
    """``(report, json)``: each series as one ordered JSON array."""
    parts = [series_to_json(df).select(F.lit(name).alias("report"), "json") for name, df in series.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
