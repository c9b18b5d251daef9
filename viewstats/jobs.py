"""One entry point per query: ``job(spark, tables_dir) -> DataFrame``.

``tables_dir`` holds the Parquet tables ``tune_log``, ``watch_log``,
``purchase_log``, ``channel_list`` and ``log_lines``.  Each job loads only the
columns it needs, so Parquet column pruning applies, and returns a lazy
DataFrame; jobs that keep state or write files put them under the session's
work folder (``spark.checkpoint.dir``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .functions.json import series_to_json as _series_to_json
from .operators import audience, channel_audience, device_use, events, programmes, purchases, tunes, viewing
from .plans import date_ranges, export, incremental, landed_reports, reports
from .session import broadcast_if_small, new_run_dir, staged
from .sinks import series as series_sink
from .sources import channels as channel_source
from .sources import landed
from .sources import tables as t
from .streaming import running


# --- sources ------------------------------------------------------------------

def _dim(spark: SparkSession, tables_dir: str) -> DataFrame:
    return channel_source.read_channel_dim(t.channel_list(spark, tables_dir))


def _small_dim(spark: SparkSession, tables_dir: str) -> DataFrame:
    return broadcast_if_small(_dim(spark, tables_dir))


def read_channel_dim(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Channel id to name, one row per id; later lines of the list win."""
    return _dim(spark, tables_dir)


def scan_positional_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed line with its comma-separated fields (no quoting, trailing empties dropped)."""
    return landed.scan_positional_log(t.log_lines(spark, tables_dir))


def read_purchase_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed purchase rows from landed purchase lines; a damaged line fails the job."""
    return landed.read_purchase_lines(t.log_lines(spark, tables_dir))


def read_tune_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed tune rows from landed tune lines; a damaged line fails the job."""
    return landed.read_tune_lines(t.log_lines(spark, tables_dir))


def read_watch_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed watch rows from landed watch lines; a damaged line fails the job."""
    return landed.read_watch_lines(t.log_lines(spark, tables_dir))


def validate_log_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each damaged landed line with its log and reason."""
    return landed.validate_log_lines(t.log_lines(spark, tables_dir))


def quarantine_malformed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write typed tables per log and a quarantine table into a fresh run
    folder; return ``(log_name, good, quarantined)`` read back from them."""
    out = new_run_dir(spark, "quarantine")
    classified = landed.classify_lines(t.log_lines(spark, tables_dir))
    classified.write.parquet(f"{out}/classified")
    staged = spark.read.parquet(f"{out}/classified")
    landed.write_split(staged, lambda log: f"{out}/typed/{log}", f"{out}/quarantine")
    counts = None
    for log in landed.LOG_NAMES:
        part = spark.read.parquet(f"{out}/typed/{log}").agg(F.lit(log).alias("log_name"), F.count(F.lit(1)).alias("good"))
        counts = part if counts is None else counts.unionByName(part)
    bad = spark.read.parquet(f"{out}/quarantine").groupBy("log_name").agg(F.count(F.lit(1)).alias("quarantined"))
    present = staged.select("log_name").distinct()
    return present.join(counts, "log_name", "left").join(bad, "log_name", "left").select(
        "log_name",
        F.coalesce("good", F.lit(0)).cast("bigint").alias("good"),
        F.coalesce("quarantined", F.lit(0)).cast("bigint").alias("quarantined"),
    )


def ingest_landed_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load landed files in three successive runs by arrival time into a
    fresh state folder; the result equals a single run's."""
    return incremental.ingest_landed_files(spark, t.log_lines(spark, tables_dir), new_run_dir(spark, "ingest"), runs=3)


# --- repeated rows --------------------------------------------------------------

def dedupe_tune_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The tune log with one row per event id, the earliest-arrived copy."""
    return events.dedupe_events(t.tune_log(spark, tables_dir, *t.TUNE_COLUMNS))


def dedupe_purchase_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The purchase log with one row per event id, the earliest-arrived copy."""
    return events.dedupe_events(t.purchase_log(spark, tables_dir, *t.PURCHASE_COLUMNS))


def upsert_tune_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tune events merged batch by batch in arrival order into a table keyed by event id."""
    log = t.tune_log(spark, tables_dir, *t.TUNE_COLUMNS)
    return incremental.upsert_tune_events(spark, log, new_run_dir(spark, "tune-events"))


def repeated_event_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, distinct events, repeated ids and exact copies per typed log."""
    parts = [
        events.repeated_event_summary(t.tune_log(spark, tables_dir, *t.TUNE_COLUMNS), "tune"),
        events.repeated_event_summary(t.watch_log(spark, tables_dir, *t.WATCH_COLUMNS), "watch"),
        events.repeated_event_summary(t.purchase_log(spark, tables_dir, *t.PURCHASE_COLUMNS), "purchase"),
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def approx_distinct_devices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct device ids over all three logs together."""
    return events.approx_distinct_devices(
        t.tune_log(spark, tables_dir, "device_id"),
        t.watch_log(spark, tables_dir, "device_id"),
        t.purchase_log(spark, tables_dir, "device_id"),
    )


# --- purchases --------------------------------------------------------------------

def _purchases(spark: SparkSession, tables_dir: str) -> DataFrame:
    return t.purchase_log(spark, tables_dir, "purchased_at", "amount")


def derive_period_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Purchase rows with their day, quarter and year text labels."""
    log = t.purchase_log(spark, tables_dir, "event_id", "amount", "arrived_at", "purchased_at")
    return purchases.derive_period_labels(log).select("event_id", "amount", "arrived_at", "day", "quarter", "year")


def purchases_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Purchase count and amount total per day label."""
    return purchases.purchases_by_day(_purchases(spark, tables_dir))


def purchases_by_quarter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Purchase count and amount total per quarter label."""
    return purchases.purchases_by_quarter(_purchases(spark, tables_dir))


def purchases_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Purchase count and amount total per year label."""
    return purchases.purchases_by_year(_purchases(spark, tables_dir))


def purchases_period_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Purchase count and amount total at day, quarter and year grain, tagged by grain."""
    return purchases.purchases_period_rollup(_purchases(spark, tables_dir))


def approx_purchase_amount_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile purchase amount per year."""
    return purchases.approx_purchase_amount_quantiles(_purchases(spark, tables_dir))


def normalize_purchase_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Purchase local time text (dashed, GMT+8) as epoch milliseconds."""
    return purchases.normalize_purchase_times(t.purchase_log(spark, tables_dir, "event_id", "purchased_at"))


def merge_daily_purchase_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-day purchase totals kept current batch by batch in arrival order."""
    log = t.purchase_log(spark, tables_dir, "purchased_at", "amount", "arrived_at")
    return incremental.merge_daily_purchase_totals(spark, log, new_run_dir(spark, "daily-totals"))


# --- tunes ------------------------------------------------------------------------

def _tunes(spark: SparkSession, tables_dir: str, *cols: str) -> DataFrame:
    return t.tune_log(spark, tables_dir, *cols)


def distinct_bucket_devices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct (tune bucket, device) pairs."""
    return tunes.distinct_bucket_devices(_tunes(spark, tables_dir, "bucket", "device_id"))


def devices_online(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact distinct devices with a tune event per bucket."""
    return tunes.devices_online(_tunes(spark, tables_dir, "bucket", "device_id"))


def approx_devices_online(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct devices per tune bucket, from HLL sketches."""
    return tunes.approx_devices_online(_tunes(spark, tables_dir, "bucket", "device_id"))


def devices_online_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct devices per day, quarter and year of the tune buckets."""
    return tunes.devices_online_rollup(_tunes(spark, tables_dir, "bucket", "device_id"))


def device_active_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per device: distinct buckets, tune count, first and last bucket in period order."""
    return tunes.device_active_days(_tunes(spark, tables_dir, "bucket", "device_id"))


def channel_tune_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tune events per channel id, unknown ids included."""
    return tunes.channel_tune_counts(_tunes(spark, tables_dir, "channel_id"))


def join_channel_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tune counts of listed channels with their names."""
    counts = tunes.channel_tune_counts(_tunes(spark, tables_dir, "channel_id"))
    return tunes.join_channel_names(counts, _small_dim(spark, tables_dir))


def unknown_channel_tunes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tune counts of channel ids the list does not know."""
    counts = tunes.channel_tune_counts(_tunes(spark, tables_dir, "channel_id"))
    return tunes.unknown_channel_tunes(counts, _small_dim(spark, tables_dir))


def order_by_weight(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Channel ids ranked by tune count, then id."""
    return tunes.order_by_weight(tunes.channel_tune_counts(_tunes(spark, tables_dir, "channel_id")))


def order_by_period_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct tune buckets numbered in period order."""
    return reports.order_by_period_label(_tunes(spark, tables_dir, "bucket"), "bucket")


def top_channels_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten most-tuned listed channels of each tune bucket."""
    return tunes.top_channels_per_bucket(_tunes(spark, tables_dir, "bucket", "channel_id"), _small_dim(spark, tables_dir))


def channel_switches_per_bucket(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tune events that move a device to a new channel, and active devices, per bucket."""
    return tunes.channel_switches_per_bucket(_tunes(spark, tables_dir, *t.TUNE_COLUMNS))


def approx_arrival_lag_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Arrival delay percentiles and maximum per local event day."""
    return tunes.arrival_lag_quantiles(_tunes(spark, tables_dir, "event_time", "arrived_at"))


def normalize_event_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tune event time text (compact, GMT+8) as epoch milliseconds."""
    return tunes.normalize_event_times(_tunes(spark, tables_dir, "event_id", "event_time"))


# --- viewing ----------------------------------------------------------------------

def _watch(spark: SparkSession, tables_dir: str, *cols: str) -> DataFrame:
    return t.watch_log(spark, tables_dir, *cols)


def derive_watch_seconds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Watch records with the duration truncated to whole seconds."""
    return viewing.derive_watch_seconds(_watch(spark, tables_dir, "event_id", "bucket", "device_id", "duration_ms"))


def watch_seconds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole seconds watched per watch bucket."""
    return viewing.watch_seconds(_watch(spark, tables_dir, "bucket", "duration_ms"))


def watch_records_per_device(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Watch records per (bucket, device)."""
    return viewing.watch_records_per_device(_watch(spark, tables_dir, "bucket", "device_id"))


def channel_change_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Watch records and distinct devices per watch bucket."""
    return viewing.channel_change_totals(_watch(spark, tables_dir, "bucket", "device_id"))


def watch_seconds_per_device(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Watch records and whole seconds per device."""
    return viewing.watch_seconds_per_device(_watch(spark, tables_dir, "device_id", "duration_ms"))


def top_devices_by_watch_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The hundred devices with the most whole seconds watched."""
    per_device = viewing.watch_seconds_per_device(_watch(spark, tables_dir, "device_id", "duration_ms"))
    return viewing.top_devices_by_watch_time(per_device)


def daily_viewing_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records, devices and whole seconds per local day of the viewing start."""
    return viewing.daily_viewing_summary(_watch(spark, tables_dir, "start_ms", "device_id", "duration_ms"))


def approx_watch_duration_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile duration per watch bucket."""
    return viewing.approx_watch_duration_quantiles(_watch(spark, tables_dir, "bucket", "duration_ms"))


def localize_event_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Watch start instants as GMT+8 local time text, dashed and compact."""
    return viewing.localize_event_times(_watch(spark, tables_dir, "event_id", "start_ms"))


# --- reports ------------------------------------------------------------------------

def report_purchases_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Purchases per year as an ordered series."""
    return reports.report_purchases_by_year(t.purchase_log(spark, tables_dir, "purchased_at"))


def report_purchases_by_quarter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Purchases per quarter as an ordered series."""
    return reports.report_purchases_by_quarter(t.purchase_log(spark, tables_dir, "purchased_at"))


def report_purchases_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Purchases per day label as an ordered series."""
    return reports.report_purchases_by_day(t.purchase_log(spark, tables_dir, "purchased_at"))


def report_devices_online(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct devices per tune bucket as an ordered series."""
    return reports.report_devices_online(_tunes(spark, tables_dir, "bucket", "device_id"))


def report_channel_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listed channels by tune count, labelled by name."""
    return reports.report_channel_ranking(_tunes(spark, tables_dir, "channel_id"), _small_dim(spark, tables_dir))


def report_watch_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole hours watched per watch bucket, integer labels ascending."""
    return reports.report_watch_hours(_watch(spark, tables_dir, "bucket", "duration_ms"))


def report_channel_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Watch records per active device per watch bucket, truncated."""
    return reports.report_channel_changes(_watch(spark, tables_dir, "bucket", "device_id"))


def _all_series(spark: SparkSession, tables_dir: str, stage: bool) -> dict[str, DataFrame]:
    return export.build_report_series(
        t.purchase_log(spark, tables_dir, "purchased_at"),
        _tunes(spark, tables_dir, "bucket", "device_id", "channel_id"),
        _watch(spark, tables_dir, "bucket", "device_id", "duration_ms"),
        _dim(spark, tables_dir),
        stage_dir=new_run_dir(spark, "report-inputs") if stage else None,
    )


def export_all_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the seven reports as text folders under a fresh run folder."""
    return export.export_series_text(spark, _all_series(spark, tables_dir, stage=True), new_run_dir(spark, "reports"))


def export_all_reports_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The seven JSON arrays.  The shared aggregates are staged first:
    within one plan Catalyst pushes each report's grain filter below the
    aggregation, so the branches would not share a scan."""
    return export.export_series_json(_all_series(spark, tables_dir, stage=True))


def write_series_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the purchases-by-year series as text and read the file back."""
    path = new_run_dir(spark, "series-text")
    series_sink.write_series_text(report_purchases_by_year(spark, tables_dir), path)
    return series_sink.read_series_text(spark, path)


def series_to_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The watch-hours series as one ordered JSON array."""
    return _series_to_json(report_watch_hours(spark, tables_dir))


def channel_ranking_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The channel ranking as one ordered JSON array."""
    return _series_to_json(report_channel_ranking(spark, tables_dir))


def export_reports_from_landed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seven reports straight from landed lines: each file's earliest
    delivery, malformed lines quarantined, the rest typed and reported."""
    lines = landed.first_deliveries(t.log_lines(spark, tables_dir))
    return landed_reports.export_reports_from_lines(spark, lines, _dim(spark, tables_dir), new_run_dir(spark, "reports"))


# --- streams ------------------------------------------------------------------------

def stream_purchases_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Purchase totals per day kept by a stream over the purchase log."""
    return running.stream_purchases_by_day(spark, t.table_files_pattern(tables_dir, t.PURCHASE_LOG), new_run_dir(spark, "stream"))


def stream_devices_online(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct devices per bucket kept by a stream over the tune log."""
    return running.stream_devices_online(spark, t.table_files_pattern(tables_dir, t.TUNE_LOG), new_run_dir(spark, "stream"))


def stream_channel_tune_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tune counts per channel id kept by a stream over the tune log."""
    return running.stream_channel_tune_counts(spark, t.table_files_pattern(tables_dir, t.TUNE_LOG), new_run_dir(spark, "stream"))


def stream_channel_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The named channel ranking kept by a stream over the tune log."""
    return running.stream_channel_ranking(
        spark, t.table_files_pattern(tables_dir, t.TUNE_LOG), _dim(spark, tables_dir), new_run_dir(spark, "stream")
    )


def stream_watch_seconds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole seconds per watch bucket kept by a stream over the watch log."""
    return running.stream_watch_seconds(spark, t.table_files_pattern(tables_dir, t.WATCH_LOG), new_run_dir(spark, "stream"))


def stream_channel_change_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records and distinct devices per watch bucket kept by streams."""
    return running.stream_channel_change_totals(spark, t.table_files_pattern(tables_dir, t.WATCH_LOG), new_run_dir(spark, "stream"))


def stream_hourly_channel_tunes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tune events per channel and local event hour kept by a stream."""
    return running.stream_hourly_channel_tunes(spark, t.table_files_pattern(tables_dir, t.TUNE_LOG), new_run_dir(spark, "stream"))


def stream_landed_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed files loaded once each by a stream, with a quarantine."""
    return running.stream_landed_files(spark, t.table_files_pattern(tables_dir, t.LOG_LINES), new_run_dir(spark, "stream"))


def _log_files(tables_dir: str, *tables: str) -> dict[str, str]:
    return {table: t.table_files_pattern(tables_dir, table) for table in tables}


def stream_device_visits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visits to each device with their tunes, viewings and purchases, kept by a stream over all three logs."""
    return running.stream_device_visits(spark, _log_files(tables_dir, t.TUNE_LOG, t.WATCH_LOG, t.PURCHASE_LOG), new_run_dir(spark, "stream"))


def stream_watch_channels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The channel behind each programme viewing, kept by a stream over the tune and watch logs."""
    return running.stream_watch_channels(spark, _log_files(tables_dir, t.TUNE_LOG, t.WATCH_LOG), new_run_dir(spark, "stream"))


# --- added reports ------------------------------------------------------------------

def report_purchase_revenue_by_quarter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Amount total per quarter as an ordered series."""
    return reports.report_purchase_revenue_by_quarter(_purchases(spark, tables_dir))


def channel_ranking_by_quarter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listed channels ranked by tune events within each quarter."""
    return tunes.channel_ranking_by_quarter(_tunes(spark, tables_dir, "bucket", "channel_id"), _small_dim(spark, tables_dir))


def programme_popularity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Watch records, devices and whole seconds and hours per programme."""
    return viewing.programme_popularity(_watch(spark, tables_dir, "program_id", "device_id", "duration_ms"))


def purchases_by_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Purchase count, buying devices and amount total per product code."""
    return purchases.purchases_by_product(t.purchase_log(spark, tables_dir, "product_code", "device_id", "amount"))


def device_tune_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tune sessions per device and day: their number, total and longest length."""
    return audience.device_tune_sessions(_tunes(spark, tables_dir, "device_id", "event_time"))


def peak_concurrent_viewers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The most devices watching at one instant of each day, and when."""
    return audience.peak_concurrent_viewers(_watch(spark, tables_dir, "start_ms", "device_id", "duration_ms"))


def device_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Devices by first active month that are still active in each later month."""
    return audience.device_retention(
        _tunes(spark, tables_dir, "device_id", "event_time"), _watch(spark, tables_dir, "device_id", "start_ms"))


def daily_revenue_in_cny(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Purchase revenue per day, converted at the rates of the day."""
    return purchases.daily_revenue_in_cny(
        t.purchase_log(spark, tables_dir, "event_id", "amount", "currency", "purchased_at", "arrived_at"),
        t.read_table(spark, tables_dir, t.CURRENCY_RATES))


# --- audiences ----------------------------------------------------------------------

_TUNED = ("event_id", "event_time", "device_id", "channel_id", "arrived_at")


def channel_audience_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Viewing time, devices and share of each listed channel per local hour of day."""
    return channel_audience.channel_audience_by_hour(_tunes(spark, tables_dir, *_TUNED), _small_dim(spark, tables_dir))


def purchases_by_last_channel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Purchases, buying devices and amounts by the channel the device was last tuned to."""
    return channel_audience.purchases_by_last_channel(
        t.purchase_log(spark, tables_dir, "event_id", "device_id", "amount", "purchased_at", "arrived_at"),
        _tunes(spark, tables_dir, *_TUNED), _small_dim(spark, tables_dir))


def channel_audience_shifts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The day from which each listed channel's daily audience changed most."""
    return channel_audience.channel_audience_shifts(
        _tunes(spark, tables_dir, "event_time", "device_id", "channel_id"), _small_dim(spark, tables_dir))


def frequent_channel_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sequences of channels that at least one device in twenty steps through."""
    return channel_audience.frequent_channel_paths(_tunes(spark, tables_dir, *_TUNED))


def related_programmes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten programmes whose audiences overlap most with each programme's own."""
    return programmes.related_programmes(_watch(spark, tables_dir, "device_id", "program_id"))


def recommend_programmes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten programmes for each device that are related to those it has watched."""
    watch = _watch(spark, tables_dir, "device_id", "program_id")
    return programmes.recommend_programmes(watch, staged(programmes.related_programmes(watch), "related-programmes"))


def device_survival_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The estimated share of devices still in use by days since first use."""
    return device_use.device_survival_curve(
        _tunes(spark, tables_dir, "device_id", "event_time"), _watch(spark, tables_dir, "device_id", "start_ms"))


def overlapping_viewing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Devices whose viewing records overlap in time, with recorded and covered time."""
    return device_use.overlapping_viewing(_watch(spark, tables_dir, "event_id", "start_ms", "device_id", "duration_ms", "arrived_at"))


def viewing_over_date_ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records, devices and typical durations over the 7, 28 and 91 days up to each day, from stored daily summaries."""
    watch = _watch(spark, tables_dir, "start_ms", "device_id", "duration_ms", "arrived_at")
    return date_ranges.viewing_over_date_ranges(spark, watch, new_run_dir(spark, "viewing-summaries"))
