"""Plan shapes: everything stays in the JVM, scans read only the needed
columns, the dimension join is a broadcast, the rollup scans once."""

import pytest

from viewstats import jobs

PURE = [
    "scan_positional_log", "validate_log_lines", "read_channel_dim", "dedupe_tune_events", "dedupe_purchase_events",
    "repeated_event_summary", "approx_distinct_devices", "derive_period_labels", "purchases_by_day",
    "purchases_by_quarter", "purchases_by_year", "purchases_period_rollup", "approx_purchase_amount_quantiles",
    "normalize_purchase_times", "distinct_bucket_devices", "devices_online", "approx_devices_online",
    "devices_online_rollup", "device_active_days", "channel_tune_counts", "join_channel_names",
    "unknown_channel_tunes", "order_by_weight", "order_by_period_label", "top_channels_per_day",
    "channel_switches_per_bucket", "approx_arrival_lag_quantiles", "normalize_event_times", "derive_watch_seconds",
    "watch_seconds", "watch_records_per_device", "channel_change_totals", "watch_seconds_per_device",
    "top_devices_by_watch_time", "daily_viewing_summary", "approx_watch_duration_quantiles", "localize_event_times",
    "report_purchases_by_year", "report_purchases_by_quarter", "report_purchases_by_day", "report_devices_online",
    "report_channel_ranking", "report_watch_hours", "report_channel_changes", "series_to_json",
    "channel_ranking_json", "export_all_reports_json", "report_purchase_revenue_by_quarter", "channel_ranking_by_quarter",
    "programme_popularity", "purchases_by_product",
]
PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", PURE)
def test_no_python_in_plan(spark, small_tables, name):
    text = plan(getattr(jobs, name)(spark, small_tables))
    assert not any(node in text for node in PYTHON_NODES), text


def test_scan_reads_only_needed_columns(spark, small_tables):
    text = plan(jobs.channel_tune_counts(spark, small_tables))
    assert "ReadSchema: struct<channel_id:string>" in text


def test_dimension_join_is_broadcast(spark, small_tables):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        text = plan(jobs.join_channel_names(spark, small_tables))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert "BroadcastHashJoin" in text


def test_rollup_scans_once(spark, small_tables):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        text = plan(jobs.purchases_period_rollup(spark, small_tables))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert text.count("FileScan") == 1 and "Expand" in text


def test_event_summary_combines_before_shuffles(spark, small_tables):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        from viewstats.operators.events import repeated_event_summary
        from viewstats.sources import tables as t

        text = plan(repeated_event_summary(t.tune_log(spark, small_tables), "tune"))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    # Whole rows are combined map-side before the first shuffle, and per id
    # before the second.
    assert text.count("Exchange hashpartitioning") == 2
    first_exchange = text.index("Exchange hashpartitioning")
    assert "HashAggregate" in text[first_exchange:] and "partial_count" in text[first_exchange:]


def test_switches_read_the_log_once(spark, small_tables):
    plan = jobs.channel_switches_per_bucket(spark, small_tables)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan") == 1


def test_active_days_use_hash_aggregates(spark, small_tables):
    plan = jobs.device_active_days(spark, small_tables)._jdf.queryExecution().executedPlan().toString()
    assert "SortAggregate" not in plan and "ObjectHashAggregate" not in plan
