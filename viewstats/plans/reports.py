"""The seven ordered report series.

A series is a DataFrame ``(position bigint, label, value bigint)``; position
is 1-based and records the report's order, so it survives any later
shuffle.  Each series has one row per label (days, quarters, buckets or
channels), so the single ordered window that numbers it sees a few thousand
rows at most, never raw events.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..functions.numbers import int_or_fail
from ..functions.periods import day_label, period_order_key, quarter_label, year_label
from ..operators.tunes import channel_tune_counts, devices_online, join_channel_names
from ..operators.viewing import channel_change_totals, watch_seconds


def _numbered(df: DataFrame, order: list, label, value) -> DataFrame:
    return df.select(
        F.row_number().over(Window.orderBy(*order)).cast("bigint").alias("position"),
        label.alias("label"),
        value.cast("bigint").alias("value"),
    )


def in_period_order(counts: DataFrame, label: str, value: str) -> DataFrame:
    """Number rows in period order of the text column ``label``."""
    return _numbered(counts, [period_order_key(label)], F.col(label), F.col(value))


def order_by_period_label(labels: DataFrame, label: str = "bucket") -> DataFrame:
    """``(position, label)`` for the distinct non-null labels of ``label``."""
    distinct = labels.where(F.col(label).isNotNull()).select(label).distinct()
    return distinct.select(
        F.row_number().over(Window.orderBy(period_order_key(label))).cast("bigint").alias("position"),
        F.col(label).alias("label"),
    )


def _purchase_counts(purchases: DataFrame, label) -> DataFrame:
    per_day = (
        purchases.where(F.col("purchased_at").isNotNull())
        .groupBy(day_label("purchased_at").alias("day"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return per_day.groupBy(label(F.col("day")).alias("label")).agg(F.sum("n").alias("value"))


def report_purchases_by_day(purchases: DataFrame) -> DataFrame:
    """Purchases per day label (count only; the amount is not used)."""
    return in_period_order(_purchase_counts(purchases, lambda d: d), "label", "value")


def report_purchases_by_quarter(purchases: DataFrame) -> DataFrame:
    """Purchases per quarter label ``year-q``."""
    return in_period_order(_purchase_counts(purchases, quarter_label), "label", "value")


def report_purchases_by_year(purchases: DataFrame) -> DataFrame:
    """Purchases per year label."""
    return in_period_order(_purchase_counts(purchases, year_label), "label", "value")


def report_devices_online(tunes: DataFrame) -> DataFrame:
    """Distinct devices per tune bucket, in period order."""
    return in_period_order(devices_online(tunes), "bucket", "device_count")


def report_channel_ranking(tunes: DataFrame, channels: DataFrame) -> DataFrame:
    """Listed channels by tune count, highest first, ties by channel id;
    labelled by channel name (two ids sharing a name stay two rows)."""
    return rank_named_channels(channel_tune_counts(tunes), channels)


def rank_named_channels(counts: DataFrame, channels: DataFrame) -> DataFrame:
    """Series of listed channels from per-channel counts, highest first."""
    named = join_channel_names(counts, channels)
    return _numbered(
        named,
        [F.col("tune_count").desc(), F.col("channel_id").asc()],
        F.col("channel_name"),
        F.col("tune_count"),
    )


def _hour_label(bucket: str = "bucket"):
    return int_or_fail(bucket, "watch bucket is not an integer")


def report_watch_hours(watch: DataFrame) -> DataFrame:
    """Whole hours watched per bucket text; integer labels ascending.  The
    per-record whole seconds are summed and then truncated to hours."""
    return watch_hours_series(watch_seconds(watch))


def watch_hours_series(per_bucket: DataFrame) -> DataFrame:
    """Series from ``(bucket, watch_seconds)`` rows."""
    per_bucket = per_bucket.withColumn("label", _hour_label())
    return _numbered(
        per_bucket,
        [F.col("label").asc(), F.col("bucket").asc()],
        F.col("label"),
        F.expr("watch_seconds div 3600"),
    )


def report_channel_changes(watch: DataFrame) -> DataFrame:
    """Truncated mean of watch records per active device per bucket text;
    null where a bucket has no non-null device."""
    return channel_changes_series(channel_change_totals(watch))


def channel_changes_series(totals: DataFrame) -> DataFrame:
    """Series from ``(bucket, record_count, device_count)`` rows."""
    totals = totals.withColumn("label", _hour_label())
    return _numbered(
        totals,
        [F.col("label").asc(), F.col("bucket").asc()],
        F.col("label"),
        F.expr("record_count div nullif(device_count, 0)"),
    )


def report_purchase_revenue_by_quarter(purchases: DataFrame) -> DataFrame:
    """Amount total per quarter label in period order, refunds included;
    the measure the purchase aggregates carry but the count reports drop.
    ``value`` is a double (null if a quarter has no non-null amount)."""
    from ..operators.purchases import purchases_by_quarter

    totals = purchases_by_quarter(purchases)
    return totals.select(
        F.row_number().over(Window.orderBy(period_order_key("quarter"))).cast("bigint").alias("position"),
        F.col("quarter").alias("label"),
        F.col("total_amount").alias("value"),
    )
