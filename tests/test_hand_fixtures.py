"""Small hand-made logs with exact expected results.

The rows cover quarter and year edges, a repeated row, a refund, a date with
no time, exponent notation, an empty device id, an unknown channel, ties,
buckets that sort differently as text and as numbers, and truncation of
durations toward zero.
"""

import pytest
from pyspark.sql import functions as F

from viewstats.functions.json import series_to_json
from viewstats.operators import purchases as P
from viewstats.operators import tunes as TN
from viewstats.operators import viewing as V
from viewstats.plans import reports as R
from viewstats.sources.channels import read_channel_dim

PURCHASES = [
    ("2012-03-31 23:59:59.999", 5.00),
    ("2012-04-01 00:00:00.000", 2.50),
    ("2012-04-01 00:00:00.000", 2.50),
    ("2012-06-30", -1.25),
    ("2012-12-31 08:00:00.000", 0.0),
    ("2013-01-01 00:00:00.000", 1e1),
    (None, 7.0),
]
TUNES = [
    ("9", "d1", "1"), ("9", "d1", "1"), ("9", "d2", "2"), ("9", "", "1"),
    ("10", "d1", "2"), ("10", "d3", "3"), ("10", "d3", "99"), ("10", "d3", "4"),
    (None, "d4", None),
]
WATCH = [
    ("9", "d1", 1799999), ("9", "d1", 1800001), ("9", "d2", 999),
    ("10", "d1", 7201000), ("10", "d1", -1999), ("10", None, None),
]
CHANNELS = [(1, "1\tOld"), (2, "2\t体育"), (3, " 3\tFilm One\textra"), (4, "4\t体育\r"), (5, "5\tUnwatched"), (6, "1\tNews")]


@pytest.fixture(scope="module")
def purchases(spark):
    return spark.createDataFrame(PURCHASES, "purchased_at string, amount double")


@pytest.fixture(scope="module")
def tunes(spark):
    return spark.createDataFrame(TUNES, "bucket string, device_id string, channel_id string")


@pytest.fixture(scope="module")
def watch(spark):
    return spark.createDataFrame(WATCH, "bucket string, device_id string, duration_ms bigint")


@pytest.fixture(scope="module")
def channels(spark):
    return read_channel_dim(spark.createDataFrame(CHANNELS, "line_no int, line string"))


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def series(df):
    return [(r["label"], r["value"]) for r in df.orderBy("position").collect()]


def test_purchases_by_grain(purchases):
    assert rows(P.purchases_by_day(purchases)) == [
        ("2012-03-31", 1, 5.0), ("2012-04-01", 2, 5.0), ("2012-06-30", 1, -1.25),
        ("2012-12-31", 1, 0.0), ("2013-01-01", 1, 10.0),
    ]
    assert rows(P.purchases_by_quarter(purchases)) == [
        ("2012-1", 1, 5.0), ("2012-2", 3, 3.75), ("2012-4", 1, 0.0), ("2013-1", 1, 10.0)
    ]
    assert rows(P.purchases_by_year(purchases)) == [("2012", 5, 8.75), ("2013", 1, 10.0)]


def test_rollup_is_union_of_grains(purchases):
    got = rows(P.purchases_period_rollup(purchases))
    assert len(got) == 11
    for grain in ("day", "quarter", "year"):
        assert sum(r[2] for r in got if r[0] == grain) == 6


def test_period_labels_keep_text(spark):
    df = spark.createDataFrame([("2013-3-7 10:00:00",), ("2013-03-07",), ("2013-13-01",), (None,)], "purchased_at string")
    got = P.derive_period_labels(df).select("day", "quarter", "year").collect()
    assert [tuple(r) for r in got] == [
        ("2013-3-7", "2013-1", "2013"), ("2013-03-07", "2013-1", "2013"), ("2013-13-01", "2013-5", "2013"), (None, None, None)
    ]


def test_bad_month_fails(spark):
    df = spark.createDataFrame([("2012/01/01",)], "purchased_at string")
    with pytest.raises(Exception, match="integer month"):
        P.purchases_by_quarter(df.withColumn("amount", F.lit(1.0))).collect()


def test_tune_aggregates(tunes, channels):
    assert rows(TN.distinct_bucket_devices(tunes)) == sorted(
        [("9", "d1"), ("9", "d2"), ("9", ""), ("10", "d1"), ("10", "d3")]
    )
    assert rows(TN.devices_online(tunes)) == [("10", 2), ("9", 3)]
    assert rows(TN.channel_tune_counts(tunes)) == [("1", 3), ("2", 2), ("3", 1), ("4", 1), ("99", 1)]
    assert rows(TN.join_channel_names(TN.channel_tune_counts(tunes), channels)) == [
        ("1", "News", 3), ("2", "体育", 2), ("3", "Film One", 1), ("4", "体育", 1)
    ]
    assert rows(TN.unknown_channel_tunes(TN.channel_tune_counts(tunes), channels)) == [("99", 1)]


def test_viewing_aggregates(watch):
    assert rows(V.watch_seconds(watch)) == [("10", 7200), ("9", 3599)]
    assert rows(V.watch_records_per_device(watch)) == [("10", "d1", 2), ("9", "d1", 2), ("9", "d2", 1)]
    assert rows(V.channel_change_totals(watch)) == [("10", 3, 1), ("9", 3, 2)]


def test_reports(purchases, tunes, watch, channels):
    assert series(R.report_purchases_by_day(purchases)) == [
        ("2012-03-31", 1), ("2012-04-01", 2), ("2012-06-30", 1), ("2012-12-31", 1), ("2013-01-01", 1)
    ]
    assert series(R.report_purchases_by_quarter(purchases)) == [("2012-1", 1), ("2012-2", 3), ("2012-4", 1), ("2013-1", 1)]
    assert series(R.report_purchases_by_year(purchases)) == [("2012", 5), ("2013", 1)]
    assert series(R.report_devices_online(tunes)) == [("9", 3), ("10", 2)]
    assert series(R.report_channel_ranking(tunes, channels)) == [("News", 3), ("体育", 2), ("Film One", 1), ("体育", 1)]
    assert series(R.report_watch_hours(watch)) == [(9, 0), (10, 2)]
    assert series(R.report_channel_changes(watch)) == [(9, 1), (10, 3)]


def test_period_order(spark):
    labels = ["2012-10-1", "2013", "9", "2012-9-30", "10", "2012-4", "2013-03-07", "2013-3-7"]
    df = spark.createDataFrame([(x,) for x in labels], "bucket string")
    got = [r["label"] for r in R.order_by_period_label(df).orderBy("position").collect()]
    assert got == ["9", "10", "2013", "2012-4", "2012-9-30", "2012-10-1", "2013-03-07", "2013-3-7"]


def test_bad_period_label_fails(spark):
    df = spark.createDataFrame([("2013-x-1",)], "bucket string")
    with pytest.raises(Exception, match="not an integer"):
        R.order_by_period_label(df).collect()


def test_watch_bucket_labels(spark):
    df = spark.createDataFrame([("07", "a", 3600000), ("7", "a", 3600000)], "bucket string, device_id string, duration_ms bigint")
    assert series(R.report_watch_hours(df)) == [(7, 1), (7, 1)]
    bad = spark.createDataFrame([("2012-05-01", "a", 1)], "bucket string, device_id string, duration_ms bigint")
    with pytest.raises(Exception, match="not an integer"):
        R.report_watch_hours(bad).collect()


def test_series_json(spark, watch, channels, tunes):
    assert series_to_json(R.report_watch_hours(watch)).first()["json"] == '[{"label":9,"value":0},{"label":10,"value":2}]'
    ranking = series_to_json(R.report_channel_ranking(tunes, channels)).first()["json"]
    assert ranking.startswith('[{"label":"News","value":3},{"label":"体育"')
    empty = spark.createDataFrame([], "position bigint, label string, value bigint")
    assert series_to_json(empty).first()["json"] == "[]"
    nulls = spark.createDataFrame([(1, 'a"b\\c', None)], "position bigint, label string, value bigint")
    assert series_to_json(nulls).first()["json"] == '[{"label":"a\\"b\\\\c","value":null}]'


def test_channel_dim_rules(spark):
    dim = read_channel_dim(spark.createDataFrame(CHANNELS, "line_no int, line string"))
    assert rows(dim) == [("1", "News"), ("2", "体育"), ("3", "Film One"), ("4", "体育"), ("5", "Unwatched")]
    bad = spark.createDataFrame([(1, "7")], "line_no int, line string")
    with pytest.raises(Exception, match="without a name"):
        read_channel_dim(bad).collect()


def test_top_devices_and_daily(spark):
    df = spark.createDataFrame(
        [("b", 1000, 0), ("a", 1000, 0), ("c", 999, 86_400_000 - 8 * 3_600_000), ("c", None, None)],
        "device_id string, duration_ms bigint, start_ms bigint",
    )
    top = V.top_devices_by_watch_time(V.watch_seconds_per_device(df), top=2).collect()
    assert [(r["rank"], r["device_id"]) for r in top] == [(1, "a"), (2, "b")]
    daily = rows(V.daily_viewing_summary(df))
    assert daily == [("1970-01-01", 2, 2, 2), ("1970-01-02", 1, 1, 0)]
