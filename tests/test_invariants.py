"""Invariants that hold for any input: grains add up, known and unknown
channels cover the counts exactly once, partitioning does not change
results, and empty input gives empty output."""

import pytest
from pyspark.sql import functions as F

from tests.oracle import _spark_rows
from viewstats.operators import purchases as P
from viewstats.operators import tunes as TN
from viewstats.operators import viewing as V
from viewstats.plans import reports as R
from viewstats.sources import tables as t
from viewstats.sources.channels import read_channel_dim


@pytest.fixture(scope="module")
def logs(spark, odd_tables):
    return {
        "purchases": t.purchase_log(spark, odd_tables).cache(),
        "tunes": t.tune_log(spark, odd_tables).cache(),
        "watch": t.watch_log(spark, odd_tables).cache(),
        "channels": read_channel_dim(t.channel_list(spark, odd_tables)).cache(),
    }


def bag(df):
    return sorted(_spark_rows(df), key=repr)


def test_rollup_grains_add_up(logs):
    rows = logs["purchases"].where(F.col("purchased_at").isNotNull()).count()
    got = P.purchases_period_rollup(logs["purchases"]).groupBy("grain").agg(F.sum("purchase_count")).collect()
    assert {r[0]: r[1] for r in got} == {"day": rows, "quarter": rows, "year": rows}


def test_known_and_unknown_cover_counts(logs):
    counts = TN.channel_tune_counts(logs["tunes"])
    known = TN.join_channel_names(counts, logs["channels"]).select("channel_id", "tune_count")
    unknown = TN.unknown_channel_tunes(counts, logs["channels"])
    assert bag(known.unionByName(unknown)) == bag(counts)


def test_channel_changes_at_least_one(logs):
    values = [r["value"] for r in R.report_channel_changes(logs["watch"]).collect()]
    assert all(v is None or v >= 1 for v in values)


@pytest.mark.parametrize(
    "op",
    [
        lambda L: P.purchases_by_day(L["purchases"]),
        lambda L: R.report_purchases_by_quarter(L["purchases"]),
        lambda L: TN.devices_online(L["tunes"]),
        lambda L: TN.channel_switches_per_bucket(L["tunes"]),
        lambda L: TN.device_active_days(L["tunes"]),
        lambda L: V.daily_viewing_summary(L["watch"]),
        lambda L: R.report_watch_hours(L["watch"]),
    ],
)
def test_partitioning_changes_nothing(logs, op):
    shuffled = {k: (v.repartition(7, F.rand(seed=3)) if k != "channels" else v) for k, v in logs.items()}
    assert bag(op(shuffled)) == bag(op(logs))


@pytest.mark.parametrize(
    "op",
    [
        lambda L: P.purchases_period_rollup(L["purchases"]),
        lambda L: R.report_purchases_by_day(L["purchases"]),
        lambda L: TN.devices_online_rollup(L["tunes"]),
        lambda L: R.report_channel_ranking(L["tunes"], L["channels"]),
        lambda L: TN.top_channels_per_bucket(L["tunes"], L["channels"]),
        lambda L: TN.channel_switches_per_bucket(L["tunes"]),
        lambda L: V.channel_change_totals(L["watch"]),
        lambda L: V.top_devices_by_watch_time(V.watch_seconds_per_device(L["watch"])),
    ],
)
def test_empty_input_gives_empty_output(logs, op):
    empty = {k: (v.limit(0) if k != "channels" else v) for k, v in logs.items()}
    assert op(empty).count() == 0
