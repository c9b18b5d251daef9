"""Streams resumed from their saved progress end with the batch answer.

The test lands a log as several files in arrival order: part of them before
a first run, the rest before a restart from the same checkpoint.
"""

import pytest
import shutil
from pathlib import Path

from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tests.oracle import _spark_rows, compare
from viewstats.operators import purchases, tunes, viewing
from viewstats.plans import incremental
from viewstats.plans.reports import report_channel_ranking
from viewstats.reference_sql import reference_sql
from viewstats.session import staged
from viewstats.sources import tables as t
from viewstats.sources.channels import read_channel_dim
from viewstats.streaming import running


def same(a, b):
    return sorted(_spark_rows(a), key=repr) == sorted(_spark_rows(b), key=repr)


def land_in_parts(log, folder, parts=4):
    """Write ``log`` as ``parts`` files by arrival time; return the paths of
    the per-part folders, oldest first."""
    # Parts follow distinct arrival times, so one delivery stays in one file.
    times = log.select("arrived_at").distinct().withColumn("_part", F.ntile(parts).over(Window.orderBy("arrived_at")))
    ordered = log.join(times, "arrived_at").select(*log.columns, "_part")
    paths = []
    for i in range(1, parts + 1):
        path = f"{folder}/part-{i}"
        ordered.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def stream_in_two_runs(spark, log, tmp_path, run):
    staged = land_in_parts(log, str(tmp_path / "staged"))
    landing = tmp_path / "landing"
    landing.mkdir()
    state = str(tmp_path / "state")


    def land(i):
        src = next(p for p in Path(staged[i]).iterdir() if p.suffix == ".parquet")
        shutil.copy(src, landing / f"arrival-{i}.parquet")

    land(0)
    land(1)
    run(str(landing), state)
    land(2)
    land(3)
    first = run(str(landing), state)
    again = run(str(landing), state)
    return first, again


@pytest.fixture(scope="module")
def tune(spark, odd_tables):
    return t.tune_log(spark, odd_tables).cache()


@pytest.fixture(scope="module")
def watch(spark, odd_tables):
    return t.watch_log(spark, odd_tables).cache()


def test_devices_online(spark, tune, tmp_path):
    got, again = stream_in_two_runs(spark, tune, tmp_path, lambda s, st: running.stream_devices_online(spark, s, st, 1))
    assert same(got, tunes.devices_online(tune)) and same(again, got)


def test_channel_counts_and_ranking(spark, tune, odd_tables, tmp_path):
    got, _ = stream_in_two_runs(spark, tune, tmp_path, lambda s, st: running.stream_channel_tune_counts(spark, s, st, 1))
    assert same(got, tunes.channel_tune_counts(tune))
    dim = read_channel_dim(t.channel_list(spark, odd_tables))
    got, _ = stream_in_two_runs(spark, tune, tmp_path / "r", lambda s, st: running.stream_channel_ranking(spark, s, dim, st, 1))
    assert same(got, report_channel_ranking(tune, dim))


def test_hourly_tunes(spark, tune, tmp_path):
    got, _ = stream_in_two_runs(spark, tune, tmp_path, lambda s, st: running.stream_hourly_channel_tunes(spark, s, st, 2))
    expected = (
        tune.where(F.col("event_time").isNotNull() & F.col("channel_id").isNotNull())
        .groupBy(F.substring("event_time", 1, 10).alias("hour"), "channel_id")
        .agg(F.count(F.lit(1)).alias("tune_count"))
    )
    assert same(got, expected)


def test_watch_streams(spark, watch, tmp_path):
    got, _ = stream_in_two_runs(spark, watch, tmp_path, lambda s, st: running.stream_watch_seconds(spark, s, st, 1))
    assert same(got, viewing.watch_seconds(watch))
    got, _ = stream_in_two_runs(spark, watch, tmp_path / "c", lambda s, st: running.stream_channel_change_totals(spark, s, st, 1))
    assert same(got, viewing.channel_change_totals(watch))


def test_purchases_by_day(spark, odd_tables, tmp_path):
    log = t.purchase_log(spark, odd_tables)
    got, _ = stream_in_two_runs(spark, log, tmp_path, lambda s, st: running.stream_purchases_by_day(spark, s, st, 1))
    assert same(got, purchases.purchases_by_day(log))


def test_landed_files(spark, odd_tables, tmp_path):
    lines = t.log_lines(spark, odd_tables)
    got, again = stream_in_two_runs(spark, lines, tmp_path, lambda s, st: running.stream_landed_files(spark, s, st, 1))
    batch = incremental.ingest_landed_files(spark, lines, str(tmp_path / "batch"))
    assert same(got, batch) and same(again, got)


@pytest.mark.parametrize("name", ["stream_device_visits", "stream_watch_channels"])
def test_joined_streams_resume_and_take_up_late_rows(spark, odd_tables, tmp_path, name):
    """The logs land as files that are out of order; the stream stops after the first of them and goes on later."""
    tables = (t.TUNE_LOG, t.WATCH_LOG) + ((t.PURCHASE_LOG,) if name == "stream_device_visits" else ())
    sources = {table: str(tmp_path / table) for table in tables}

    def land(part):
        for table, folder in sources.items():
            rows = t.read_table(spark, odd_tables, table)
            rows.where(F.pmod(F.xxhash64("event_id", "arrived_at"), F.lit(3)) == part).coalesce(1).write.mode("append").parquet(folder)

    run = getattr(running, name)
    land(1)
    before = run(spark, sources, str(tmp_path / "state")).count()
    land(0)
    land(2)
    result = run(spark, sources, str(tmp_path / "state"), max_files=1)
    assert before > 0
    assert compare(result, reference_sql(name), odd_tables) is None
    # Events lie in a table, not in a state store that each batch writes anew; a replayed batch adds copies only.
    assert not list((tmp_path / "state").glob("checkpoint-*/state"))
    events = spark.read.parquet(str(tmp_path / "state" / "events"))
    staged(events, "replayed").write.mode("append").parquet(str(tmp_path / "state" / "events"))
    again = t.read_table(spark, odd_tables, t.TUNE_LOG).limit(1)
    again.write.mode("append").parquet(sources[t.TUNE_LOG])
    assert compare(run(spark, sources, str(tmp_path / "state")), reference_sql(name), odd_tables) is None
