"""Loaders and merges give the same final state whatever the batch
boundaries, stops and repeated batches."""

import pytest
from pyspark.sql import functions as F

from tests.oracle import _spark_rows
from viewstats.operators.events import dedupe_events
from viewstats.operators.purchases import purchases_by_day
from viewstats.plans import incremental as inc
from viewstats.sources import tables as t


def same(a, b):
    return sorted(_spark_rows(a), key=repr) == sorted(_spark_rows(b), key=repr)


def test_ingest_resumes_after_a_stop(spark, small_tables, tmp_path):
    lines = t.log_lines(spark, small_tables)
    one = inc.ingest_landed_files(spark, lines, str(tmp_path / "one"), runs=1)
    loader = inc.LandedFileLoader(spark, str(tmp_path / "stopped"))
    cutoffs = inc.arrival_cutoffs(lines, 4)
    loader.load(lines.where(F.col("arrived_at") <= F.lit(cutoffs[1])))
    # A stop half way through the next batch: its typed rows are written
    # but the manifest is not, so the batch is not committed.
    number = len(loader.committed_batches()) + 1
    lines.limit(5).write.parquet(str(tmp_path / "stopped" / "typed" / "tune" / f"batch={number}.0badc0de"))
    for c in cutoffs:
        loader.load(lines.where(F.col("arrived_at") <= F.lit(c)))
    loader.load(lines)
    assert same(one, loader.summary())
    tune_rows = loader.typed("tune")
    assert tune_rows.count() == tune_rows.select("file_name", "line_no").distinct().count()


def test_redelivered_files_are_skipped(spark, tmp_path):
    import datetime as dt

    early, late = dt.datetime(2013, 1, 1), dt.datetime(2013, 1, 9)
    # Made-up deliveries: x.csv lands twice, and the later copy carries a
    # damaged line that must not be loaded.
    rows = [
        ("tune/x.csv", "tune", 1, "r,2013-1-1,t,d1,5", early),
        ("tune/x.csv", "tune", 1, "r,2013-1-1,t,d1,5", late),
        ("tune/x.csv", "tune", 2, "r,2013-1-1,t,d1,", late),
        ("watch/y.csv", "watch", 1, "r,7,0,d1,p,1.5", late),
    ]
    lines = spark.createDataFrame(rows, "file_name string, log_name string, line_no bigint, line string, arrived_at timestamp")
    got = {r["log_name"]: tuple(r)[1:] for r in inc.ingest_landed_files(spark, lines, str(tmp_path / "s"), runs=2).collect()}
    assert got == {"tune": (1, 1, 0), "watch": (1, 0, 1)}


def test_upsert_equals_dedupe(spark, odd_tables, tmp_path):
    log = t.tune_log(spark, odd_tables, *t.TUNE_COLUMNS)
    table = inc.EventTable(spark, str(tmp_path / "events"))
    batches = inc.arrival_batches(log, "month")
    for b, lo, hi in batches[: len(batches) // 2]:
        inc.upsert_events(spark, table, inc.arrival_batch(log, lo, hi), b)
    # A restart takes every batch again; merged ones are skipped.
    for b, lo, hi in batches:
        inc.upsert_events(spark, table, inc.arrival_batch(log, lo, hi), b)
    assert same(table.current(), dedupe_events(log))


def test_daily_totals_merge_once(spark, odd_tables, tmp_path):
    log = t.purchase_log(spark, odd_tables, "purchased_at", "amount", "arrived_at")
    table = inc.VersionedTable(spark, str(tmp_path / "daily"))
    batches = inc.arrival_batches(log, "quarter")
    for b, lo, hi in batches + batches[:2]:
        inc.merge_daily_totals(spark, table, inc.arrival_batch(log, lo, hi), b)
    assert same(inc.daily_totals_view(table), purchases_by_day(log))


@pytest.mark.parametrize("unit", ["year", "quarter"])
def test_batch_size_does_not_matter(spark, small_tables, tmp_path, unit):
    log = t.purchase_log(spark, small_tables, "purchased_at", "amount", "arrived_at")
    got = inc.merge_daily_purchase_totals(spark, log, str(tmp_path / unit), unit)
    assert same(got, purchases_by_day(log))


def test_upsert_out_of_order_replaces_rows(spark, tmp_path):
    import datetime as dt

    schema = "event_id bigint, bucket string, event_time string, device_id string, channel_id string, arrived_at timestamp"
    # Made-up events: the batch holding the earlier copy of event 1 is merged
    # after the batch holding its resend.
    late = [(1, "2013-1-1", "t", "d", "resent", dt.datetime(2013, 1, 5)), (2, "2013-1-1", "t", "d", "b", dt.datetime(2013, 1, 5))]
    early = [(1, "2013-1-1", "t", "d", "first", dt.datetime(2013, 1, 1)), (3, "2013-1-1", "t", "d", "c", dt.datetime(2013, 1, 1))]
    table = inc.EventTable(spark, str(tmp_path / "t"))
    assert inc.upsert_events(spark, table, spark.createDataFrame(late, schema), "late")
    assert inc.upsert_events(spark, table, spark.createDataFrame(early, schema), "early")
    assert not inc.upsert_events(spark, table, spark.createDataFrame(early, schema), "early")
    got = sorted((r["event_id"], r["channel_id"]) for r in table.current().collect())
    assert got == [(1, "first"), (2, "b"), (3, "c")]
