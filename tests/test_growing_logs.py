"""Logs that grow between runs, amounts of any size, and damage anywhere in a file.

All rows here are made up for the tests.
"""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from tests.oracle import _spark_rows
from viewstats.operators import events, tunes
from viewstats.operators.events import dedupe_events
from viewstats.operators.purchases import purchases_by_day, purchases_by_product, purchases_by_year
from viewstats.plans import incremental as inc
from viewstats.sources import tables as t

LINES = "file_name string, log_name string, line_no bigint, line string, arrived_at timestamp"


def same(a, b):
    return sorted(_spark_rows(a), key=repr) == sorted(_spark_rows(b), key=repr)


def test_merges_take_up_a_period_that_has_grown(spark, small_tables, tmp_path):
    middle = F.lit("2013-11-15").cast("timestamp")
    log = t.purchase_log(spark, small_tables, "purchased_at", "amount", "arrived_at")
    inc.merge_daily_purchase_totals(spark, log.where(F.col("arrived_at") < middle), str(tmp_path / "daily"))
    assert same(inc.merge_daily_purchase_totals(spark, log, str(tmp_path / "daily")), purchases_by_day(log))
    log = t.tune_log(spark, small_tables, *t.TUNE_COLUMNS)
    inc.upsert_tune_events(spark, log.where(F.col("arrived_at") < middle), str(tmp_path / "events"))
    assert same(inc.upsert_tune_events(spark, log, str(tmp_path / "events")), dedupe_events(log))


def test_empty_logs_give_empty_tables(spark, small_tables, tmp_path):
    purchases = t.purchase_log(spark, small_tables, "purchased_at", "amount", "arrived_at").limit(0)
    assert inc.merge_daily_purchase_totals(spark, purchases, str(tmp_path / "d")).columns == ["day", "purchase_count", "total_amount"]
    log = t.tune_log(spark, small_tables, *t.TUNE_COLUMNS).limit(0)
    assert inc.upsert_tune_events(spark, log, str(tmp_path / "e")).count() == 0


def test_no_amount_is_lost(spark, tmp_path):
    at = dt.datetime(2013, 1, 2)
    rows = [("2013-1-1 1", 1e30, "p", "d", at), ("2013-1-1 2", 5.0, "p", "d", at), ("2013-1-2 1", math.nan, "q", "d", at), ("2013-1-3 1", None, "r", "d", at)]
    log = spark.createDataFrame(rows, "purchased_at string, amount double, product_code string, device_id string, arrived_at timestamp")
    for result in (purchases_by_day(log), inc.merge_daily_purchase_totals(spark, log, str(tmp_path)), purchases_by_product(log)):
        totals = [r["total_amount"] for r in result.orderBy(result.columns[0]).collect()]
        assert totals[0] == 1e30 + 5 and math.isnan(totals[1]) and totals[2] is None
    assert math.isnan(purchases_by_year(log).first()["total_amount"])


def test_a_delivery_in_portions_is_loaded_whole(spark, tmp_path):
    at, later = dt.datetime(2013, 1, 1), dt.datetime(2013, 1, 5)
    lines = spark.createDataFrame([("tune/x.csv", "tune", i, f"r,2013-1-1,t,d{i},5", at) for i in range(6)]
                                  + [("tune/x.csv", "tune", 9, "r,2013-1-1,t,again,5", later)], LINES)
    loader = inc.LandedFileLoader(spark, str(tmp_path))
    for portion in (lines.where("line_no < 3"), lines.where("line_no >= 3"), lines):
        loader.load(portion)
    assert tuple(loader.summary().where("log_name = 'tune'").first()) == ("tune", 1, 6, 0)


def test_sketches_count_the_empty_device_id(spark):
    log = spark.createDataFrame([("b", ""), ("b", "a"), ("b", "b"), ("b", None)], "bucket string, device_id string")
    assert events.approx_distinct_devices(log).first()[0] == 3
    assert tunes.approx_devices_online(log).first()["device_count"] == 3
