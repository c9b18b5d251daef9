"""Fixed GMT+8 conversions do not depend on the session time zone."""

import pytest

from viewstats.functions import times


@pytest.mark.parametrize("zone", ["UTC", "America/Los_Angeles", "Asia/Shanghai"])
def test_round_trip(spark, zone):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        df = spark.createDataFrame(
            [(1335805201499,), (0,), (-1,), (586454400000,), (None,)], "ms bigint"
        )
        out = df.select(
            "ms",
            times.epoch_ms_to_dashed_local("ms").alias("d"),
            times.epoch_ms_to_compact_local("ms").alias("c"),
        )
        back = out.select("ms", "d", "c", times.compact_local_to_epoch_ms("c").alias("c_ms"), times.dashed_local_to_epoch_ms("d").alias("d_ms"))
        rows = {r["ms"]: r for r in back.collect()}
        assert rows[1335805201499]["d"] == "2012-05-01 01:00:01.499"
        assert rows[1335805201499]["c"] == "20120501010001499"
        assert rows[0]["d"] == "1970-01-01 08:00:00.000"
        assert rows[-1]["d"] == "1970-01-01 07:59:59.999"
        for ms, r in rows.items():
            assert r["c_ms"] == ms and r["d_ms"] == ms
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_layouts_are_strict(spark):
    df = spark.createDataFrame(
        [("2013-01-02",), ("2013-1-2 10:00:00.000",), ("2013-01-02 10:00:00",), ("2013-02-30 10:00:00.000",), ("2013-01-02 10:00:00.000",)],
        "s string",
    )
    got = [r[0] for r in df.select(times.dashed_local_to_epoch_ms("s")).collect()]
    assert got[:4] == [None, None, None, None] and got[4] == 1357092000000
    compact = spark.createDataFrame([("2013010210000000",), ("20130102100000000",), ("2013010210000000a",)], "s string")
    got = [r[0] for r in compact.select(times.compact_local_to_epoch_ms("s")).collect()]
    assert got == [None, 1357092000000, None]


def test_only_real_dates_and_times_are_read(spark):
    texts = ["20130230100000000", "20130101240000000", "20130101006000000", "20130101000060000", "20130101000000000\n", "20120229235959999"]
    rows = spark.createDataFrame([(i, text) for i, text in enumerate(texts)], "i int, s string")
    got = [r[0] for r in rows.orderBy("i").select(times.compact_local_to_epoch_ms("s")).collect()]
    assert got == [None] * 5 + [1330531199999]
