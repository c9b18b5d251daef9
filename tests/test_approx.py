"""Approximate queries checked against exact brute-force answers within
their stated error bounds."""

import pandas as pd

from viewstats import jobs
from viewstats.sources import tables as t


def _quantile_ok(values, v, q, tol):
    n = len(values)
    at_or_below = sum(1 for x in values if x <= v) / n
    below = sum(1 for x in values if x < v) / n
    return at_or_below >= q - tol and below <= q + tol


def test_purchase_amount_quantiles(spark, odd_tables):
    got = {r["year"]: r for r in jobs.approx_purchase_amount_quantiles(spark, odd_tables).collect()}
    pdf = t.purchase_log(spark, odd_tables, "purchased_at", "amount").toPandas().dropna()
    pdf["year"] = pdf["purchased_at"].str.split("-").str[0]
    assert set(got) == set(pdf["year"])
    for year, grp in pdf.groupby("year"):
        vals = list(grp["amount"])
        for col, q in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            assert _quantile_ok(vals, got[year][col], q, 0.01), (year, col)


def test_watch_duration_quantiles(spark, odd_tables):
    got = {r["bucket"]: r for r in jobs.approx_watch_duration_quantiles(spark, odd_tables).collect()}
    pdf = t.watch_log(spark, odd_tables, "bucket", "duration_ms").toPandas().dropna()
    for bucket, grp in pdf.groupby("bucket"):
        vals = list(grp["duration_ms"])
        for col, q in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            assert _quantile_ok(vals, got[bucket][col], q, 0.01), (bucket, col)


def test_arrival_lag_quantiles(spark, small_tables):
    got = {r["day"]: r for r in jobs.approx_arrival_lag_quantiles(spark, small_tables).collect()}
    pdf = t.tune_log(spark, small_tables, "event_time", "arrived_at").toPandas().dropna(subset=["event_time"])
    local = pd.to_datetime(pdf["event_time"], format="%Y%m%d%H%M%S%f") - pd.Timedelta(hours=8)
    arrived = pd.to_datetime(pdf["arrived_at"])
    if arrived.dt.tz is not None:
        arrived = arrived.dt.tz_convert("UTC").dt.tz_localize(None)
    pdf["lag"] = ((arrived - local).dt.total_seconds() * 1000).round().astype("int64")
    pdf["day"] = pdf["event_time"].str[:8]
    for day, grp in pdf.groupby("day"):
        vals = list(grp["lag"])
        assert got[day]["max_lag_ms"] == max(vals)
        for col, q in (("p50", 0.5), ("p95", 0.95), ("p99", 0.99)):
            assert _quantile_ok(vals, got[day][col], q, 0.005), (day, col)


def test_devices_online_estimate(spark, small_tables):
    exact = {r["bucket"]: r["device_count"] for r in jobs.devices_online(spark, small_tables).collect()}
    approx = {r["bucket"]: r["device_count"] for r in jobs.approx_devices_online(spark, small_tables).collect()}
    assert set(exact) == set(approx)
    close = sum(1 for b in exact if abs(approx[b] - exact[b]) <= max(0.02 * exact[b], 1))
    assert close >= 0.95 * len(exact)
    assert all(abs(approx[b] - exact[b]) <= max(0.10 * exact[b], 2) for b in exact)


def test_distinct_devices_estimate(spark, odd_tables):
    ids = set()
    for load in (t.tune_log, t.watch_log, t.purchase_log):
        ids |= {r[0] for r in load(spark, odd_tables, "device_id").distinct().collect() if r[0] is not None}
    got = jobs.approx_distinct_devices(spark, odd_tables).first()["devices"]
    assert abs(got - len(ids)) <= 0.02 * len(ids)
