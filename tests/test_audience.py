"""Sessions, simultaneous viewers and retention on small made-up logs."""

from viewstats.operators import audience, purchases

HOUR = 3_600_000
MIDNIGHT = 16 * HOUR  # local midnight that starts 1970-01-02


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_sessions_end_after_a_gap_of_over_two_hours(spark):
    times = ["20130101220000000", "20130102000000000", "20130102000000000", "20130102020000001", "2013", None]
    log = spark.createDataFrame([("", t) for t in times] + [(None, times[0])], "device_id string, event_time string")
    assert rows(audience.device_tune_sessions(log)) == [("", "2013-01-01", 1, 2 * HOUR, 2 * HOUR), ("", "2013-01-02", 1, 0, 0)]


def test_peak_counts_a_device_once_and_cuts_at_midnight(spark):
    log = spark.createDataFrame(
        [("a", MIDNIGHT - 100, 300), ("a", MIDNIGHT - 50, 100), ("b", MIDNIGHT - 200, 100), ("b", MIDNIGHT + 150, 10),
         ("c", MIDNIGHT + 155, 5), ("c", 0, 0), ("d", None, 5)], "device_id string, start_ms bigint, duration_ms bigint")
    expected = [("1970-01-01", 1, MIDNIGHT - 200), ("1970-01-02", 3, MIDNIGHT + 155)]
    assert rows(audience.peak_concurrent_viewers(log)) == expected
    assert rows(audience.peak_concurrent_viewers(log.unionAll(log))) == expected


def test_retention_counts_both_logs(spark):
    tunes = spark.createDataFrame([("a", "20130131235959999"), ("b", "20130201000000000")], "device_id string, event_time string")
    watch = spark.createDataFrame([("a", 1359648000000), ("c", None)], "device_id string, start_ms bigint")
    assert rows(audience.device_retention(tunes, watch)) == [("2013-01", "2013-01", 1, 1), ("2013-01", "2013-02", 1, 1), ("2013-02", "2013-02", 1, 1)]


def test_revenue_takes_the_latest_quote_so_far(spark):
    log = spark.sql("""SELECT id AS event_id, amount, currency, purchased_at, timestamp '2013-01-01' AS arrived_at FROM VALUES
        (1, 10.0D, ' usd', '2013-3-9 10:00:00'), (1, 10.0D, ' usd', '2013-3-9 10:00:00'), (2, -1.0D, 'CNY', '2013-03-09'),
        (3, 5.0D, 'USD', '2013-03-01'), (4, 5.0D, '', '2013-03-09'), (5, 5.0D, 'CNY', 'soon') AS t(id, amount, currency, purchased_at)""")
    rates = spark.createDataFrame([(1, "USD", "2013-03-08", 6.0), (2, "USD", "2013-03-08", 7.0), (3, "USD", "2013-03-10", 9.0)],
                                  "quote_id bigint, currency string, rate_day string, cny_per_unit double")
    assert rows(purchases.daily_revenue_in_cny(log, rates)) == [("2013-03-01", 0, 0.0, 1), ("2013-03-09", 2, 69.0, 1)]
