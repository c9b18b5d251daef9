"""Channels, programmes and device use on small made-up logs, each with one very busy box."""

import random
from collections import Counter, defaultdict

import pytest

from viewstats import session
from viewstats.operators import audience, channel_audience, device_use, programmes
from viewstats.plans import date_ranges
from viewstats.plans.incremental import VersionedTable

HOUR = 3_600_000
START = 1_356_969_600_000  # 2013-01-01 00:00 at GMT+8


def compact(ms):
    """Local time text of an instant of the first days of 2013."""
    days, rest = divmod(ms - START, 24 * HOUR)
    return f"201301{1 + days:02d}{rest // HOUR:02d}{rest // 60_000 % 60:02d}{rest // 1000 % 60:02d}{rest % 1000:03d}"


def made_up_tunes(seed=1, busy=400):
    """One box with ``busy`` events and twenty with a few, as (id, ms, device, channel)."""
    rng = random.Random(seed)
    devices = ["busy"] * busy + [f"d{i % 20}" for i in range(120)]
    return [(i, START + rng.randrange(4 * 24) * HOUR + rng.choice([0, 0, rng.randrange(HOUR)]), d, rng.choice(["1", "2", "3", None]))
            for i, d in enumerate(devices)]


def tune_frame(spark, tunes):
    rows = [(i, compact(ms), d, c) for i, ms, d, c in tunes]
    log = spark.createDataFrame(rows, "event_id bigint, event_time string, device_id string, channel_id string")
    return log.selectExpr("*", "timestamp '2014-01-01' AS arrived_at")


def channels(spark):
    return spark.createDataFrame([("1", "One"), ("2", "Two")], "channel_id string, channel_name string")


def by_device(tunes):
    held = defaultdict(list)
    for i, ms, device, channel in tunes:
        held[device].append((ms, i, channel))
    return {device: sorted(events, key=lambda e: e[:2]) for device, events in held.items()}


def test_audience_by_hour_equals_a_plain_loop(spark):
    tunes = made_up_tunes()
    viewing, devices = Counter(), defaultdict(set)
    for device, events in by_device(tunes).items():
        for (ms, _, channel), after in zip(events, events[1:] + [None]):
            end = min(ms + 2 * HOUR, after[0] if after else ms + 2 * HOUR)
            while ms < end and channel in ("1", "2"):
                stop = min(end, ms - ms % HOUR + HOUR)
                key = (channel, (ms // HOUR + 8) % 24)
                viewing[key] += stop - ms
                devices[key].add(device)
                ms = stop
    got = channel_audience.channel_audience_by_hour(tune_frame(spark, tunes), channels(spark)).collect()
    assert {(r.channel_id, r.hour): (r.viewing_ms, r.devices) for r in got} == {k: (v, len(devices[k])) for k, v in viewing.items()}
    for hour in {r.hour for r in got}:
        assert abs(sum(r.share for r in got if r.hour == hour) - 1) < 1e-9


def test_purchases_take_the_latest_tune_however_old(spark):
    tunes = made_up_tunes(seed=2)
    events = by_device(tunes)
    rng = random.Random(3)
    bought = [(i, rng.choice(["busy", "d1", "d2", "none", None]), 1.0, START + rng.randrange(5 * 24) * HOUR) for i in range(300)]
    expected = Counter()
    for _, device, _, ms in bought:
        earlier = [e for e in events.get(device, []) if e[0] <= ms and e[2] is not None]
        expected[earlier[-1][2] if earlier else None] += 1
    text = "substr(t,1,4)||'-'||substr(t,5,2)||'-'||substr(t,7,2)||' '||substr(t,9,2)||':'||substr(t,11,2)||':'||substr(t,13,2)||'.'||substr(t,15)"
    log = spark.createDataFrame([(i, d, a, compact(ms)) for i, d, a, ms in bought], "event_id bigint, device_id string, amount double, t string")
    log = log.selectExpr("event_id", "device_id", "amount", f"{text} AS purchased_at", "timestamp '2014-01-01' AS arrived_at")
    got = channel_audience.purchases_by_last_channel(log.unionAll(log), tune_frame(spark, tunes), channels(spark)).collect()
    assert {r.channel_id: r.purchases for r in got} == expected
    assert {r.channel_id: r.channel_name for r in got}["3"] is None


def test_time_texts_are_read_once(spark):
    tunes = tune_frame(spark, [(1, START, "d", "1"), (2, START, None, "1"), (2, START, "d", "1")])
    odd = tunes.selectExpr("event_id + 2 AS event_id", "'20130231000000000' AS event_time", "device_id", "channel_id", "arrived_at")
    early = odd.selectExpr("1L AS event_id", "CAST(NULL AS STRING) AS event_time", "'early' AS device_id", "channel_id", "timestamp '2013-12-31' AS arrived_at")
    assert channel_audience._timed_tunes(tunes.unionAll(odd).unionAll(early).where("event_id <> 2")).isEmpty()
    timed = channel_audience._timed_tunes(tunes)
    assert timed.where("at.event_id = 1").count() == 1
    assert timed._jdf.queryExecution().optimizedPlan().toString().count("RLIKE") == 1


def test_recent_tunes_are_found_in_one_pass(spark, tmp_path):
    tunes = made_up_tunes(seed=9) + [(900, START + 24 * HOUR - 1, "late", "1"), (901, START + 24 * HOUR - 1, "late", "2"), (902, START, None, "3")]
    rng = random.Random(10)
    asked = [(i, rng.choice(["busy", "d1", "d2", "none", "", None]), START + rng.randrange(4 * 48) * HOUR // 2) for i in range(400)]
    asked += [(401, "late", START + 25 * HOUR), (402, "late", START + 26 * HOUR - 1), (403, "late", START + 26 * HOUR), (404, "busy", None),
              (405, None, None), (406, "busy", 2**63 - 1), (407, "busy", -(2**63)), (401, "late", START + 25 * HOUR)]
    events, expected = by_device([tune for tune in tunes if tune[2] is not None and tune[3] is not None]), []
    for i, device, ms in asked:
        recent = [e for e in events.get(device, []) if ms is not None and ms - 2 * HOUR <= e[0] <= ms]
        expected.append((i, device, ms, recent[-1] if recent else None))
    spark.createDataFrame(tunes, "event_id bigint, ms bigint, device_id string, channel_id string").where("channel_id IS NOT NULL").write.parquet(
        str(tmp_path / "tunes"))
    spark.createDataFrame(asked, "id bigint, device_id string, ms bigint").selectExpr("device_id", "ms", "struct(id) AS row").write.parquet(
        str(tmp_path / "asked"))
    found = channel_audience.with_latest_tune(
        spark.read.parquet(str(tmp_path / "asked")), spark.read.parquet(str(tmp_path / "tunes")), longest_ms=2 * HOUR)
    got = [(r.row.id, r.device_id, r.ms, tuple(r.tune) if r.tune else None) for r in found.collect()]
    assert sorted(map(str, got)) == sorted(map(str, expected))
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Relation") == 2 and "Join" not in plan


def channel_steps(tunes):
    """The channels of each device in order, repeats in a row as one."""
    steps = defaultdict(list)
    for device, events in by_device(tunes).items():
        for _, _, channel in events:
            if channel is not None and steps[device][-1:] != [channel]:
                steps[device].append(channel)
    return steps


@pytest.mark.parametrize("at_once", [0, 100, 20_000])
def test_steps_know_the_next_channel_of_busy_and_quiet_devices(spark, monkeypatch, at_once):
    monkeypatch.setattr(channel_audience, "TUNES_AT_ONCE", at_once)
    tunes = made_up_tunes(seed=8) + [(900, START, None, "1"), (901, START, "", "2"), (902, START, "", "2"), (903, START + HOUR, "", "2")]
    got = channel_audience._channel_steps(tune_frame(spark, tunes + tunes[:50])).collect()
    expected = {(device, place, *step) for device, steps in channel_steps([t for t in tunes if t[2] is not None]).items()
                for place, step in enumerate(zip(steps, steps[1:] + [None]), 1)}
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, expected))


def test_tunes_of_quiet_devices_need_no_summary_per_hour(spark, monkeypatch):
    kept = {}
    monkeypatch.setattr(channel_audience, "staged", lambda df, job: kept.setdefault(job, session.staged(df, job)))
    channel_audience._channel_steps(tune_frame(spark, made_up_tunes(seed=8))).collect()
    assert kept["channel-hours"].isEmpty()
    monkeypatch.setattr(channel_audience, "TUNES_AT_ONCE", 100)
    kept.clear()
    channel_audience._channel_steps(tune_frame(spark, made_up_tunes(seed=8))).collect()
    assert {r.device_id for r in kept["channel-hours"].collect()} == {"busy"}


@pytest.mark.parametrize("at_once", [100, 20_000])
def test_paths_equal_a_plain_loop(spark, monkeypatch, at_once):
    monkeypatch.setattr(channel_audience, "TUNES_AT_ONCE", at_once)
    tunes = made_up_tunes(seed=4)
    having = defaultdict(set)
    for device, steps in channel_steps(tunes).items():
        for i in range(len(steps)):
            for j in range(i + 2, min(i + 30, len(steps)) + 1):
                having[tuple(steps[i:j])].add(device)
    got = channel_audience.frequent_channel_paths(tune_frame(spark, tunes), least_percent=20).collect()
    assert {tuple(r.path): r.devices for r in got} == {p: len(d) for p, d in having.items() if len(d) >= 5}


def test_related_programmes_equal_all_pairs(spark):
    rng = random.Random(5)
    rows = {(f"d{rng.randrange(60)}", f"p{int(rng.paretovariate(0.7)) % 50:02d}") for _ in range(900)} | {("busy", f"p{i:02d}") for i in range(50)}
    audience = defaultdict(set)
    for device, programme in rows:
        audience[programme].add(device)
    expected = set()
    for a in audience:
        scored = sorted((-len(audience[a] & audience[b]) / len(audience[a] | audience[b]), b) for b in audience if b != a and audience[a] & audience[b])
        expected |= {(a, rank, b, round(-score, 9)) for rank, (score, b) in enumerate(scored[:3], 1)}
    log = spark.createDataFrame(sorted(rows) * 2 + [(None, "p01"), ("d1", None)], "device_id string, program_id string")
    got = programmes.related_programmes(log, top=3).collect()
    assert {(r.program_id, r.rank, r.related_id, round(r.score, 9)) for r in got} == expected


def test_overlaps_are_measured_across_hours(spark):
    rng = random.Random(6)
    records = [(i, START + rng.randrange(100 * HOUR), rng.choice([HOUR // 4, 3 * HOUR, 0])) for i in range(150)]
    log = spark.createDataFrame([(i, ms, "busy", d) for i, ms, d in records] + [(900, START, "calm", 5), (901, START + 5, "calm", 5)],
                                "event_id bigint, start_ms bigint, device_id string, duration_ms bigint")
    got = device_use.overlapping_viewing(log.selectExpr("*", "timestamp '2014-01-01' AS arrived_at")).collect()
    spans = [(a, a + d) for _, a, d in records if d]
    edges = sorted({x for s in spans for x in s})
    running = [sum(a <= x < b for a, b in spans) for x in edges]
    covered = sum(y - x for x, y, n in zip(edges, edges[1:], running) if n)
    assert [tuple(r) for r in got] == [("busy", len(spans), sum(b - a for a, b in spans), covered, max(running))]


def test_ranges_come_from_summaries_that_late_rows_update(spark, tmp_path):
    rng = random.Random(7)
    rows = [(START + rng.randrange(40) * 24 * HOUR, f"d{rng.randrange(300)}", rng.randrange(100_000), rng.randrange(3)) for _ in range(4000)]
    log = spark.createDataFrame(rows, "start_ms bigint, device_id string, duration_ms bigint, late int")
    log = log.selectExpr("start_ms", "device_id", "duration_ms", "timestamp_seconds(1400000000 + late) AS arrived_at")
    table = VersionedTable(spark, str(tmp_path / "days"))
    date_ranges.merge_new_rows(table, log.where("arrived_at <= timestamp_seconds(1400000001)"))
    for _ in range(2):  # the second run finds nothing new
        date_ranges.merge_new_rows(table, log)
    summaries = table.current()
    assert len(table.merged_batches()) == 2 and summaries.count() == 40
    for r in date_ranges.viewing_up_to_each_day(summaries, lengths=(7,)).collect():
        last = START + (int(r.last_day[8:]) - 1 + (31 if r.last_day[5:7] == "02" else 0)) * 24 * HOUR
        held = sorted((d, n) for ms, d, n, _ in rows if last - 7 * 24 * HOUR < ms <= last)
        assert r.records == len(held)
        assert abs(r.devices - len({d for d, _ in held})) <= max(1, 0.02 * r.devices)
        for q, value in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert sum(n <= value for _, n in held) >= (q - 0.01) * len(held) and sum(n < value for _, n in held) <= (q + 0.01) * len(held)
    whole = date_ranges.viewing_between(summaries, "2013-01-01", "2013-02-09").first()
    assert whole.records == len(rows)


def test_tasks_stay_small_as_the_log_grows(spark, monkeypatch):
    monkeypatch.setattr(session, "ROWS_PER_TASK", 50)
    log = tune_frame(spark, made_up_tunes())  # 520 events
    for result in (audience.device_tune_sessions(log), channel_audience.channel_audience_by_hour(log, channels(spark))):
        plan = result._jdf.queryExecution().executedPlan().toString()
        assert plan.count(", 11), REPARTITION_BY_NUM") == 2


def test_channel_steps_read_the_log_once(spark):
    steps = channel_audience._channel_steps(tune_frame(spark, made_up_tunes()))
    assert "arrived_at" not in steps._jdf.queryExecution().executedPlan().toString()


def test_programme_pairs_are_counted_in_bounded_shares(spark, monkeypatch):
    rows = [(f"d{i}", f"p{j:02d}") for i in range(30) for j in range(40) if (i * j) % 7 < 3]
    log = spark.createDataFrame(rows, "device_id string, program_id string")
    few = programmes.related_programmes(log).collect()
    monkeypatch.setattr(programmes, "PAIRS_PER_TASK", 100)
    result = programmes.related_programmes(log)
    plan = result._jdf.queryExecution().executedPlan().toString()
    assert plan.count(", 16), REPARTITION_BY_NUM") == 1  # 40 * 40 pairs
    assert "Exchange" not in plan[:plan.index("REPARTITION_BY_NUM")].replace("BroadcastExchange", "").rpartition("Exchange")[0]
    assert sorted(result.collect()) == sorted(few)


def test_recommendations_are_dealt_over_more_tasks_as_the_log_grows(spark, monkeypatch):
    monkeypatch.setattr(session, "ROWS_PER_TASK", 50)
    log = spark.createDataFrame([(f"d{i % 90}", f"p{i % 7}") for i in range(520)], "device_id string, program_id string")
    related = spark.createDataFrame([("p0", "p1", 5)], "program_id string, related_id string, shared_devices bigint")
    plan = programmes.recommend_programmes(log, related)._jdf.queryExecution().executedPlan().toString()
    assert plan.count(", 11), REPARTITION_BY_NUM") == 1
