"""Round trips through real text files: landed log files and the channel
list read from disk give the rows that were written."""

from viewstats.sinks.series import read_series_text, write_series_text
from viewstats.sources.channels import read_channel_dim, read_channel_text


def test_channel_file_round_trip(spark, tmp_path):
    path = tmp_path / "channel"
    path.write_bytes("1\tOld\n 2\t体育 \r\n3\tFilm One\textra\n1\tNews\n".encode("utf-8"))
    dim = read_channel_dim(read_channel_text(spark, str(path)))
    assert sorted(tuple(r) for r in dim.collect()) == [("1", "News"), ("2", "体育"), ("3", "Film One")]


def test_series_text_bytes(spark, tmp_path):
    series = spark.createDataFrame([(2, "2013", 1), (1, "2012", 5), (3, "a, b", None)], "position bigint, label string, value bigint")
    out = tmp_path / "series"
    write_series_text(series, str(out))
    data = [p for p in out.iterdir() if p.name.startswith("part-")]
    assert len(data) == 1
    assert data[0].read_bytes() == b"2012,5\n2013,1\na, b,null\n"
    write_series_text(series.where("position = 1"), str(out))
    assert [tuple(r) for r in read_series_text(spark, str(out)).collect()] == [(1, "2012,5")]


def test_empty_series_text(spark, tmp_path):
    empty = spark.createDataFrame([], "position bigint, label string, value bigint")
    write_series_text(empty, str(tmp_path / "e"))
    assert read_series_text(spark, str(tmp_path / "e")).count() == 0


def test_cluster_settings_scale_with_input():
    from viewstats.session import cluster_settings

    small = cluster_settings(10 << 30, 64)
    big = cluster_settings(100 << 40, 8000)
    assert int(small["spark.sql.shuffle.partitions"]) == 128
    assert int(big["spark.sql.shuffle.partitions"]) == (100 << 40) // (256 << 20)


def test_command_line_export(spark, small_tables, tmp_path, capsys):
    from viewstats.__main__ import main
    from viewstats.plans.export import REPORT_NAMES

    main(["export-reports", "--tables", small_tables, "--out", str(tmp_path / "reports")])
    written = sorted(p.name for p in (tmp_path / "reports").iterdir())
    assert written == sorted(REPORT_NAMES)
    assert "PurchaseResultByYear" in capsys.readouterr().out


class _StubContext:
    """Stands in for a cluster SparkContext without a checkpoint folder."""

    master = "yarn"

    def getCheckpointDir(self):
        return None

    def getConf(self):
        return {}


class _StubSession:
    sparkContext = _StubContext()


def test_cluster_session_needs_shared_work_folder():
    import pytest

    from viewstats.session import work_root

    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        work_root(_StubSession())


def test_work_folder_follows_session_setting(spark):
    from viewstats.session import new_run_dir, work_root

    root = work_root(spark)
    assert root == spark.sparkContext.getCheckpointDir().rstrip("/")
    assert new_run_dir(spark, "x").startswith(root + "/x/run-")


def test_command_line_export_from_text_logs(spark, tmp_path):
    from viewstats.__main__ import main
    from viewstats.plans.export import REPORT_NAMES

    # Made-up logs: each holds a damaged line, and some day labels are unusable.
    def purchase(day):
        return f"r,1,buy,d1,p,5.0,CNY,7,card,ok,north,{day} 10:00:00.000"

    logs = {
        "tune.csv": ["r1,2013-1-1,t,d1,5", "r2,oops,t,d2,5", "r3,2013-1-1,t,d2,6\r", "r4"],
        "watch.csv": ["r1,7,0,d1,p,7200000", "r2,x,0,d1,p,7200000", "r3,7,0,d1,p,1.5"],
        "purchase.csv": [purchase("2013-3-7"), purchase("2013-3-x"), purchase("2013-y-1"), "r"],
        "channels.tsv": ["5\tNews", "6\tFilm\r"],
    }
    landing, out = tmp_path / "landing", tmp_path / "reports"
    landing.mkdir()
    for name, lines in logs.items():
        (landing / name).write_bytes(("\n".join(lines) + "\n").encode("utf-8"))
    for _ in range(2):
        main(["export-landed", "--landing", str(landing), "--out", str(out)])
        assert sorted(p.name for p in out.iterdir()) == sorted(REPORT_NAMES)
        text = {n: [r["line"] for r in read_series_text(spark, str(out / n)).collect()] for n in REPORT_NAMES}
        assert text == {
            "PurchaseResultByYear": ["2013,3"],
            "PurchaseResultBySeason": ["2013-1,2"],
            "PurchaseResultByDay": ["2013-3-7,1"],
            "ProgramWatchedResultChannelChange": ["7,1"],
            "ProgramWatchedResultTime": ["7,2"],
            "ChannelTuneResultChannelWatched": ["News,2", "Film,1"],
            "ChannelTuneResultDeviceOnline": ["2013-1-1,2"],
        }
