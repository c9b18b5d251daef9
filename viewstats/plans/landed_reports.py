"""The seven reports straight from raw log lines or text files."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import new_run_dir
from ..sinks.series import read_series_text
from ..sources import landed
from ..sources.channels import read_channel_dim, read_channel_text
from . import export

# The text files, or folders of text files, in a folder of raw logs.
LOG_FILES = {"tune": "tune.csv", "watch": "watch.csv", "purchase": "purchase.csv"}
CHANNEL_FILE = "channels.tsv"


def export_reports_from_lines(spark: SparkSession, lines: DataFrame, channels: DataFrame, out_dir: str) -> DataFrame:
    """Write the seven reports over ``lines`` (``log_lines`` rows) below
    ``out_dir`` and return ``(report, lines)``.

    Damaged lines are set aside with their reason in a quarantine table of the
    run's work folder.  So are lines with a day or hour label that a report
    cannot read (``bad_label``), but these are missing only from the reports
    that need the label: the channel ranking counts a tune line without a
    usable day."""
    run = new_run_dir(spark, "landed-reports")
    landed.classify_lines_for_reports(lines).write.parquet(f"{run}/classified")
    staged = spark.read.parquet(f"{run}/classified")
    landed.quarantined_lines(staged).write.parquet(f"{run}/quarantine")
    series = export.build_report_series(
        landed.purchase_rows_for_reports(staged),
        landed.tune_rows_for_reports(staged),
        landed.typed_watch_rows(staged.where((F.col("log_name") == "watch") & F.col("reason").isNull())),
        channels,
        stage_dir=f"{run}/report-inputs",
        skip_unreadable=True,
    )
    return export.export_series_text(spark, series, out_dir)


def export_reports_from_text_logs(spark: SparkSession, logs_dir: str, out_dir: str) -> DataFrame:
    """Write the seven reports over the raw text logs in ``logs_dir`` below ``out_dir``.

    ``logs_dir`` holds ``tune.csv``, ``watch.csv``, ``purchase.csv`` and
    ``channels.tsv``.  Reports of an earlier run are replaced.  Returns the
    written text: ``report``, ``line_no``, ``line``."""
    logs = [landed.read_report_log(spark, f"{logs_dir.rstrip('/')}/{file}", log) for log, file in LOG_FILES.items()]
    channels = read_channel_dim(read_channel_text(spark, f"{logs_dir.rstrip('/')}/{CHANNEL_FILE}"))
    export_reports_from_lines(spark, reduce(DataFrame.unionByName, logs), channels, out_dir)
    written = [read_series_text(spark, f"{out_dir.rstrip('/')}/{name}").select(F.lit(name).alias("report"), "line_no", "line")
               for name in export.REPORT_NAMES]
    return reduce(DataFrame.unionByName, written)
