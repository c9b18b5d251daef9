"""Command line: run an export, a loader or any query over a tables folder.

    python -m viewstats export-reports --tables DIR --out DIR
    python -m viewstats query report_channel_ranking --tables DIR --show 20

``export-reports`` writes the seven ``label,value`` report folders under
``--out`` (replacing earlier output of the same names); ``export-landed``
does the same from raw lines, those of the ``log_lines`` table or of the text
files in a ``--landing`` folder (``tune.csv``, ``watch.csv``, ``purchase.csv``,
``channels.tsv``); ``ingest`` loads newly landed files
(from the ``log_lines`` table or a ``--landing`` folder of text files) into
the state folder ``--state`` and can be run again as files arrive;
``query`` runs one query and prints its first rows.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from . import jobs
from .plans import export, incremental, landed_reports
from .session import new_run_dir
from .sources import tables as t
from .sources.landed import first_deliveries, read_landed_text


def _query_names() -> list[str]:
    return sorted(
        n for n, f in vars(jobs).items() if inspect.isfunction(f) and not n.startswith("_") and f.__module__ == jobs.__name__
    )


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="viewstats", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    rep = sub.add_parser("export-reports", help="write the seven report folders")
    rep.add_argument("--tables", required=True)
    rep.add_argument("--out", required=True)
    landed = sub.add_parser("export-landed", help="write the seven reports from landed lines")
    raw = landed.add_mutually_exclusive_group(required=True)
    raw.add_argument("--tables", help="folder holding the log_lines and channel_list tables")
    raw.add_argument("--landing", help="folder of raw text logs and the channel file")
    landed.add_argument("--out", required=True)
    ing = sub.add_parser("ingest", help="load newly landed files into a state folder")
    source = ing.add_mutually_exclusive_group(required=True)
    source.add_argument("--tables", help="folder holding the log_lines table")
    source.add_argument("--landing", help="folder of landed <log>/<day>/<name>.csv files")
    ing.add_argument("--state", required=True)
    q = sub.add_parser("query", help="run one query and show rows")
    q.add_argument("name", choices=_query_names())
    q.add_argument("--tables", required=True)
    q.add_argument("--show", type=int, default=20)
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"viewstats-{args.command}").getOrCreate()
    if args.command == "export-reports":
        series = export.build_report_series(
            t.purchase_log(spark, args.tables, "purchased_at"),
            t.tune_log(spark, args.tables, "bucket", "device_id", "channel_id"),
            t.watch_log(spark, args.tables, "bucket", "device_id", "duration_ms"),
            jobs.read_channel_dim(spark, args.tables),
            stage_dir=new_run_dir(spark, "report-inputs"),
        )
        export.export_series_text(spark, series, args.out).show(truncate=False)
    elif args.command == "export-landed":
        if args.landing:
            written = landed_reports.export_reports_from_text_logs(spark, args.landing, args.out)
            written.groupBy("report").count().show(truncate=False)
        else:
            lines = first_deliveries(t.log_lines(spark, args.tables))
            channels = jobs.read_channel_dim(spark, args.tables)
            landed_reports.export_reports_from_lines(spark, lines, channels, args.out).show(truncate=False)
    elif args.command == "ingest":
        if args.landing:
            lines = read_landed_text(spark, args.landing)
        else:
            lines = t.log_lines(spark, args.tables)
        incremental.ingest_landed_files(spark, lines, args.state).show(truncate=False)
    else:
        getattr(jobs, args.name)(spark, args.tables).show(args.show, truncate=False)


if __name__ == "__main__":
    main()
