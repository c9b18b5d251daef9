"""Spark analytics for TV set-top-box logs.

The package turns three box logs (channel tunes, programme viewing and
purchases) and a channel list into counts, rankings and ordered label/value
reports.  Every operator is a function from DataFrames to DataFrames built
from Spark's own expressions, so one code path serves raw landed text lines,
typed Parquet tables and streams.

Layout:

* ``functions``  column expressions: line splitting, strict number checks,
  period labels and their order, GMT+8 time conversion, JSON rendering.
* ``sources``    table loading, the landed-line reader and the channel list.
* ``operators``  aggregates over purchases, tunes and viewing records.
* ``plans``      the seven reports, exports and incremental loaders.
* ``sinks``      series writers (text folders, JSON arrays).
* ``streaming``  Structured Streaming versions of the running aggregates.
* ``folders``    committed folders and small manifests on the work file system.
* ``jobs``       one entry point per query, taking a session and the folder
  that holds the tables.
"""

__all__ = ["functions", "sources", "operators", "plans", "sinks", "streaming", "jobs"]
