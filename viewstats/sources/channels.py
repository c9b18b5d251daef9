"""The channel list as a dimension table.

The operator keeps a tab-separated ``id<TAB>name[<TAB>extra...]`` file.  Each
line is stripped of characters U+0000 to U+0020 at both ends and split at
tabs; a later line for the same id replaces an earlier one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import require, split_keep_inner, strip_control


def read_channel_dim(channel_list: DataFrame) -> DataFrame:
    """``(line_no, line)`` rows to ``(channel_id, channel_name)``, one row per
    id, the highest ``line_no`` winning.  A line with fewer than two fields
    fails the job.  The list is small and fixed in size, so the grouping is
    cheap; callers join it to aggregated counts, never to raw events."""
    fields = split_keep_inner(strip_control("line"), "\t")
    parsed = channel_list.select("line_no", fields.alias("f")).where(
        require(F.size("f") >= 2, "channel list line without a name")
    )
    return parsed.groupBy(F.col("f")[0].alias("channel_id")).agg(
        F.max_by(F.col("f")[1], F.col("line_no")).alias("channel_name")
    )


def read_channel_text(spark, path: str) -> DataFrame:
    """Read a channel list text file into ``(line_no, line)`` rows.

    The file is small (one row per channel), so it is read whole and its
    lines (ended by ``\\n``, ``\\r`` or both) numbered in file order; the empty piece after a final newline is
    not a line."""
    text = spark.read.text(path, wholetext=True).select(F.split(F.col("value"), "\r\n|\n|\r").alias("pieces"))
    lines = text.select(F.size("pieces").alias("n"), F.posexplode("pieces").alias("pos", "line"))
    return lines.where(~((F.col("pos") == F.col("n") - 1) & (F.col("line") == ""))).select(
        (F.col("pos") + 1).cast("int").alias("line_no"), "line"
    )
