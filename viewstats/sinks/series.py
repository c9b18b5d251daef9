"""Writing a report series as ``label,value`` text lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def series_lines(series: DataFrame) -> DataFrame:
    """``(position, text)``: ``label,value`` with no quoting or trimming; a
    null value is written as ``null``."""
    text = F.concat(
        F.col("label").cast("string"), F.lit(","), F.coalesce(F.col("value").cast("string"), F.lit("null"))
    )
    return series.select("position", text.alias("value"))


def write_series_text(series: DataFrame, path: str) -> None:
    """Write one folder at ``path`` holding a single UTF-8 text file with
    one line per row in position order; earlier output at ``path`` is
    replaced.  A series has one row per label, so gathering it into one
    task for a single ordered file is cheap."""
    (
        series_lines(series)
        .repartition(1)
        .sortWithinPartitions("position")
        .select("value")
        .write.mode("overwrite")
        .text(path)
    )


def read_series_text(spark: SparkSession, path: str) -> DataFrame:
    """``(line_no, line)`` of a folder written by ``write_series_text``."""
    whole = spark.read.text(path, wholetext=True).select(F.split("value", "\n").alias("pieces"))
    lines = whole.select(F.size("pieces").alias("n"), F.posexplode("pieces").alias("pos", "line"))
    # Every line ends with a newline, so the last piece is always empty.
    return lines.where(F.col("pos") < F.col("n") - 1).select((F.col("pos") + 1).cast("bigint").alias("line_no"), "line")
