"""Operations shared by the three event logs: repeated rows and devices.

The collector may write an event twice (exact copies with the same arrival
time) or resend it later (same ``event_id``, later ``arrived_at``).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

# log2 of the number of HLL buckets: about 0.4% relative standard error.
SKETCH_LG_K = 16


def dedupe_events(log: DataFrame, *within: str) -> DataFrame:
    """One row per ``event_id``, or per id and columns ``within``: the
    earliest-arriving copy, all columns unchanged.  Rows equal in ``event_id`` and ``arrived_at`` are exact
    copies, so which of them is kept does not matter.

    Planned as one shuffle on ``event_id`` and a sort within partitions; the
    ``row_number() = 1`` filter lets Spark keep only the first row per id
    before the shuffle (window group limit).  Each id has a handful of
    copies, so no partition is skewed by it."""
    first = Window.partitionBy(*within, "event_id").orderBy("arrived_at")
    return log.withColumn("_copy", F.row_number().over(first)).where(F.col("_copy") == 1).drop("_copy")


def repeated_event_summary(log: DataFrame, log_name: str) -> DataFrame:
    """One row: ``rows``, distinct ``events``, ``repeated_events`` (ids on
    more than one row) and ``exact_copies`` (rows minus distinct whole rows,
    nulls equal).

    Whole rows are counted first with a map-side combine, so an event
    copied a very large number of times shrinks to one row per task before
    any shuffle; the per-id step then sees one row per distinct version of
    each event."""
    cols = log.columns
    variants = log.groupBy(*cols).agg(F.count(F.lit(1)).alias("c"))
    per_id = variants.groupBy("event_id").agg(F.sum("c").alias("n"), F.count(F.lit(1)).alias("v"))
    totals = per_id.agg(
        F.sum("n").alias("rows"),
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("n") > 1).alias("repeated_events"),
        F.sum("v").alias("distinct_rows"),
    )
    return totals.select(
        F.lit(log_name).alias("log_name"),
        F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
        F.col("events").cast("bigint"),
        F.col("repeated_events").cast("bigint"),
        (F.coalesce("rows", F.lit(0)) - F.coalesce("distinct_rows", F.lit(0))).cast("bigint").alias("exact_copies"),
    )


def approx_distinct_devices(*logs: DataFrame, lg_k: int = SKETCH_LG_K) -> DataFrame:
    """One row: estimated distinct non-null ``device_id`` texts over all
    given logs together (an id in several logs counts once).  Sketches pass over empty text, so
    each id gets a letter before it."""
    ids = reduce(DataFrame.unionByName, [lg.select("device_id") for lg in logs])
    return ids.agg(F.hll_sketch_estimate(F.hll_sketch_agg(F.concat(F.lit("d"), "device_id"), lg_k)).cast("bigint").alias("devices"))
