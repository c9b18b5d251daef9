"""Programmes with common audiences, and what to recommend from them.

Input columns of the watch log: ``device_id`` and ``program_id``, compared as
exact text, ``''`` included.  Rows with a null id are left out; repeated rows
change nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..session import broadcast_if_small, dealt, staged

# Pairs of programmes that a task counts at once.
PAIRS_PER_TASK = 2_000_000


def _audiences(watch: DataFrame) -> DataFrame:
    """Each device of each programme once."""
    return watch.where(F.col("device_id").isNotNull() & F.col("program_id").isNotNull()).select("device_id", "program_id").distinct()


def related_programmes(watch: DataFrame, top: int = 10) -> DataFrame:
    """``(program_id, rank, related_id, shared_devices, score)``: the ``top`` programmes whose audiences overlap most.

    ``score`` is the devices that watched both over the devices that watched
    either; ties go to the lesser ``related_id``.

    Each task counts all pairs of its own share of the programmes, for which it
    gets the whole list of every device that watched one of them.  So pairs
    are never shuffled, and a task's memory depends on the number of its pairs
    and not on the length of the log."""
    audiences = staged(_audiences(watch), "programme-audiences")
    sizes = audiences.groupBy("program_id").agg(F.count(F.lit(1)).alias("size"))
    sizes = staged(sizes.withColumn("number", F.row_number().over(Window.orderBy("program_id"))), "programmes")
    shares = max(watch.sparkSession.sparkContext.defaultParallelism, -(-sizes.count() ** 2 // PAIRS_PER_TASK))

    numbered = audiences.join(broadcast_if_small(sizes), "program_id")
    devices = numbered.groupBy("device_id").agg(F.collect_list("number").alias("watched"))
    shared = (
        devices.select("watched", F.explode(F.array_distinct(F.transform("watched", lambda n: n % shares))).alias("share"))
        .repartitionById(shares, "share")
        .select("share", "watched", F.explode(F.filter("watched", lambda n: n % shares == F.col("share"))).alias("a"))
        .select("share", "a", F.explode("watched").alias("b"))
        .where("a != b")
        .groupBy("share", "a", "b")
        .agg(F.count(F.lit(1)).alias("shared_devices"))
    )
    a = broadcast_if_small(sizes.select(F.col("number").alias("a"), "program_id", F.col("size").alias("size_a")))
    b = broadcast_if_small(sizes.select(F.col("number").alias("b"), F.col("program_id").alias("related_id"), F.col("size").alias("size_b")))
    score = F.col("shared_devices") / (F.col("size_a") + F.col("size_b") - F.col("shared_devices"))
    scored = shared.join(a.select("a", "size_a"), "a").join(b.select("b", "size_b"), "b").select("share", "a", "b", "shared_devices", score.alias("score"))
    in_order = Window.partitionBy("share", "a").orderBy(F.col("score").desc(), "b")
    ranked = scored.withColumn("rank", F.row_number().over(in_order)).where(F.col("rank") <= top)
    return ranked.join(a, "a").join(b, "b").select("program_id", F.col("rank").cast("int"), "related_id", "shared_devices", "score")


def recommend_programmes(watch: DataFrame, related: DataFrame, top: int = 10) -> DataFrame:
    """``(device_id, rank, program_id, votes, shared_devices)``: programmes a device has not watched, from
    the lists in ``related`` of those it has.

    ``votes`` counts the lists that hold the programme and ``shared_devices``
    adds up their values; programmes are ranked by both, then by id.

    The log is dealt by device once; lists join there, and votes and ranks stay
    within their task.  A device has at most one row per programme."""
    entry = F.struct(F.col("related_id").alias("program_id"), F.lit(1).alias("votes"), "shared_devices", F.lit(False).alias("seen"))
    lists = related.groupBy("program_id").agg(F.collect_list(entry).alias("listed"))
    own = F.array(F.struct("program_id", F.lit(0).alias("votes"), F.lit(0).cast("bigint").alias("shared_devices"), F.lit(True).alias("seen")))
    watched = dealt(_audiences(watch), watch.count(), "device_id").join(broadcast_if_small(lists), "program_id", "left")
    entries = watched.select("device_id", F.explode(F.concat(own, F.coalesce("listed", F.array()))).alias("e")).select("device_id", "e.*")
    candidates = entries.groupBy("device_id", "program_id").agg(
        F.sum("votes").alias("votes"), F.sum("shared_devices").alias("shared_devices"), F.max("seen").alias("seen")).where("NOT seen")
    in_order = Window.partitionBy("device_id").orderBy(F.col("votes").desc(), F.col("shared_devices").desc(), "program_id")
    return candidates.withColumn("rank", F.row_number().over(in_order)).where(F.col("rank") <= top).select(
        "device_id", F.col("rank").cast("int"), "program_id", "votes", "shared_devices")
