"""Incremental loaders: landed files, event upserts and daily totals.

State lives in folders under a state directory on a shared file system.
Every attempt at a step writes to a new folder of its own (the step's name
plus a random attempt token) and then commits it; Spark's ``_SUCCESS``
marker, written when a job commits, or a manifest renamed into place is the
commit record.  A step that stopped half way left no commit, so readers
ignore its folder and a restart redoes the step in a fresh folder; nothing
is loaded or counted twice, and nothing is ever deleted.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..folders import attempt_token, is_committed, list_children, read_small_text, write_small_text
from ..functions.numbers import sum_amount_sums, total_amount
from ..operators.events import dedupe_events
from ..operators.purchases import daily_partials, purchases_by_day
from ..sources.landed import LOG_NAMES, classify_lines, write_split


# --- landed files -------------------------------------------------------------

class LandedFileLoader:
    """Loads each landed file once, from its earliest delivery.

    Layout under ``state_dir``::

        staged/batch=N.T       classified lines of batch N, attempt T
        typed/<log>/batch=N.T  typed rows per log
        quarantine/batch=N.T   malformed lines with their reason
        manifest/batch=N.T     loaded files (the commit record of batch N)

    A batch is committed when its manifest folder is.  Readers only look at
    the folders of committed attempts.
    """

    def __init__(self, spark: SparkSession, state_dir: str):
        self.spark = spark
        self.root = state_dir.rstrip("/")

    def committed_batches(self) -> list[str]:
        """Folder names (``batch=N.T``) of committed batches, in order."""
        out = []
        for name in list_children(self.spark, f"{self.root}/manifest"):
            m = re.fullmatch(r"batch=(\d+)\.([0-9a-f]+)", name)
            if m and is_committed(self.spark, f"{self.root}/manifest/{name}"):
                out.append((int(m.group(1)), name))
        return [name for _, name in sorted(out)]

    def _paths(self, part: str, batches: Iterable[str]) -> list[str]:
        return [f"{self.root}/{part}/{b}" for b in batches]

    def loaded_files(self) -> DataFrame | None:
        batches = self.committed_batches()
        if not batches:
            return None
        return self.spark.read.parquet(*self._paths("manifest", batches))

    def load(self, lines: DataFrame) -> int | None:
        """Load the lines of ``lines`` (``log_lines`` rows) not loaded yet.

        Of a file delivered again only the first delivery counts, but that may
        come in several portions; lines of it that were not seen before are loaded.
        Returns the committed batch number, or None if nothing was new."""
        done = self.committed_batches()
        number = int(re.match(r"batch=(\d+)", done[-1]).group(1)) + 1 if done else 1
        batch = f"batch={number}.{attempt_token()}"
        first = lines.groupBy("file_name").agg(F.min("arrived_at").alias("first_arrival"))
        loaded = self.loaded_files()
        if loaded is not None:
            known = loaded.groupBy("file_name").agg(F.min("arrived_at").alias("known_arrival"))
            first = first.join(known, "file_name", "left").select(
                "file_name", F.coalesce("known_arrival", "first_arrival").alias("first_arrival"))
        deliveries = lines.join(
            first.withColumnRenamed("first_arrival", "arrived_at"), ["file_name", "arrived_at"], "left_semi"
        )
        if loaded is not None:
            held = self.spark.read.parquet(*self._paths("staged", done)).select("file_name", "line_no")
            deliveries = deliveries.join(held, ["file_name", "line_no"], "left_anti")
        staged_path = f"{self.root}/staged/{batch}"
        classify_lines(deliveries).write.parquet(staged_path)
        staged = self.spark.read.parquet(staged_path)
        if staged.isEmpty():
            return None
        write_split(staged, lambda log: f"{self.root}/typed/{log}/{batch}", f"{self.root}/quarantine/{batch}")
        manifest = staged.groupBy("file_name", "log_name", "arrived_at").agg(F.count(F.lit(1)).alias("lines"))
        manifest.withColumn("batch", F.lit(number)).write.parquet(f"{self.root}/manifest/{batch}")
        return number

    def typed(self, log: str) -> DataFrame | None:
        batches = self.committed_batches()
        return self.spark.read.parquet(*self._paths(f"typed/{log}", batches)) if batches else None

    def quarantine(self) -> DataFrame | None:
        batches = self.committed_batches()
        return self.spark.read.parquet(*self._paths("quarantine", batches)) if batches else None

    def summary(self) -> DataFrame:
        """``(log_name, files, rows, quarantined)`` over committed batches."""
        batches = self.committed_batches()
        if not batches:
            return self.spark.createDataFrame([], "log_name string, files bigint, rows bigint, quarantined bigint")
        files = self.loaded_files().groupBy("log_name").agg(F.count_distinct("file_name").alias("files"))
        rows = None
        for log in LOG_NAMES:
            part = self.typed(log).agg(F.lit(log).alias("log_name"), F.count(F.lit(1)).alias("rows"))
            rows = part if rows is None else rows.unionByName(part)
        quarantined = self.quarantine().groupBy("log_name").agg(F.count(F.lit(1)).alias("quarantined"))
        out = files.join(rows, "log_name", "left").join(quarantined, "log_name", "left")
        return out.select(
            "log_name", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("files", "rows", "quarantined")]
        )


def arrival_cutoffs(lines: DataFrame, runs: int) -> list:
    """``runs`` arrival-time cutoffs that split ``lines`` into successive
    runs; the last one covers everything."""
    bounds = lines.agg(F.min("arrived_at").alias("lo"), F.max("arrived_at").alias("hi")).first()
    if bounds["lo"] is None:
        return []
    lo, hi = bounds["lo"], bounds["hi"]
    return [lo + (hi - lo) * (i / runs) for i in range(1, runs)] + [hi]


def ingest_landed_files(spark: SparkSession, lines: DataFrame, state_dir: str, runs: int = 1) -> DataFrame:
    """Load newly landed files in arrival order over ``runs`` successive
    runs and return the loader's summary.  Calling it again later with more
    lines loads only files not loaded before."""
    loader = LandedFileLoader(spark, state_dir)
    for cutoff in arrival_cutoffs(lines, runs):
        loader.load(lines.where(F.col("arrived_at") <= F.lit(cutoff)))
    return loader.summary()


# --- versioned tables merged batch by batch ----------------------------------

class VersionedTable:
    """A table kept as numbered versions ``v=N.<batch>.<attempt>``; the
    newest committed version is the table.  Each merged batch writes a new
    version, so a stop during a write leaves the previous version intact."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _versions(self) -> list[tuple[int, str, str]]:
        out = []
        for name in list_children(self.spark, self.root):
            m = re.fullmatch(r"v=(\d+)\.(.+)\.[0-9a-f]+", name)
            if m and is_committed(self.spark, f"{self.root}/{name}"):
                out.append((int(m.group(1)), m.group(2), name))
        return sorted(out)

    def merged_batches(self) -> set[str]:
        return {b for _, b, _ in self._versions()}

    def current(self) -> DataFrame | None:
        versions = self._versions()
        return self.spark.read.parquet(f"{self.root}/{versions[-1][2]}") if versions else None

    def commit(self, df: DataFrame, batch_id: str) -> None:
        versions = self._versions()
        n = versions[-1][0] + 1 if versions else 1
        df.write.parquet(f"{self.root}/v={n:06d}.{batch_id}.{attempt_token()}")


def arrival_batches(log: DataFrame, unit: str = "quarter") -> list[tuple[str, object, object]]:
    """Successive arrival periods of ``log`` truncated to ``unit``, as
    ``(batch_id, start, end)``; the last period has no end.  Only the
    distinct period starts (a few dozen values) reach the driver."""
    starts = [r[0] for r in log.select(F.date_trunc(unit, "arrived_at").alias("k")).distinct().orderBy("k").collect()]
    ends = starts[1:] + [None]
    return [(s.strftime("%Y%m%d%H%M%S"), s, e) for s, e in zip(starts, ends)]


def still_open(batches: list[tuple[str, object, object]], merged: set[str]) -> list[tuple[str, object, object]]:
    """The batches from the newest merged one on; earlier periods are over."""
    return [b for b in batches if not merged or b[0] >= max(merged)]


def arrival_batch(log: DataFrame, start, end) -> DataFrame:
    """Rows of ``log`` that arrived in ``[start, end)``; plain range bounds
    on ``arrived_at`` reach the Parquet scan as pushed filters."""
    cond = F.col("arrived_at") >= F.lit(start)
    if end is not None:
        cond = cond & (F.col("arrived_at") < F.lit(end))
    return log.where(cond)


class EventTable:
    """A table keyed by ``event_id`` that keeps each id's earliest-arrived
    row, stored as parts that batches append to.

    Layout under ``root``::

        parts/p=<name>/   rows of one part; every id is in exactly one
                          active part
        versions/v=N.json manifest of version N: its active parts and the
                          batches merged so far (written whole, then renamed)

    Merging a batch reads only ``event_id``, ``arrived_at`` and the part
    name of the current rows, joins them to the batch's deduplicated rows,
    and writes one new part with the ids the table did not have.  An id the
    batch holds an earlier copy of (only possible when batches are replayed
    out of arrival order) is moved to the new part, and the few parts that
    held such ids are rewritten without them.  So the cost of a batch is a
    two-column scan and a join, not a rewrite of the table.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _versions(self) -> list[int]:
        out = []
        for name in list_children(self.spark, f"{self.root}/versions"):
            m = re.fullmatch(r"v=(\d+)\.json", name)
            if m:
                out.append(int(m.group(1)))
        return sorted(out)

    def _manifest(self) -> tuple[int, list[str], set[str], int | None]:
        versions = self._versions()
        if not versions:
            return 0, [], set(), None
        doc = json.loads(read_small_text(self.spark, f"{self.root}/versions/v={versions[-1]}.json"))
        return versions[-1], sorted(doc["parts"]), set(doc["batches"]), doc.get("latest_arrival_us")

    def merged_batches(self) -> set[str]:
        return self._manifest()[2]

    def _read_parts(self, parts: list[str]) -> DataFrame:
        paths = [f"{self.root}/parts/p={p}" for p in parts]
        return self.spark.read.option("basePath", f"{self.root}/parts").parquet(*paths)

    def current(self) -> DataFrame | None:
        parts = self._manifest()[1]
        return self._read_parts(parts).drop("p") if parts else None

    def merge(self, batch: DataFrame, batch_id: str) -> bool:
        """Merge one batch.  Returns True if a new version was committed.

        A batch that was merged before may have grown since; only rows that
        the table lacks, or holds a later copy of, make a new version.

        The manifest records the latest arrival in the table.  A batch that
        arrived no earlier than that (the usual case, batches taken in
        arrival order) cannot beat any held row, so only ids the table lacks
        are appended, with one anti-join against the held ids.  Otherwise the
        general path also moves ids the batch holds earlier copies of."""
        version, parts, batches, latest = self._manifest()
        n = version + 1
        token = attempt_token()
        cols = batch.columns
        new_part = f"{n:06d}.{batch_id}.{token}"
        bounds = batch.agg(
            F.unix_micros(F.min("arrived_at")).alias("lo"), F.unix_micros(F.max("arrived_at")).alias("hi")
        ).first()
        known = [v for v in (latest, bounds["hi"]) if v is not None]
        newest = max(known) if known else None
        candidates = dedupe_events(batch)
        active = list(parts)
        if batch_id in batches:
            active = self._merge_out_of_order(candidates, cols, parts, n, token, new_part)
            if active is None:
                return False
        elif not parts or bounds["lo"] is None or (latest is not None and bounds["lo"] >= latest):
            if parts:
                held_ids = self._read_parts(parts).select("event_id")
                candidates = candidates.join(held_ids, "event_id", "left_anti")
            candidates.select(*cols).write.parquet(f"{self.root}/parts/p={new_part}")
            active.append(new_part)
        else:
            active = self._merge_out_of_order(candidates, cols, parts, n, token, new_part) or parts
        manifest = {"parts": sorted(active), "batches": sorted(batches | {batch_id}), "latest_arrival_us": newest}
        write_small_text(self.spark, f"{self.root}/versions/v={n}.json", json.dumps(manifest))
        return True

    def _merge_out_of_order(
        self, candidates: DataFrame, cols: list[str], parts: list[str], n: int, token: str, new_part: str
    ) -> list[str] | None:
        """General merge: the batch may hold earlier copies of held ids.
        Returns the active parts, or None if the table holds all of it already."""
        held = self._read_parts(parts).select(
            "event_id", F.col("arrived_at").alias("_held_at"), F.col("p").alias("_held_in")
        )
        stage = f"{self.root}/stage/v={n}.{token}"
        candidates.join(held, "event_id", "left").write.parquet(stage)
        staged = self.spark.read.parquet(stage)
        wins = F.col("_held_at").isNull() | (F.col("arrived_at") < F.col("_held_at"))
        if staged.where(wins).isEmpty():
            return None
        staged.where(wins).select(*cols).write.parquet(f"{self.root}/parts/p={new_part}")
        moved = staged.where(F.col("_held_at").isNotNull() & (F.col("arrived_at") < F.col("_held_at")))
        touched = sorted(r[0] for r in moved.select("_held_in").distinct().collect())
        active = [p for p in parts if p not in touched] + [new_part]
        for old in touched:
            rewritten = f"{old}~{n:06d}.{token}"
            keep = self._read_parts([old]).drop("p").join(
                moved.where(F.col("_held_in") == old).select("event_id"), "event_id", "left_anti"
            )
            keep.write.parquet(f"{self.root}/parts/p={rewritten}")
            active.append(rewritten)
        return active


def upsert_events(spark: SparkSession, table: EventTable, batch: DataFrame, batch_id: str) -> bool:
    """Merge ``batch`` into the table keyed by ``event_id``: new ids are
    inserted, an existing id keeps its earliest-arrived row.  Returns True if
    a version was written, False if the table held all of the batch."""
    return table.merge(batch, batch_id)


def upsert_tune_events(spark: SparkSession, tunes: DataFrame, state_dir: str, unit: str = "quarter") -> DataFrame:
    """Replay the tune log as arrival batches into an event table keyed by
    ``event_id`` and return the final table.  The newest merged period may
    have grown since the last call, so it is always taken again."""
    table = EventTable(spark, state_dir)
    for batch_id, start, end in still_open(arrival_batches(tunes, unit), table.merged_batches()):
        upsert_events(spark, table, arrival_batch(tunes, start, end), batch_id)
    current = table.current()
    return tunes.limit(0) if current is None else current


def merge_daily_totals(spark: SparkSession, table: VersionedTable, batch: DataFrame, batch_id: str) -> bool:
    """Put one batch of purchase rows into the per-day totals.  The table
    keeps the totals of every batch apart, and a batch taken again replaces
    its own, so it may have grown and still counts once."""
    merged = daily_partials(batch).withColumn("batch", F.lit(batch_id))
    current = table.current()
    if current is not None:
        merged = merged.unionByName(current.where(F.col("batch") != batch_id))
    table.commit(merged, batch_id)
    return True


def daily_totals_view(table: VersionedTable) -> DataFrame | None:
    """``(day, purchase_count, total_amount)`` of the current version, or None before the first merge."""
    current = table.current()
    if current is None:
        return None
    days = current.groupBy("day").agg(F.sum("purchase_count").alias("purchase_count"), *sum_amount_sums())
    return days.select("day", "purchase_count", total_amount().alias("total_amount"))


def merge_daily_purchase_totals(spark: SparkSession, purchases: DataFrame, state_dir: str, unit: str = "quarter") -> DataFrame:
    """Replay the purchase log as arrival batches into per-day totals and
    return the final table.  The newest merged period may have grown since
    the last call, so it is always taken again."""
    table = VersionedTable(spark, state_dir)
    for batch_id, start, end in still_open(arrival_batches(purchases, unit), table.merged_batches()):
        merge_daily_totals(spark, table, arrival_batch(purchases, start, end), batch_id)
    view = daily_totals_view(table)
    return purchases_by_day(purchases.limit(0)) if view is None else view
