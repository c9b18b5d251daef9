"""Remove passages that stand in an earlier document, or earlier in the same one.

Every three consecutive lines form a window.  Windows that occur more than
once in the whole collection keep their first place; at all others, the lines
they cover go.  Each removed line still stands somewhere earlier.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .common import let

LINES = 3


def line_windows(text: Column) -> Column:
    """array<struct(window, line)>: the hash of each run of three lines, and the number of its first line.

    Lines are compared without white space at their ends.  Lines without a
    word are skipped, so that paragraphs match whatever stands between them.
    """
    def windows(lines: Column) -> Column:
        def text_at(i: Column) -> Column:
            return F.get(lines, i)["text"]

        return F.when(F.size(lines) >= LINES, F.transform(
            F.slice(lines, 1, F.size(lines) - (LINES - 1)),
            lambda line, i: F.struct(
                F.xxhash64(*[text_at(i + k) for k in range(LINES)]).alias("window"),
                F.transform(F.sequence(F.lit(0), F.lit(LINES - 1)), lambda k: F.get(lines, i + k)["line"]).alias("lines"))))

    numbered = F.transform(F.split(text, "\n"), lambda line, i: F.struct(F.regexp_replace(line, r"^\s+|\s+$", "").alias("text"), i.alias("line")))
    return let(F.filter(numbered, lambda line: line["text"] != ""), windows)


def repeated_lines(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``text_hash`` and the sorted numbers of the ``lines`` to remove, for documents that have any.

    Occurrences are ordered by document id, then by a hash of the text, then by
    line.  Rows that agree in id and text are one document and get the same lines.
    A window that fills much of the collection is first counted within each
    task; the join that follows has one row for it on its other side, so Spark
    may split it.
    """
    places = documents.select("doc_id", F.xxhash64("text").alias("text_hash"), F.explode(line_windows(F.col("text"))).alias("w")).select(
        "doc_id", "text_hash", "w.window", "w.lines")
    place = F.struct("doc_id", "text_hash", F.col("lines")[0].alias("line"))
    first = places.groupBy("window").agg(F.min(place).alias("first"), F.count("*").alias("n")).where("n > 1").select("window", "first")
    later = places.join(first, "window").where(~place.eqNullSafe(F.col("first")))
    return (
        later.select("doc_id", "text_hash", F.explode("lines").alias("line")).groupBy("doc_id", "text_hash")
        .agg(F.sort_array(F.collect_set("line")).alias("lines"))
    )


def without_lines(text: Column, lines: Column) -> Column:
    """``text`` without the lines of the given numbers; all other lines stay as they are."""
    gone = F.map_from_arrays(lines, lines)
    kept = let(gone, lambda m: F.filter(F.split(text, "\n"), lambda line, i: ~F.map_contains_key(m, i)))
    return F.array_join(kept, "\n")


def remove_repeated_lines(documents: DataFrame) -> DataFrame:
    """The documents with later copies of three-line passages cut from ``text``.

    Adds ``removed_lines`` (their numbers, from 0; empty if none; a column of
    that name is replaced).  Null and empty texts, and texts of fewer than three lines with
    words, stay as they are.  A text that only repeats earlier ones becomes ''.
    """
    found = repeated_lines(documents).alias("found")
    same = F.col("d.doc_id").eqNullSafe(F.col("found.doc_id")) & (F.xxhash64("d.text") == F.col("found.text_hash"))
    lines = F.col("found.lines")
    text = F.when(lines.isNull(), F.col("d.text")).otherwise(without_lines(F.col("d.text"), lines)).alias("text")
    kept = [text if c == "text" else F.col(f"d.`{c}`") for c in documents.columns if c != "removed_lines"]
    return documents.alias("d").join(found, same, "left").select(
        *kept, F.coalesce(lines, F.array().cast("array<int>")).alias("removed_lines"))
