"""Period labels and the period order used by every report.

Labels are cut from text with no calendar check or time-zone shift:
``'2013-3-7'`` and ``'2013-03-07'`` are different days of the same quarter.
The period order puts labels with fewer dash-separated parts first, then
compares the fold ``v = v * 100 + part`` over the parts read as integers,
then the label text; so ``'9'`` precedes ``'10'`` and ``'2013-9-30'``
precedes ``'2013-10-1'``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .numbers import int_or_fail, int_or_null, is_long_text, long_or_fail
from .text import split_keep_inner


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def day_label(timestamp_text: Column | str) -> Column:
    """Text before the first space (the whole text if it has none)."""
    return F.substring_index(_col(timestamp_text), " ", 1)


def year_label(label: Column | str) -> Column:
    """Text before the first dash."""
    return F.substring_index(_col(label), "-", 1)


def quarter_label(day: Column | str) -> Column:
    """``year-q`` where q = (month - 1) div 3 + 1 and month is the second
    dash-separated part.  A non-null day without an integer month fails the
    job; a null day gives null."""
    d = _col(day)
    parts = split_keep_inner(d, "-")
    month = int_or_fail(F.get(parts, 1), "period label without an integer month part")
    quarter_no = trunc_div(month - F.lit(1), 3) + F.lit(1)
    return F.when(d.isNull(), F.lit(None).cast("string")).otherwise(
        F.concat(year_label(d), F.lit("-"), quarter_no.cast("string"))
    )


def readable_label(label: Column | str) -> Column:
    """The label, or null if one of its dash-separated parts is no integer."""
    lab = _col(label)
    parts = split_keep_inner(lab, "-")
    return F.when((F.size(parts) > 0) & F.forall(parts, is_long_text), lab)


def readable_quarter_label(day: Column | str) -> Column:
    """``quarter_label``, or null if the year or the month is no integer."""
    d = _col(day)
    month = int_or_null(F.get(split_keep_inner(d, "-"), 1))
    return quarter_label(F.when(readable_label(year_label(d)).isNotNull() & month.isNotNull(), d))


def trunc_div(num: Column, den: int) -> Column:
    """Integer division of a 32-bit value truncating toward zero (-1 div 3 is
    0), as SQL's ``div``."""
    return (num / F.lit(den)).cast("int")


def period_order_key(label: Column | str) -> Column:
    """A struct that sorts labels in period order: (number of parts, fold of
    the parts as 64-bit integers, label).  A part that is not an integer fails
    the job."""
    lab = _col(label)
    parts = split_keep_inner(lab, "-")
    fold = F.aggregate(
        parts,
        F.lit(0).cast("bigint"),
        lambda acc, p: acc * F.lit(100) + long_or_fail(p, "period label part is not an integer"),
    )
    return F.struct(F.size(parts).cast("bigint").alias("parts"), fold.alias("fold"), lab.alias("label"))


def period_order_columns(label: Column | str) -> list[Column]:
    """Sort columns equivalent to ``period_order_key`` for ``orderBy``."""
    key = period_order_key(label)
    return [key["parts"], key["fold"], key["label"]]


__all__ = [
    "day_label",
    "year_label",
    "quarter_label",
    "readable_label",
    "readable_quarter_label",
    "period_order_key",
    "period_order_columns",
    "trunc_div",
]
