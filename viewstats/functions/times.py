"""Local time at the fixed GMT+8 offset, with no daylight saving.

Two text layouts are used by the logs: *dashed* ``yyyy-MM-dd HH:mm:ss.SSS``
and *compact* ``yyyyMMddHHmmssSSS``.  Parsing appends an explicit ``+08:00``
offset and formatting works on integer milliseconds, so neither depends on
the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

LOCAL_OFFSET_MS = 8 * 3600 * 1000
DAY_MS = 86_400_000
HOUR_MS = 3_600_000

DASHED_LAYOUT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}\z"
COMPACT_LAYOUT = r"^([0-9]{4})([0-9]{2})([0-9]{2})([0-9]{2})([0-9]{2})([0-9]{2})([0-9]{3})\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _dashed_with_offset_to_ms(dashed: Column) -> Column:
    # The caller has checked the layout; a cast is much faster than a pattern.
    return F.unix_millis(F.concat(dashed, F.lit("+08:00")).try_cast("timestamp"))


def dashed_local_to_epoch_ms(text: Column | str) -> Column:
    """Epoch milliseconds of dashed local time text; null unless the text
    matches the zero-padded layout exactly and is a real date and time."""
    t = _col(text)
    return F.when(t.rlike(DASHED_LAYOUT), _dashed_with_offset_to_ms(t))


def compact_local_to_epoch_ms(text: Column | str) -> Column:
    """Epoch milliseconds of compact local time text (17 digits); null for
    anything else."""
    t = _col(text)
    parts = [(1, 4, "-"), (5, 2, "-"), (7, 2, " "), (9, 2, ":"), (11, 2, ":"), (13, 2, "."), (15, 3, "")]
    dashed = F.concat(*[piece for at, length, after in parts for piece in (F.substring(t, at, length), F.lit(after))])
    return F.when(t.rlike(COMPACT_LAYOUT), _dashed_with_offset_to_ms(dashed))


def local_day_number(epoch_ms: Column | str) -> Column:
    """Whole days since 1970-01-01 of the local (GMT+8) date of an instant."""
    local = _col(epoch_ms) + F.lit(LOCAL_OFFSET_MS)
    rem = F.pmod(local, F.lit(DAY_MS))
    return ((local - rem) / F.lit(DAY_MS)).cast("int")


def hour_number(epoch_ms: Column | str) -> Column:
    """Whole hours since 1970-01-01 00:00 UTC of an instant."""
    ms = _col(epoch_ms)
    return ((ms - F.pmod(ms, F.lit(HOUR_MS))) / F.lit(HOUR_MS)).cast("bigint")


def local_date_text(epoch_ms: Column | str) -> Column:
    """Local (GMT+8) calendar date of an instant as ``yyyy-MM-dd``."""
    return F.date_add(F.lit("1970-01-01").cast("date"), local_day_number(epoch_ms)).cast("string")


def epoch_ms_to_dashed_local(epoch_ms: Column | str) -> Column:
    """Dashed local time text of epoch milliseconds; null stays null."""
    ms = _col(epoch_ms)
    rem = F.pmod(ms + F.lit(LOCAL_OFFSET_MS), F.lit(DAY_MS))

    def pad(v: Column, width: int) -> Column:
        return F.lpad(v.cast("bigint").cast("string"), width, "0")

    hh = F.floor(rem / 3_600_000)
    mi = F.pmod(F.floor(rem / 60_000), F.lit(60))
    ss = F.pmod(F.floor(rem / 1000), F.lit(60))
    sss = F.pmod(rem, F.lit(1000))
    return F.concat(
        local_date_text(ms), F.lit(" "), pad(hh, 2), F.lit(":"), pad(mi, 2), F.lit(":"),
        pad(ss, 2), F.lit("."), pad(sss, 3),
    )


def epoch_ms_to_compact_local(epoch_ms: Column | str) -> Column:
    """Compact local time text (``yyyyMMddHHmmssSSS``) of epoch milliseconds."""
    return F.translate(epoch_ms_to_dashed_local(epoch_ms), "- :.", "")
