"""Strict number checks for text fields.

Spark's casts are more lenient than the log format: they trim spaces, accept
``'1.5'`` for an integer in some modes and depend on the ANSI setting.  These
helpers check the text first and only then cast with ``try_cast``, so results
do not depend on ``spark.sql.ansi.enabled``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Optional sign and decimal digits, nothing else (no spaces, point or CR).
INTEGER_TEXT = r"^[+-]?[0-9]+\z"

# Optional surrounding blanks, optional sign, digits with an optional
# fraction (or a bare fraction), optional exponent.  NaN and Infinity are
# not numbers here.
DECIMAL_TEXT = r"^[\x00-\x20]*[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?[\x00-\x20]*\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def long_or_null(text: Column | str) -> Column:
    """The text as a 64-bit integer, or null if it is not a plain integer
    within range."""
    t = _col(text)
    return F.when(t.rlike(INTEGER_TEXT), t.try_cast("bigint"))


def int_or_null(text: Column | str) -> Column:
    """The text as a 32-bit integer, or null if it is not a plain integer
    within range."""
    t = _col(text)
    return F.when(t.rlike(INTEGER_TEXT), t.try_cast("int"))


def is_long_text(text: Column | str) -> Column:
    return long_or_null(text).isNotNull()


def double_or_null(text: Column | str) -> Column:
    """The text as a double if it is a decimal number as defined by
    ``DECIMAL_TEXT``, else null."""
    t = _col(text)
    core = F.regexp_replace(t, r"^[\x00-\x20]+|[\x00-\x20]+\z", "")
    return F.when(t.rlike(DECIMAL_TEXT), core.try_cast("double"))


def is_decimal_text(text: Column | str) -> Column:
    return double_or_null(text).isNotNull()


def long_or_fail(text: Column | str, message: str) -> Column:
    """The text as a 64-bit integer; a non-integer fails the job."""
    v = long_or_null(text)
    return F.when(v.isNotNull(), v).otherwise(F.raise_error(F.lit(message)).cast("bigint"))


def int_or_fail(text: Column | str, message: str) -> Column:
    """The text as a 32-bit integer; a non-integer fails the job."""
    v = int_or_null(text)
    return F.when(v.isNotNull(), v).otherwise(F.raise_error(F.lit(message)).cast("int"))


def truncating_div(column_name: str, divisor: int) -> Column:
    """Exact 64-bit integer division truncating toward zero (``-1999 div
    1000`` is ``-1``); null stays null."""
    return F.expr(f"`{column_name}` div {int(divisor)}")


def amount_sums(amount: Column | str) -> list[Column]:
    """Aggregates ``amount_sum`` and ``amount_rest`` that add up any doubles.

    Usual amounts are summed as decimals, exactly and in any order.  What a
    ``decimal(28,10)`` cannot hold (1e18 and more, NaN, infinities) is summed
    as doubles beside them, so that no amount is lost."""
    value = _col(amount)
    usual = value.try_cast("decimal(28,10)")
    return [F.sum(usual).alias("amount_sum"), F.sum(F.when(usual.isNull(), value)).alias("amount_rest")]


def sum_amount_sums() -> list[Column]:
    """Aggregates that add up rows of ``amount_sums`` again."""
    return [F.sum("amount_sum").cast("decimal(38,10)").alias("amount_sum"), F.sum("amount_rest").alias("amount_rest")]


def total_amount() -> Column:
    """The total of ``amount_sum`` and ``amount_rest`` as a double; null if no amount is known."""
    usual, rest = F.col("amount_sum").cast("double"), F.col("amount_rest")
    return F.when(usual.isNotNull() & rest.isNotNull(), usual + rest).otherwise(F.coalesce(usual, rest))
