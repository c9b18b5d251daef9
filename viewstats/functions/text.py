"""Splitting and stripping text the way the box logs are meant to be read."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters U+0000 to U+0020, the set that a classic `trim` removes.
_CONTROL_OR_SPACE = r"[\x00-\x20]"


def split_keep_inner(col: Column | str, sep: str) -> Column:
    """Split at every ``sep`` (a literal character), keeping inner empty
    fields and dropping trailing empty ones.

    An empty text gives ``['']`` and a text made only of separators gives
    ``[]``.  Quotes are ordinary characters and nothing is trimmed.  The
    trailing separators are removed with ``\\z`` so that a final ``\\r``
    still counts as a field.
    """
    c = F.col(col) if isinstance(col, str) else col
    sep_re = "\\" + sep if sep in r".^$|?*+()[]{}\\" else sep
    only_seps = c.rlike(f"^(?:{sep_re})+\\z")
    cut = F.split(F.regexp_replace(c, f"(?:{sep_re})+\\z", ""), sep_re)
    return F.when(only_seps, F.array().cast("array<string>")).otherwise(cut)


def strip_control(col: Column | str) -> Column:
    """Remove characters U+0000 to U+0020 (spaces, tabs, CR, LF, ...) at both
    ends; inner text is kept as is."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(c, f"^{_CONTROL_OR_SPACE}+|{_CONTROL_OR_SPACE}+\\z", "")


def require(condition: Column, message: str) -> Column:
    """A boolean column that is true where ``condition`` holds and fails the
    job otherwise.  Used as a filter so that Catalyst cannot prune the check
    away when the checked column is not selected later."""
    return F.when(F.coalesce(condition, F.lit(False)), F.lit(True)).otherwise(
        F.raise_error(F.lit(message))
    )
