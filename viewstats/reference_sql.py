"""Reference SQL kept beside the code it describes.

Some queries have a plain SQL statement of what they return, written for
DuckDB over the tables registered as views under their own names.  The
statements live in ``.sql`` files next to the modules that compute the
query; tests run both and compare.
"""

from __future__ import annotations

from pathlib import Path

_ROOT = Path(__file__).resolve().parent


def reference_sql(name: str) -> str:
    """The reference SQL text for query ``name``."""
    matches = sorted(_ROOT.rglob(f"{name}.sql"))
    if not matches:
        raise KeyError(name)
    return matches[0].read_text(encoding="utf-8")


def available() -> list[str]:
    return sorted(p.stem for p in _ROOT.rglob("*.sql"))
