"""Rendering an ordered series as one JSON array."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Keep null values as JSON null instead of dropping the key.
_JSON_OPTIONS = {"ignoreNullFields": "false"}


def series_json_column(position: str = "position", label: str = "label", value: str = "value") -> Column:
    """Aggregate expression: a JSON array of ``{"label", "value"}`` objects
    in ``position`` order.  Apply to the whole series (one group)."""
    items = F.array_sort(F.collect_list(F.struct(F.col(position).alias("p"), F.col(label).alias("label"), F.col(value).alias("value"))))
    objects = F.transform(items, lambda x: F.struct(x["label"].alias("label"), x["value"].alias("value")))
    return F.to_json(objects, _JSON_OPTIONS)


def series_to_json(series: DataFrame) -> DataFrame:
    """One row with column ``json``: the series as an ordered JSON array.
    An empty series gives ``[]``.  Non-ASCII text stays as UTF-8 characters
    and control characters are escaped; there is no whitespace between
    tokens."""
    agg = series.agg(series_json_column().alias("json"))
    return agg.select(F.coalesce(F.col("json"), F.lit("[]")).alias("json"))
