"""Purchase counts and amounts by day, quarter and year.

Input columns: ``purchased_at`` (local time text) and ``amount`` (double).
Every row counts, repeated rows included; rows without a purchase time are
left out.  Amounts are summed as decimals per day and then per quarter or
year, so totals are exact and independent of row order; amounts beyond any
decimal are added as doubles.  Refunds are included.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..functions.numbers import amount_sums, sum_amount_sums, total_amount
from ..functions.periods import day_label, quarter_label, year_label
from ..functions.times import dashed_local_to_epoch_ms
from .events import dedupe_events

GRAINS = ("day", "quarter", "year")


def derive_period_labels(purchases: DataFrame) -> DataFrame:
    """Add text labels ``day``, ``quarter`` and ``year`` to every row.

    ``day`` is the text before the first space, ``year`` the day before its
    first dash and ``quarter`` is ``year-((month - 1) div 3 + 1)``.  A null
    time gives null labels; a day without an integer month fails the job.
    """
    day = day_label("purchased_at")
    return purchases.withColumns(
        {"day": day, "quarter": quarter_label(day), "year": year_label(day)}
    )


def daily_partials(purchases: DataFrame) -> DataFrame:
    """``(day, purchase_count, amount_sum, amount_rest)`` over rows with a
    purchase time.  Quarters and years are derived from these per-day rows,
    so label parsing runs once per distinct day instead of once per row,
    and the totals stay exact because decimal sums add up."""
    return (
        purchases.where(F.col("purchased_at").isNotNull())
        .select(day_label("purchased_at").alias("day"), "amount")
        .groupBy("day")
        .agg(F.count(F.lit(1)).alias("purchase_count"), *amount_sums("amount"))
    )


def _label(grain: str):
    return {"day": F.col("day"), "quarter": quarter_label("day"), "year": year_label("day")}[grain]


def _final(df: DataFrame, key: str) -> DataFrame:
    return df.select(key, F.col("purchase_count").cast("bigint"), total_amount().alias("total_amount"))


def purchases_by(purchases: DataFrame, grain: str) -> DataFrame:
    """``(grain, purchase_count, total_amount)`` for one grain."""
    days = daily_partials(purchases)
    if grain == "day":
        return _final(days, "day")
    coarse = days.select(_label(grain).alias(grain), "purchase_count", "amount_sum", "amount_rest").groupBy(grain).agg(
        F.sum("purchase_count").alias("purchase_count"), *sum_amount_sums()
    )
    return _final(coarse, grain)


def purchases_by_day(purchases: DataFrame) -> DataFrame:
    return purchases_by(purchases, "day")


def purchases_by_quarter(purchases: DataFrame) -> DataFrame:
    return purchases_by(purchases, "quarter")


def purchases_by_year(purchases: DataFrame) -> DataFrame:
    return purchases_by(purchases, "year")


def purchases_period_rollup(purchases: DataFrame) -> DataFrame:
    """All three grains from one scan, tagged by ``grain``; no grand total.

    The log is aggregated once per day (one shuffle); the day rows then
    expand into their quarter and year and are summed again, which touches
    one row per distinct day."""
    days = daily_partials(purchases).select(
        "day", quarter_label("day").alias("quarter"), year_label("day").alias("year"), "purchase_count", "amount_sum", "amount_rest"
    )
    agg = days.groupingSets([["day"], ["quarter"], ["year"]], "day", "quarter", "year").agg(
        F.sum("purchase_count").alias("purchase_count"), *sum_amount_sums(), F.grouping_id().alias("gid")
    )
    # grouping_id bits are (day, quarter, year); a set bit means "rolled up".
    grain = F.when(F.col("gid") == 3, "day").when(F.col("gid") == 5, "quarter").otherwise("year")
    return agg.select(
        grain.alias("grain"),
        F.coalesce("day", "quarter", "year").alias("period"),
        F.col("purchase_count").cast("bigint"),
        total_amount().alias("total_amount"),
    )


def approx_purchase_amount_quantiles(purchases: DataFrame, accuracy: int = 1_000) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile amount per year label.

    ``percentile_approx`` keeps a mergeable sketch per group, so a year with
    a very large number of rows is summarised map-side before the shuffle;
    the rank error is at most ``1 / accuracy`` (0.001 by default, a tenth of
    what the report needs), which keeps each sketch small."""
    rows = purchases.where(F.col("purchased_at").isNotNull() & F.col("amount").isNotNull())
    q = F.percentile_approx("amount", [0.5, 0.9, 0.99], accuracy)
    return (
        rows.select(year_label(day_label("purchased_at")).alias("year"), "amount")
        .groupBy("year")
        .agg(q.alias("q"))
        .select("year", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))
    )


def normalize_purchase_times(purchases: DataFrame) -> DataFrame:
    """``(event_id, purchased_at, epoch_ms)``: dashed local time at GMT+8 to
    epoch milliseconds; text not in the exact zero-padded layout gives null."""
    return purchases.select("event_id", "purchased_at", dashed_local_to_epoch_ms("purchased_at").alias("epoch_ms"))


def purchases_by_product(purchases: DataFrame) -> DataFrame:
    """Per product code: purchase count (repeated rows included), distinct
    buying devices and the exact amount total (refunds included, null when
    no amount is known).  A very popular product is combined map-side before
    the shuffle on the product code."""
    return (
        purchases.where(F.col("product_code").isNotNull())
        .select("product_code", "device_id", "amount")
        .groupBy("product_code")
        .agg(
            F.count(F.lit(1)).alias("purchase_count"),
            F.count_distinct("device_id").alias("devices"),
            *amount_sums("amount"),
        )
        .select("product_code", "purchase_count", "devices", total_amount().alias("total_amount"))
    )


def daily_revenue_in_cny(purchases: DataFrame, rates: DataFrame) -> DataFrame:
    """``(day, purchases, revenue_cny, unconverted)`` per calendar day.

    Each purchase counts once and is converted at its currency's latest quote
    of that day or before; of several quotes for a day the highest ``quote_id``
    holds.  Purchases without such a quote are counted as unconverted.  Amounts
    are summed per day and currency first, so the quotes meet only those sums."""
    text = day_label("purchased_at")
    day = F.when(text.rlike(r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"), text.try_cast("date"))
    code = F.upper(F.trim("currency"))
    sums = (
        dedupe_events(purchases).where(F.col("amount").isNotNull() & day.isNotNull())
        .groupBy(day.alias("day"), code.alias("currency"))
        .agg(F.count(F.lit(1)).alias("n"), *amount_sums("amount"))
    )
    quotes = rates.groupBy(F.col("rate_day").cast("date").alias("day"), code.alias("currency")).agg(
        F.max_by("cny_per_unit", "quote_id").alias("quote")
    )
    so_far = Window.partitionBy("currency").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    rate = F.when(F.col("currency") == "CNY", 1.0).otherwise(F.last("quote", ignorenulls=True).over(so_far))
    priced = sums.join(quotes, ["day", "currency"], "full").withColumn("rate", rate).where(F.col("n").isNotNull())
    known = F.col("rate").isNotNull()
    return priced.groupBy(F.col("day").cast("string").alias("day")).agg(
        F.sum(F.when(known, F.col("n")).otherwise(0)).alias("purchases"),
        F.coalesce(F.sum(total_amount() * F.col("rate")), F.lit(0.0)).alias("revenue_cny"),
        F.sum(F.when(known, 0).otherwise(F.col("n"))).alias("unconverted"),
    )
