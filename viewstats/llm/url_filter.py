"""Judge urls by domain rules and by patterns that are indexed by a rare word.

A domain rule names a host and the start of a path; the longest one that fits
decides.  All other urls are tried against pattern rules.  Each pattern is
filed under the one of its literal words that is rarest among the urls
themselves; only the patterns filed under a word of the url run as regular
expressions, so the cost per url does not grow with the number of patterns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import broadcast_if_small

# Domain rules: verdict, host, start of the path.
DOMAIN_RULES = (
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
)

# Pattern rules: a regular expression over the lower-case url, and the literal
# words that every url it matches contains between characters that are
# neither letters nor digits.
PATTERN_RULES = (
    (r"\bcasino\b", ("casino",)),
    (r"\bonline-?slots?\b.*\bbonus\b", ("bonus",)),
    (r"\bfree-bets?\b", ("free",)),
    (r"\bsports-betting\b", ("sports", "betting")),
    (r"\bpoker-(room|online|win)\b", ("poker",)),
    (r"\bcheap-(pills|meds|viagra)\b", ("cheap",)),
    (r"\bbuy-pills-online\b", ("buy", "pills", "online")),
    (r"\bno-prescription\b", ("no", "prescription")),
    (r"\bad-(track|server|click)\w*\b", ("ad",)),
    (r"\bads-(track|server|click)\w*\b", ("ads",)),
    (r"//(www\.)?ad\.", ("ad",)),
    (r"//(www\.)?ads\.", ("ads",)),
    (r"\bdoubleclick\b", ("doubleclick",)),
    (r"\bpopunder\b", ("popunder",)),
    (r"\bpayday-loans?\b", ("payday",)),
    (r"\bxxx\b", ("xxx",)),
    (r"\bporn\b", ("porn",)),
    (r"\badult-(chat|video|dating)\b", ("adult",)),
    (r"\breplica-watch(es)?\b", ("replica",)),
    (r"\bwarez\b", ("warez",)),
    (r"\bcrack-(download|keygen)\b", ("crack",)),
    (r"\btorrent-(free|download)\b", ("torrent",)),
)


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, with A-Z in lower case."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?`` or ``#``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def domain_rule(host: Column, path: Column, rules: Sequence[tuple[str, str, str]] = DOMAIN_RULES) -> Column:
    """The longest rule that fits, as struct(rule, verdict), or null."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for verdict, name, start in sorted(rules, key=lambda r: len(r[1] + r[2])):
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(start)
        found = F.when(fits, F.struct(F.lit(name + start).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def url_words(url: Column) -> Column:
    """The distinct lower-case words of a url: its runs of letters and digits."""
    return F.array_distinct(F.regexp_extract_all(F.lower(url), F.lit(r"([\p{L}\p{N}]+)"), 1))


def filed_patterns(urls: DataFrame, rules: Sequence[tuple[str, Sequence[str]]] = PATTERN_RULES) -> DataFrame:
    """``(number, pattern, word)``: each rule's place and pattern, under its rarest literal word among ``urls``.

    The counts cover all rows of ``urls``.  Equally rare words: the first in the alphabet.
    """
    rows = [(number, pattern, list(words)) for number, (pattern, words) in enumerate(rules)]
    table = urls.sparkSession.createDataFrame(rows, "number int, pattern string, words array<string>")
    literals = table.select("number", "pattern", F.explode("words").alias("word"))
    words = urls.select(F.explode(url_words(F.col("url"))).alias("word"))
    counts = words.join(broadcast_if_small(literals.select("word").distinct()), "word").groupBy("word").agg(F.count("*").alias("n"))
    rarest = F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "word"))["word"]
    return literals.join(counts, "word", "left").groupBy("number", "pattern").agg(rarest.alias("word"))


def matched_patterns(urls: DataFrame, filed: DataFrame) -> DataFrame:
    """``(url, pattern)``: the first pattern that each distinct url matches; urls without one have no row.

    The words of a url fetch the patterns filed under them, and only these run.
    """
    words = urls.select("url").where(F.col("url").isNotNull()).distinct().select("url", F.explode(url_words(F.col("url"))).alias("word"))
    fetched = words.join(broadcast_if_small(filed), "word")
    hits = fetched.where(F.rlike(F.lower("url"), F.col("pattern")))
    return hits.groupBy("url").agg(F.min(F.struct("number", "pattern"))["pattern"].alias("pattern"))


def judge_urls(pages: DataFrame, domain_rules: Sequence[tuple[str, str, str]] = DOMAIN_RULES,
               pattern_rules: Sequence[tuple[str, Sequence[str]]] = PATTERN_RULES) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``pattern`` and ``verdict`` to rows with a ``url``.

    ``rule`` is the domain rule that decided, ``pattern`` the pattern that did;
    at most one of them is set.  Columns of these names are replaced.  A null
    url, or one without ``://``, has an empty host and path; a null url is allowed.
    """
    url = F.col("url")
    judged = pages.drop("host", "path", "rule", "pattern", "verdict").withColumns({"host": url_host(url), "path": url_path(url)})
    judged = judged.withColumn("rule", domain_rule(F.col("host"), F.col("path"), domain_rules))
    undecided = judged.where(F.col("rule").isNull()).select("url")
    judged = judged.join(matched_patterns(undecided, filed_patterns(pages.select("url"), pattern_rules)), "url", "left")
    return judged.withColumn(
        "verdict", F.coalesce(F.col("rule.verdict"), F.when(F.col("pattern").isNotNull(), "block").otherwise("allow"))
    ).withColumn("rule", F.col("rule.rule"))
