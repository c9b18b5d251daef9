"""Property tests: the column expressions agree with plain Python versions
of the same rules on random text."""

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from viewstats.functions.periods import period_order_key
from viewstats.functions.text import split_keep_inner, strip_control


def java_split(text: str, sep: str) -> list[str]:
    """Split at every separator and drop trailing empty fields; a text of
    separators only gives no fields, an empty text one empty field."""
    if text == "":
        return [""]
    parts = text.split(sep)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


LINE = st.text(alphabet=[",", "a", "1", " ", "\r", '"', "\t", "-", "é"], max_size=12)


@settings(max_examples=60, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(lines=st.lists(LINE, min_size=1, max_size=30))
def test_split_matches_rule(spark, lines):
    df = spark.createDataFrame([(i, s) for i, s in enumerate(lines)], "i int, s string")
    got = {r["i"]: r["f"] for r in df.select("i", split_keep_inner("s", ",").alias("f")).collect()}
    assert all(got[i] == java_split(s, ",") for i, s in enumerate(lines))
    tabs = {r["i"]: r["f"] for r in df.select("i", split_keep_inner(strip_control("s"), "\t").alias("f")).collect()}
    assert all(tabs[i] == java_split(re.sub(r"^[\x00-\x20]+|[\x00-\x20]+$", "", s), "\t") for i, s in enumerate(lines))


LABEL = st.lists(st.integers(min_value=0, max_value=2100), min_size=1, max_size=3).map(
    lambda parts: "-".join(str(p) for p in parts)
) | st.lists(st.integers(min_value=0, max_value=12), min_size=3, max_size=3).map(
    lambda parts: "-".join(f"{p:02d}" for p in parts)
)


@settings(max_examples=40, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(labels=st.lists(LABEL, min_size=1, max_size=25, unique=True))
def test_period_order_matches_rule(spark, labels):
    def key(label):
        parts = label.split("-")
        fold = 0
        for p in parts:
            fold = fold * 100 + int(p)
        return (len(parts), fold, label.encode("utf-8"))

    df = spark.createDataFrame([(s,) for s in labels], "s string")
    got = [r["s"] for r in df.orderBy(period_order_key("s")).collect()]
    assert got == sorted(labels, key=key)


def parse_decimal(text: str):
    """Optional sign, digits with optional fraction (or a bare fraction),
    optional exponent, surrounding blanks allowed; None otherwise."""
    core = text.strip("".join(chr(c) for c in range(0x21)))
    i = 0
    if i < len(core) and core[i] in "+-":
        i += 1
    start = i
    while i < len(core) and core[i].isdigit():
        i += 1
    whole = i - start
    frac = 0
    if i < len(core) and core[i] == ".":
        i += 1
        f0 = i
        while i < len(core) and core[i].isdigit():
            i += 1
        frac = i - f0
    if whole == 0 and frac == 0:
        return None
    if i < len(core) and core[i] in "eE":
        i += 1
        if i < len(core) and core[i] in "+-":
            i += 1
        e0 = i
        while i < len(core) and core[i].isdigit():
            i += 1
        if i == e0:
            return None
    if i != len(core):
        return None
    return float(core)


def parse_long(text: str):
    body = text[1:] if text[:1] in ("+", "-") else text
    if not body or not all(c in "0123456789" for c in body):
        return None
    value = int(text)
    return value if -(2**63) <= value < 2**63 else None


NUMBER = st.text(alphabet=["0", "7", "9", ".", "e", "+", "-", " ", "\r", "x"], max_size=8) | st.integers(
    min_value=-(2**64), max_value=2**64
).map(str)


@settings(max_examples=60, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=st.lists(NUMBER, min_size=1, max_size=30))
def test_number_checks_match_grammar(spark, values):
    from viewstats.functions.numbers import double_or_null, long_or_null

    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    got = {r["i"]: (r["d"], r["l"]) for r in df.select("i", double_or_null("v").alias("d"), long_or_null("v").alias("l")).collect()}
    for i, v in enumerate(values):
        assert got[i] == (parse_decimal(v), parse_long(v)), v
