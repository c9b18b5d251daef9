"""Page text by tag paths alone, on very large pages and on odd tables.  All pages are made up for the tests."""

import time

import pytest
from pyspark.sql import functions as F

from viewstats.llm import html_text

from .test_corpus_operators import prose


def test_paths_cut_a_page_without_telling_tags_or_classes():
    text = [prose(i, 60) for i in range(6)]
    items = [prose(i, 6) for i in range(20, 26)]
    menu = "".join(f'<li><a href="/{i}">Topic {i}</a></li>' for i in range(8))
    page = (f"<html><body><div><ul>{menu}</ul></div><div>Open on Sundays.</div><div><h2>A title</h2>{''.join(f'<p>{t}</p>' for t in text)}"
            f"<ul>{''.join(f'<li>{t}</li>' for t in items)}</ul></div><div><span>2024 The makers</span></div></body></html>")
    shown = ["A title", *text, *items]
    assert html_text.main_text(page).split("\n\n") == shown
    everything = html_text.main_text(page, share=0).split("\n\n")
    assert set(everything) > set(shown) and "Open on Sundays." in everything


@pytest.mark.parametrize("page", ["<div>x" * 100_000, "<p>" + "<b>x" * 100_000, "<b><p></p>x" * 50_000, "<a " * 100_000 + '"', "<i>" * 100_000 + "</b>" * 100_000])
def test_time_grows_with_the_length_of_a_page(page):
    begin = time.monotonic()
    html_text.main_text(page)
    assert time.monotonic() - begin < 20


def test_odd_pages_in_a_table(spark):
    pages = [(1, None), (1, None), (2, ""), (3, "no tags, just text"), (4, "<p>a &lt;b&gt; &eacute;&#128512;</p>" * 2), (5, "</p></div>"), (None, "<script>x"), (6, "<p>" + "word, " * 50_000)]
    table = spark.createDataFrame([(*p, "clash") for p in pages], "page_id int, html string, text string")
    found = [(r.page_id, r.main) for r in table.select("page_id", html_text.extract_main_text(F.col("html")).alias("main")).collect()]
    expected = ["", "", "", "no tags, just text", "a <b> é😀\n\na <b> é😀", "", "", ("word, " * 50_000).strip()]
    assert found == [(i, text) for (i, _), text in zip(pages, expected)]
    assert table.limit(0).select(html_text.extract_main_text(F.col("html"))).count() == 0
