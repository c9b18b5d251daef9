"""Corpus operators against brute force, exact round trips and held-out rows.

All texts, pages and urls here are made up for the tests.
"""

import os
import random
import re
import tracemalloc
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from viewstats.llm import (
    components, decontamination, html_text, jobs, language_model, line_dedup, near_duplicates, pieces,
    quality_classifier, quality_rules, toxicity, url_filter)

DOCS = "doc_id bigint, text string, lang string, source string, n_chars bigint, lines string"
WORDS = [a + b for a in "ka lo mi nu re so ti va".split() for b in "bar den fol gim hut jas".split()]


def prose(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + rng.choice(["", "", "", ",", "."]) for _ in range(n))


def documents(spark, texts):
    return spark.createDataFrame([(i, t, "en" if i else None, "s", 1, "clash") for i, t in texts], DOCS)


ODD = [(None, None), (1, None), (2, ""), (2, ""), (3, " \n\t"), (4, "word"), (5, "a " * 30_000), (6, "é漢😀 ▁\x00")]


def test_components_match_a_search(spark):
    rng = random.Random(3)
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 140)] + [(rng.randrange(200, 260), rng.randrange(200, 260)) for _ in range(40)]
    label = {n: n for e in edges for n in e if e[0] != e[1]}
    for _ in label:
        for a, b in edges:
            if a != b:
                label[a] = label[b] = min(label[a], label[b])
    found = {r.node: r.component for r in components.connected_components(spark.createDataFrame(edges, "a bigint, b bigint")).collect()}
    assert found.keys() == label.keys()
    assert len({(found[n], label[n]) for n in label}) == len(set(label.values())) == len(set(found.values()))


def test_near_duplicates_are_grouped_and_one_stays(spark):
    base, other = prose(1, 300), prose(2, 300)
    edited = base.split()
    edited[50] = edited[200] = "changed"
    docs = documents(spark, [(10, base), (11, " ".join(edited)), (12, base), (20, other), (21, prose(3, 300)), *ODD])
    classes = {r.doc_id: r.class_id for r in near_duplicates.near_duplicate_classes(docs).where("doc_id >= 10").collect()}
    assert classes == {10: 10, 11: 10, 12: 10, 20: 20, 21: 21}
    kept = near_duplicates.keep_one_per_class(docs)
    assert kept.columns == docs.columns
    assert [r.doc_id for r in kept.where("doc_id >= 10").orderBy("doc_id").collect()] == [10, 20, 21]
    assert near_duplicates.keep_one_per_class(docs.limit(0)).count() == 0


def test_signatures_estimate_the_weighted_similarity():
    words = prose(5, 400).split()
    changed = [w if i % 40 else "x" for i, w in enumerate(words)]
    a, b = (np.sort(near_duplicates.regions(near_duplicates.shingles(" ".join(w)))) for w in (words, changed))
    x, y = (near_duplicates.dart_minhash(s, 2000) for s in (a, b))
    assert abs((x == y).mean() - near_duplicates.jaccard(a, b)) < 0.05


def test_line_dedup_matches_brute_force(spark):
    rng = random.Random(1)
    texts = [(i, "\n".join(rng.choice(["a", "b", "c", "", " d "]) for _ in range(rng.randrange(12)))) for i in range(40)]
    seen, expected = set(), {}
    for i, text in texts:
        lines = text.split("\n")
        full = [k for k, line in enumerate(lines) if line.strip()]
        gone = set()
        for at in zip(full, full[1:], full[2:]):
            window = tuple(lines[k].strip() for k in at)
            gone |= set(at) if window in seen else set()
            seen.add(window)
        expected[i] = "\n".join(line for k, line in enumerate(lines) if k not in gone)
    cut = line_dedup.remove_repeated_lines(documents(spark, texts))
    assert {r.doc_id: r.text for r in cut.collect()} == expected
    odd = line_dedup.remove_repeated_lines(documents(spark, ODD))
    assert odd.count() == len(ODD) and odd.where("size(removed_lines) > 0").count() == 0


def test_quality_measures_match_brute_force(spark):
    rng = random.Random(2)
    texts = [(i, "".join(rng.choice(["a", "b", "#", " ", " ", "\n", "\t"]) for _ in range(rng.randrange(120)))) for i in range(60)] + ODD
    got = documents(spark, texts).select("text", quality_rules.text_measures(F.col("text")).alias("m")).collect()
    for text, m in got:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = list(zip(words, words[1:], words[2:]))
        counts = Counter(windows)
        covered = {i + k for i, w in enumerate(windows) if counts[w] > 1 for k in range(3)}
        lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        assert tuple(m) == (len(words), sum(map(len, words)), (text or "").count("#"), len(lines), len(lines) - len(set(lines)), len(covered))


def test_cutoffs_keep_their_promise(spark):
    assert quality_rules.binomial_tail(1, 3, 0.5) == pytest.approx(0.5)
    good = [(i, prose(i, 60)) for i in range(1500)]
    bad = [(i, prose(i, 60).replace(" ", " ### ")) for i in range(1500, 1600)]
    docs = documents(spark, good + bad).withColumn("lang", F.lit("en"))
    labels = spark.createDataFrame([(i, int(i < 1500)) for i in range(1600)], "doc_id bigint, quality int")
    kept = quality_rules.apply_quality_rules(docs, labels).where("kept").select("doc_id").collect()
    assert {r.doc_id for r in kept} == set(range(1500))
    assert quality_rules.apply_quality_rules(docs.limit(0), labels.limit(0)).count() == 0


def test_chosen_cutoffs_rarely_break_the_promise(spark):
    """Good texts of which 4 % are turned away by the third level on: that level may pass in at most 5 of 100 draws."""
    rng = random.Random(4)
    few, many = ("struct(100L n_words, 500L word_chars, {}L n_symbols, 10L n_lines, 0L n_dup_lines, 0L n_repeat_words)".format(n) for n in (0, 80))
    draws = [(400 * d + i, str(d), rng.random() < 0.04) for d in range(40) for i in range(400)]
    rows = spark.createDataFrame(draws, "doc_id bigint, lang string, odd boolean")
    measured = rows.select("doc_id", "lang", F.col("doc_id").alias("same_text"), F.expr(f"if(odd, {many}, {few})").alias("measures"))
    labels = rows.select("doc_id", F.lit(1).alias("quality"))
    chosen = quality_rules.choose_cutoffs(measured, labels)
    assert len(chosen) == 40 and sum(c["symbols_per_word"] < 0.8 for c in chosen.values()) <= 2
    copies = measured.where("lang = '0'").withColumn("same_text", F.col("doc_id") % 100)
    assert quality_rules.choose_cutoffs(copies, labels) == {}


def test_classifiers_separate_held_out_texts():
    insults = ["dreadful", "vermin"]
    texts = [prose(i, 80) + (" " + insults[i % 4 // 2] if i % 2 else "") for i in range(800)]
    model = toxicity.train(texts[:600], [i % 2 for i in range(600)])
    assert np.mean([(model.score(t) >= 0.5) == i % 2 for i, t in enumerate(texts[600:])]) > 0.95
    texts = [prose(i, 80) if i % 2 else prose(i, 80).replace(" ", " | %% ") for i in range(200)]
    quality = quality_classifier.train(texts[:150], [i % 2 for i in range(150)])
    assert all((quality.score(t) >= 0.5) == i % 2 for i, t in enumerate(texts[150:]))
    for empty in (model, quality, toxicity.train([], []), quality_classifier.train([], [])):
        assert 0 <= empty.score(None) == empty.score("") <= 1


def test_benchmark_passages_are_found_with_changed_words(spark):
    items = [(1, prose(11, 40)), (2, prose(12, 9)), (3, "too short"), (4, None), (5, "exactly these six words stand here")]
    changed = items[0][1].split()
    changed[7] = changed[19] = changed[31] = "other"
    docs = documents(spark, [(10, prose(1, 90) + " " + " ".join(changed) + " " + prose(2, 50)), (11, items[1][1]), (12, prose(4, 400)),
                             (13, "So: " + items[4][1].upper() + "!"), *ODD])
    bench = spark.createDataFrame(items, "item_id bigint, text string")
    # A map of few bits lets nearly every word run pass; the result is the same, with and without broadcasts.
    for options in ({}, {"filter_bits": 1 << 15}, {"filter_bits": 1 << 15, "broadcast_rows": 0}):
        marked = decontamination.mark_contamination(spark, docs, bench, **options).collect()
        assert sorted(str(r[:6]) for r in marked) == sorted(str(r[:6]) for r in docs.collect())
        found = {(r.doc_id, m.item_id): (m.start, m.words, m.equal) for r in marked for m in r.matches}
        assert found == {(10, 1): (90, 40, 37), (11, 2): (0, 9, 9), (13, 5): (1, 6, 6)}
    assert decontamination.mark_contamination(spark, docs, bench.limit(0)).where("size(matches) > 0").count() == 0
    assert decontamination.mark_contamination(spark, docs.limit(0), bench).count() == 0


def test_benchmark_matches_equal_a_search_at_every_place(spark):
    rng = random.Random(8)
    items = [(i, prose(100 + i, rng.randrange(8, 40))) for i in range(30)]

    def copy(text: str) -> str:
        return " ".join("other" if rng.random() < 0.08 else w for w in text.split())

    texts = [(i, " ".join([prose(i, 30), copy(rng.choice(items)[1]), prose(i + 500, 20), copy(rng.choice(items)[1])])) for i in range(60)]
    words = {i: [w.strip(",.") for w in t.split()] for i, t in texts}
    expected = set()
    for k, text in items:
        item = [w.strip(",.") for w in text.split()]
        for i, own in words.items():
            for shift in range(1 - len(item), len(own)):
                equal = np.array([0 <= shift + j < len(own) and own[shift + j] == w for j, w in enumerate(item)])
                runs = "".join("1" if e else "0" for e in equal)
                seeded = any(all(r == "1" for r, m in zip(runs[at:], mask) if m == "1") for mask in decontamination.MASKS for at in range(len(runs) - 7))
                if seeded and decontamination.best_overlap(equal, 0.8)[1] >= min(13, 0.8 * len(item)):
                    expected.add((i, k))
    marked = decontamination.mark_contamination(spark, documents(spark, texts), spark.createDataFrame(items, "item_id bigint, text string"))
    assert {(r.doc_id, m.item_id) for r in marked.collect() for m in r.matches} == expected and len(expected) > 80


def test_equal_ends_beyond_a_changed_word_belong_to_the_overlap(spark):
    item = [f"w{i}" for i in range(15)]
    copies = [(place, " ".join(["before it", *item[:place], "other", *item[place + 1:], "after"])) for place in range(1, 14)]
    marked = decontamination.mark_contamination(spark, documents(spark, copies), spark.createDataFrame([(1, " ".join(item))], "item_id bigint, text string"))
    assert [[tuple(m) for m in r.matches] for r in marked.collect()] == [[(1, 2, 15, 14)]] * 13
    for seed in range(200):
        rng = random.Random(seed)
        equal = np.array([rng.random() < 0.75 for _ in range(rng.randrange(1, 30))])
        stretches = [j - i for j in range(len(equal) + 1) for i in range(j) if equal[i] and equal[j - 1] and 5 * equal[i:j].sum() >= 4 * (j - i)]
        start, length, same = decontamination.best_overlap(equal, 0.8)
        assert (length, same) == (max(stretches, default=0), equal[start:start + length].sum())


def test_overlaps_with_benchmark_items_are_computed_once(spark):
    bench = spark.createDataFrame([(1, prose(1, 20))], "item_id bigint, text string")
    marked = decontamination.mark_contamination(spark, documents(spark, [(1, prose(1, 30))]), bench)
    plan = marked._jdf.queryExecution().executedPlan().toString()
    assert len(re.findall(r"ArrowEvalPython \[overlap\(", plan)) == 1


def test_pieces_match_the_library_and_restore_the_text():
    import sentencepiece

    model = pieces.read_model(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    library, ours = sentencepiece.SentencePieceProcessor(model_proto=model), pieces.PieceTransducer(model)
    for text in ["", "The quick, brown fox", "  two  spaces ", "\n\ttab\n", "naïve Straße 漢字 😀", "x" * 70, "<s> </s>", "don't 3.14", *[prose(i, 50) for i in range(20)]]:
        assert ours.encode(text) == library.encode(text)
        assert ours.decode(ours.encode(text)) == text


def test_remembered_words_take_little_memory():
    transducer = pieces.PieceTransducer(pieces.read_model(os.environ["TOKENIZER_DIR"] + "/piece_bpe_32k.model"))
    rng = random.Random(5)
    text = " ".join("".join(rng.choices("abdefgiklmnorstuv", k=9)) for _ in range(40_000))
    tracemalloc.start()
    transducer.encode(text)
    held = tracemalloc.get_traced_memory()[0]
    tracemalloc.stop()
    assert held < 16e6


def test_only_the_latest_results_are_remembered():
    asked = []
    squares = pieces.Recent(lambda n: asked.append(n) or n * n, 10)
    for n in [*range(100), *range(90, 100), 0]:
        assert squares[n] == n * n
        assert len(squares) + len(squares.older) <= 20
    assert asked == [*range(100), 0]


def test_language_model_matches_its_definition(spark):
    docs = documents(spark, [(i, prose(i, 40)) for i in range(30)] + ODD)
    learn = F.coalesce(F.col("doc_id") < 20, F.lit(False))
    rows = docs.select("doc_id", "text").collect()
    tokens = {r: (r.text or "").lower().encode().split() + [b"\n"] for r in rows}
    counts = Counter(w for r in rows if r.doc_id is not None and r.doc_id < 20 for w in tokens[r])
    total, kinds = sum(counts.values()), len(counts)
    expected = sorted((len(t), sum(w in counts for w in t), round(sum(np.log10((counts[w] + 1) / (total + kinds + 1)) for w in t), 6)) for t in map(tokens.get, rows))
    for entries in (4, 1 << 21):
        got = language_model.score_texts(spark, docs, learn, entries=entries).collect()
        assert sorted((r.n_tokens, r.n_known, round(r.base_score, 6)) for r in got) == expected
        assert all(r.train_tokens == total and r.score <= 0 for r in got)
    grams = np.concatenate([language_model.text_grams(prose(i, 40)) for i in range(5)])
    known = [np.unique(grams & np.uint64((1 << 8 * (k + 1)) - 1), return_counts=True) for k in range(language_model.ORDER + 1)]
    model = language_model.ByteModel([(g, n.astype(float)) for g, n in known])
    for context in (b"kaba", b"zzzz", b" kab"):
        start = int.from_bytes(context, "big") << 8
        assert (10 ** model.log10_probability(np.arange(start, start + 256, dtype=np.uint64))).sum() == pytest.approx(1)


def test_rare_byte_runs_count_in_the_score_of_a_text(spark):
    texts = [(i, prose(i, 40)) for i in range(30)] + ODD
    docs = documents(spark, texts)
    learn = F.coalesce(F.col("doc_id") < 20, F.lit(False))
    grams = np.concatenate([language_model.text_grams(t) for i, t in texts if i is not None and i < 20])
    model = language_model.ByteModel([
        (g, n.astype(float)) for g, n in (np.unique(grams & np.uint64((1 << 8 * (k + 1)) - 1), return_counts=True) for k in range(language_model.ORDER + 1))])
    expected = sorted(model.log10_probability(language_model.text_grams(t)).sum() for _, t in texts)
    for entries in (4, 200, 1 << 21):
        got = language_model.score_texts(spark, docs, learn, entries=entries).collect()
        assert sorted(r.score for r in got) == pytest.approx(expected)


def test_main_text_leaves_the_furniture():
    page = """<html><head><title>t</title><style>p{}</style></head><body><header><h1>Site</h1></header><nav><a href="/">Home</a></nav>
    <div class="cookie-notice">We use cookies.</div><article><h1>A &amp; B</h1><p>First part,<br>with two   lines. It goes on.<p>Yes.</article>
    <div id="comments"><p>Great post, really great.</p></div><form>Mail <button>Go</button></form><footer>&copy; us</footer><script>x("</p>")</script>"""
    assert html_text.main_text(page) == "A & B\n\nFirst part, with two lines. It goes on.\n\nYes."
    assert html_text.main_text(None) == html_text.main_text("") == html_text.main_text("<p>") == ""


def test_a_wrapper_is_no_furniture_whatever_its_class():
    text = [prose(i, 60) for i in range(4)]
    body = "".join(f"<p>{t}</p>" for t in text)
    rest = '<div class="sidebar"><p>Other things, briefly.</p></div><div id="comments"><p>Great post, really.</p></div>'
    for name in ("no-sidebar", "with-sidebar", "has-header"):
        for inner in (f"<article>{body}</article>{rest}", f"<main>{body}{rest}</main>", body + rest, f"<main><div class='{name}'><article>{body}</article></div></main>{rest}"):
            assert html_text.main_text(f'<html><body><div class="{name}">{inner}</div></body></html>').split("\n\n") == text


def test_lists_and_tables_stay_without_an_article():
    shown = [prose(i, 80) for i in range(5)], [prose(i, 8) for i in range(10, 20)], [prose(i, 3) for i in range(20, 32)]
    paragraphs, items, cells = ("".join(f"<{tag}>{t}</{tag}>" for t in texts) for tag, texts in zip(("p", "li", "td"), shown))
    for tag in ("main", "div", "section", "article"):
        for text in (paragraphs, f"<div>{paragraphs}</div>"):
            page = f"<html><body><nav><a href='/'>Home</a></nav><{tag}>{text}<ul>{items}</ul><table><tr>{cells}</tr></table></{tag}></body></html>"
            assert html_text.main_text(page).split("\n\n") == sum(shown, [])


def test_urls_are_judged_by_the_longest_rule_then_by_patterns(spark):
    urls = {"http://a.b.net/x": "block", "https://WWW.example.NET/en/1?q": "allow", "http://xexample.net/en/": "block", "http://example.com/de/1": "block",
            "http://x.org/fr/#a": "allow", "http://free-bets.example.com/en/": "block", "http://freebets.example.com/en/": "allow", "no url": "allow", None: "allow"}
    pages = spark.createDataFrame([(u,) for u in urls], "url string")
    assert {r.url: r.verdict for r in url_filter.judge_urls(pages).collect()} == urls
    assert url_filter.judge_urls(pages.limit(0)).count() == 0


def test_the_pattern_index_loses_no_match(spark):
    words = sorted({w for _, literals in url_filter.PATTERN_RULES for w in literals} | set("ad server click tracker room slots bets loan chat free".split()))
    urls = [f"http://{a}.example.com/{b}-{c}" for a in ("www", "ad", "ads", "www.ad") for b in words for c in words]
    judged = url_filter.judge_urls(spark.createDataFrame([(u,) for u in urls], "url string"), domain_rules=()).collect()
    for r in judged:
        assert (r.verdict == "block") == any(re.search(p, r.url) for p, _ in url_filter.PATTERN_RULES), r.url
    ads = ["http://x.com/ad-server", "http://x.com/ads-click", "http://x.com/ads-tracker", "http://ad.x.com/"]
    found = url_filter.judge_urls(spark.createDataFrame([(u,) for u in ads], "url string"), domain_rules=())
    assert {r.verdict for r in found.collect()} == {"block"}


def test_pipeline_runs_on_odd_and_empty_tables(spark, odd_tables):
    import corpus_pipeline

    docs = jobs.table(spark, odd_tables, "documents").withColumn("matches", F.lit(1)).withColumn("lines", F.lit("clash"))
    for _, stage in corpus_pipeline.STAGES:
        result = stage(spark, docs, odd_tables)
        assert stage(spark, docs.limit(0), odd_tables).count() == 0
        if stage is not corpus_pipeline.STAGES[-1][1]:
            assert result.columns == docs.columns
        assert 0 < result.count() <= docs.count()


def test_thousands_of_url_patterns_match_as_if_each_was_run(spark):
    rng = random.Random(9)
    rules = [(rf"\b{a}-({b}|{c})\b", (a,)) for a, b, c in (rng.sample(WORDS, 3) for _ in range(3000))]
    urls = [f"https://h.org/{rng.choice(WORDS)}-{rng.choice(WORDS)}/{rng.choice(WORDS).upper()}" for _ in range(300)]
    judged = url_filter.judge_urls(spark.createDataFrame([(u, "clash") for u in urls * 2], "url string, pattern string"), (), rules).collect()
    assert len(judged) == 600
    for r in judged:
        assert r.pattern == next((p for p, _ in rules if re.search(p, r.url.lower())), None)
