"""Filters, mixing, extraction and identification against plain Python, on small rows made up here."""

from __future__ import annotations

import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from cablake.llm import decontaminate, html_content, language_id, licenses, mixing, quality, url_filter


def test_url_rules_and_aliases(spark):
    rules = spark.createDataFrame(
        [("com", "/", "allow"), ("bad.com", "/x/", "block"), ("ok.bad.com", "/x/", "allow"), ("org", "/", "block")],
        "host string, path string, action string",
    )
    cases = {
        "http://BAD.com/x/1?q#f": ("bad.com", "/x/1", "bad.com/x/", "block"),
        "http://a.bad.com/y": ("a.bad.com", "/y", "com/", "allow"),
        "http://ok.bad.com/x/": ("ok.bad.com", "/x/", "ok.bad.com/x/", "allow"),
        "http://notbad.com?x": ("notbad.com", "", None, "allow"),
        "http://alias.net/1": ("alias.net", "/1", None, "block"),
        "http://alias.net/2": ("alias.net", "/2", None, "block"),
        "http://torn.net/": ("torn.net", "/", None, "allow"),
        "no url": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    links = [("http://alias.net/1", "http://alias.net/2"), ("http://alias.net/2", "http://away.org/")]
    links += [("http://torn.net/", "http://away.org/t"), ("http://torn.net/", "http://fine.com/"), (None, "x")]
    pages = spark.createDataFrame([(u, "taken") for u in [*cases, "no url"]], "url string, host string")
    found = url_filter.judge_urls(pages, rules, spark.createDataFrame(links, "a string, b string")).collect()
    assert len(found) == len(cases) + 1
    assert {r.url: (r.host, r.path, r.rule, r.verdict) for r in found} == cases
    assert url_filter.judge_urls(pages.limit(0), rules, spark.createDataFrame([], "a string, b string")).count() == 0


def test_hosts_with_very_many_labels(spark):
    pages = spark.createDataFrame([("http://" + "a." * 30_000 + "org/x",)], "url string")
    rules = spark.createDataFrame([("a.org", "/", "block"), ("org", "/", "allow")], "host string, path string, action string")
    found = url_filter.judge_urls(pages, rules, spark.createDataFrame([], "a string, b string")).first()
    assert (found.rule, found.verdict) == ("a.org/", "block")


def test_page_aliases(spark):
    html = ['<link rel="canonical" href="/b">', "<META http-equiv=refresh content='0; url=http://c.org/'>", "<p>none", None]
    pages = spark.createDataFrame([("http://a.org/x", h) for h in html], "url string, html string")
    assert {r.b for r in url_filter.page_aliases(pages).collect()} == {"http://a.org/b", "http://c.org/"}


def test_relative_targets_are_resolved(spark):
    page = "http://a.org/x/y/page?k=1"
    cases = {
        "//b.org/z": "http://b.org/z",
        "z.html": "http://a.org/x/y/z.html",
        "../z?a=1&amp;b=../2": "http://a.org/x/z?a=1&b=../2",
        "../../../z/./w/..": "http://a.org/z/",
        "?k=2": "http://a.org/x/y/page?k=2",
        "/z": "http://a.org/z",
        "#top": page,
        "https://c.org/?a&amp;b": "https://c.org/?a&b",
    }
    links = spark.createDataFrame([(t, page) for t in cases], "target string, url string")
    found = links.select("target", url_filter.resolved(F.col("target"), F.col("url")).alias("b")).collect()
    assert {r.target: r.b for r in found} == cases
    found = spark.createDataFrame([("z", "http://a.org")], "target string, url string")
    assert found.select(url_filter.resolved(F.col("target"), F.col("url"))).first()[0] == "http://a.org/z"


def _documents(n: int, seed: int) -> list[str]:
    rng = random.Random(seed)
    return [" ".join(f"w{rng.randrange(3000)}" for _ in range(rng.randrange(1, 400))) for _ in range(n)]


def test_benchmark_items_match_brute_force(spark):
    items = [" ".join(t.split()[:30]) for t in _documents(30, 1)] + ["two words", "", None, "Six. words, ONLY here! right now"]
    docs: list[str | None] = _documents(60, 2)
    for k in range(60):
        words, item = docs[k].split(), (items[k % 34] or "").upper().split()
        if k % 4 == 1 and item:
            item[len(item) // 2] = "changed"
        if k % 4 == 2:
            item = item[: int(len(item) * 0.7)]
        at = len(words) if k % 5 == 0 else len(words) // 2
        docs[k] = " ".join(words[:at] + item + words[at:])
    docs += [None, "", "two words", docs[0]]

    def shingles(text: str | None) -> list[tuple]:
        words = "".join(c if c.isalnum() else " " for c in (text or "").lower()).split()
        return [tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))] if words else []

    expected = set()
    for d, text in enumerate(docs):
        for i, item in enumerate(items):
            a, b = shingles(text), shingles(item)
            windows = [a[k : k + len(b)] for k in range(max(1, len(a) - len(b) + 1))] if a and b else []
            if any(sum(min(w.count(x), b.count(x)) for x in set(b)) / len(b) >= 0.8 for w in windows):
                expected.add((d, i))
    frame = spark.createDataFrame(list(enumerate(docs)), "doc_id long, text string")
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = decontaminate.find_items(frame, benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in found} == expected and len(found) == len(expected) > 20
    left = decontaminate.drop_contaminated(frame, benchmark)
    assert {r.doc_id for r in left.collect()} == set(range(len(docs))) - {d for d, _ in expected}
    assert decontaminate.find_items(frame.limit(0), benchmark).count() == 0
    assert decontaminate.find_items(frame, benchmark.limit(0)).count() == 0


def test_mix_reaches_targets(spark):
    rng = random.Random(4)
    rows = [(k, " ".join("x" * rng.randrange(1, 60)), rng.choice(["a", "a", "a", "a", "b", "c", None])) for k in range(3000)]
    rows += [(9001, None, "a"), (9002, " \t", "tiny"), (9003, "one", "tiny"), (9003, "one", "tiny")]
    frame = spark.createDataFrame(rows, "doc_id long, text string, source string").withColumn("size", F.lit("taken"))
    found = mixing.mix(frame).collect()
    assert len(found) == len(rows) and sorted(found) == sorted(mixing.mix(frame.repartition(7)).collect())
    sizes, taken, targets = defaultdict(int), defaultdict(int), {}
    for r in found:
        sizes[r.source] += r["size"]
        taken[r.source] += r["size"] * r.copies
        targets[r.source] = r.target
        assert 0 <= r.copies <= 3
    weights = dict(zip(["a", "b", "c", "tiny", None], [1, 2, 3, 1, 2]))
    goal, free = {}, set(weights)
    while True:
        level = (sum(sizes.values()) - sum(goal.values())) / sum(weights[s] for s in free)
        over = {s for s in free if weights[s] * level > 3 * sizes[s]}
        if not over:
            break
        goal |= {s: 3 * sizes[s] for s in over}
        free -= over
    goal |= {s: weights[s] * level for s in free}
    assert targets == pytest.approx(goal)
    assert all(abs(taken[s] - goal[s]) <= 60 for s in goal)
    assert mixing.repeat_documents(frame).count() == sum(r.copies for r in found)
    assert mixing.mix(frame.limit(0)).count() == 0


def test_mixed_rows_keep_columns_of_any_name(spark):
    docs = spark.createDataFrame([(k, "a b c", "s", "kept", -1) for k in range(4)], "doc_id long, text string, source string, size string, copies int")
    found = mixing.repeat_documents(docs)
    assert found.columns == docs.columns and {(r["size"], r.copies) for r in found.collect()} == {("kept", -1)}


def test_main_text():
    page = """<html><head><title>No</title></head><body><div class="top menu"><p>Home, sweet home. Yes, indeed.</p></div>
    <div id=story><h2>Short head</h2><p>First&nbsp;long paragraph, with <b>bold</b> text; and marks.<p>Second one &amp; more,
    much more text, is here.<br>Next line.<span class="ad">Buy <span>now</span>!</span></div>
    <section class="comments"><p>I disagree, with all of it, strongly.</p></section><script>var a = "</p>";</script>
    <footer>Copyright, all rights.</footer>"""
    text = "Short head First long paragraph, with bold text; and marks. Second one & more, much more text, is here. Next line."
    assert html_content.main_text(page) == text
    assert [html_content.main_text(x) for x in (None, "", "<nav>a</nav>", "<p", "plain")] == ["", "", "", "<p", "plain"]


STORY = ["The river rose in the night, and by dawn the lower town stood under water; nobody had slept.", "Boats went from door to door, while the bells rang. Help came late, but it came."]


def test_main_text_in_columns_and_under_misleading_names():
    first, last = "The river rose by two metres, and the old bridge was closed.", "By noon, the water fell again, and people came back."
    columns = f"<div class=row><div><p>{first}</p></div><div><ul><li>sand bags<li>pumps</ul></div><div><p>{last}</p></div></div>"
    assert html_content.main_text(f"<body><div><a href=/>Home</a></div>{columns}</body>") == f"{first} sand bags pumps {last}"
    named = f'<article><p>{first}</p><div class="share-quote">We were lucky.</div><p class="notice-period">It took a day.</p><p>{last}</p><div class="share-buttons">Tell a friend</div></article>'
    assert html_content.main_text(named) == f"{first} We were lucky. It took a day. {last}"


def test_deeply_nested_pages_take_time_in_proportion():
    page = "<div>a, b." * 10_000
    assert html_content.main_text(page).count("a, b.") == 10_000


def test_main_text_outside_of_article_cards():
    cards = "".join(f"<article><h3>Card {k}</h3><p>Short teaser {k}.</p></article>" for k in range(5))
    paragraphs = "".join(f"<p>{x}</p>" for x in STORY)
    for story in (f"<div><h1>Flood</h1>{paragraphs}</div>", f"<h1>Flood</h1><div>{'<br>'.join(STORY)}</div>"):
        for page in (f"<body>{story}<div>{cards}</div></body>", f"<body><main>{cards}{story}</main></body>"):
            assert html_content.main_text(page) == " ".join(["Flood", *STORY])


def test_main_text_leaves_link_lists_out_of_the_article():
    links = "<h2>More</h2><ul>" + "".join(f'<li><a href="/{k}">Another story, number {k}</a></li>' for k in range(6)) + "</ul>"
    page = f"""<article><h1><a href="/flood">Flood</a></h1><p>{STORY[0]}</p>{links}<h2>To bring</h2><ul><li>Boots</li>
    <li>A <a href="/lamp">lamp</a> with oil</li></ul><p>{STORY[1]}</p></article>"""
    assert html_content.main_text(page) == f"Flood {STORY[0]} To bring Boots A lamp with oil {STORY[1]}"
    assert html_content.main_text('<ul><li><a href="/1">One</a><li><a href="/2">Two</a></ul>') == "One Two"


def test_names_that_do_not_make_text_boilerplate():
    paragraphs = [f"<p>{x}</p>" for x in STORY]
    story, comments = "".join(paragraphs), f'<div class="comments">{"<p>I was there too, and saw it all.</p>" * 20}</div>'
    for page in (
        f'<div style="overflow:hidden" data-x="class=ad">{story}</div>',
        f'<body class="has-sidebar">{story}<div class="sidebar"><p>Weather: rain, then sun.</p></div></body>',
        f'<div class="page has-sidebar">{story}</div>{comments}',
        f'<div class="content-sidebar-wrap">{story}<div class="sidebar"><p>Weather: rain, then sun.</p></div></div>',
        "".join(f'<div class="elementor-widget elementor-widget-text">{x}</div>' for x in paragraphs) + comments,
        f'<form action="/"><div>{story}</div></form>',
        f'<main id="search">{story}</main>',
        f'<div>{story}</div>{comments}',
    ):
        assert html_content.main_text(page) == " ".join(STORY), page
    assert html_content.main_text('<p>By the <a href="/hidden-lake">old lake</a>, at noon.</p>') == "By the old lake, at noon."
    assert html_content.main_text('<p hidden>Not shown.</p><div class="cookie">We use cookies.</div>') == ""


def test_languages_of_held_out_texts(spark):
    rng = random.Random(8)
    syllables = {"xx": ["ka", "to", "mi", "ru"], "yy": ["ble", "str", "ing", "ou"], "zz": ["é", "ça", "où", "le"]}

    def text(lang: str) -> str:
        return " ".join("".join(rng.choices(syllables[lang], k=3)) for _ in range(rng.randrange(3, 40)))

    rows = [(lang, text(lang)) for lang in syllables for _ in range(60)]
    trees = language_id.fit(spark.createDataFrame([*rows, (None, "a"), ("xx", None)], "lang string, text string"))
    test = [(lang, text(lang).upper() + " 12!") for lang in syllables for _ in range(40)] + [("und", t) for t in (None, "", "12 ?!")]
    found = spark.createDataFrame(test, "lang string, text string").select("lang", language_id.identify(F.col("text"), trees).alias("p"))
    assert all(r.lang == r.p.lang and 0 <= r.p.score <= 1 for r in found.collect())


def test_signs_with_combining_marks_are_no_letters():
    edges, index, words = language_id.split_words(pa.array(["\u2764\ufe0f 100", "\u0301abc \u2764\ufe0f e\u0301t\u00e9", None]))
    assert [[words[k] for k in index[a:b]] for a, b in zip(edges, edges[1:])] == [[""], ["abc", "e\u0301t\u00e9"], [""]]


def test_code_lengths_are_those_of_a_distribution():
    grams, _ = language_id.word_grams(["abab", "abc", "b"])
    tree = language_id.ContextTree.from_counts(grams, np.ones(len(grams)))
    after = (grams[3] & ~np.uint64(255)) | np.arange(256, dtype=np.uint64)
    assert 0.5 < np.exp2(-tree.bits(after)).sum() <= 1 + 1e-9


def test_quality_keeps_clean_and_drops_junk(spark):
    rng = random.Random(2)
    clean = [". ".join(" ".join(t.split()[k : k + 9]).replace("w", "ab").capitalize() for k in range(0, 90, 9)) for t in _documents(300, 3)]
    junk = []
    for text in clean[:60]:
        words = text.split() or ["a"]
        junk += [rng.choice([" | ".join(words), " ".join(w + "%%%" for w in words), "!! ".join(w.upper() for w in words) + "!!"])]
    rows = [(1, t) for t in clean if len(t) > 40] + [(0, t) for t in junk if len(t) > 60] + [(0, None), (0, " \n")]
    frame = spark.createDataFrame(rows, "label int, text string").withColumn("kept", F.lit("taken"))
    judged = quality.judge(frame, quality.fit(frame)).collect()
    assert len(judged) == len(rows)
    assert np.mean([r.kept == bool(r.label) for r in judged]) > 0.98 and all(r.kept for r in judged if r.label)
    assert quality.judge(frame.limit(0), quality.fit(frame.limit(0))).count() == 0


def test_copies_count_once_in_training(spark):
    texts = ["one short text", "two more words here", "yet another text"]
    once = spark.createDataFrame([("en", t) for t in texts], "lang string, text string")
    often = once.unionByName(spark.createDataFrame([("en", texts[0])] * 500, once.schema))
    grams = [language_id.fit(frame, fit_docs=1000)["en"].grams[4] for frame in (once, often)]
    assert all(np.array_equal(x, y) for x, y in zip(*grams))


def test_copies_do_not_shrink_training_samples(spark, monkeypatch):
    texts = _documents(40, 5)
    once = spark.createDataFrame([("en", t) for t in texts], "lang string, text string")
    often = once.unionByName(spark.createDataFrame([("en", "w1 w2 w3")], once.schema).crossJoin(spark.range(5000)).drop("id"))
    once = once.unionByName(spark.createDataFrame([("en", "w1 w2 w3")], once.schema))
    grams = [language_id.fit(frame, fit_docs=100)["en"].grams[4] for frame in (once, often)]
    assert all(np.array_equal(x, y) for x, y in zip(*grams))
    monkeypatch.setattr(quality, "_train", lambda shares, junk: len(shares))
    assert quality.fit(often, fit_docs=100) == 41


def test_license_notices(spark):
    notice = dict(licenses.TEMPLATES)["ISC"]
    wrapped = notice.replace(" and this ", "\nand this ").replace("any purpose", "any\npurpose")
    texts = ["Some text before it.\nReleased under the MIT License.\nMore text after it.", f"a b\n\n{wrapped}\n\nc d", "the MIT License is short", None, "", "\n\n"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("license", F.lit("taken"))
    found = licenses.find_notices(docs, licenses.template_table(spark)).collect()
    assert {(r.doc_id, r.license, r.similarity) for r in found} == {(0, "MIT", 1.0), (1, "ISC", 1.0)}
    assert licenses.find_notices(docs.limit(0), licenses.template_table(spark)).count() == 0


def test_license_notices_in_comments_and_sentences():
    finder = licenses.NoticeFinder(licenses.TEMPLATES, 0.8)
    gpl, mit = (dict(licenses.TEMPLATES)[x].split() for x in ("GPL-3.0-or-later", "MIT"))
    for mark in ("*", "#", "//"):
        lines = ["parser.c - reads words", "", "Copyright (C) 2020 A. Person", ""]
        lines += [" ".join(gpl[k : k + 9]) for k in range(0, len(gpl), 9)]
        lines += ["", "It comes without any warranty, not even that of being fit for use.", "", "int main;"]
        text = "\n".join(f" {mark} {line}" for line in lines)
        assert [(x.line, x.license, x.similarity) for x in finder.find(text)] == [(4, "GPL-3.0-or-later", 1.0)]
    (found,) = finder.find("# Copyright\n#\n# " + " ".join(mit[:30]) + "\n# " + " ".join(mit[30:]) + " the notice is kept.")
    assert (found.line, found.license, found.similarity) == (2, "MIT", 1.0)
    (found,) = finder.find("The text of this page is licensed under CC BY 4.0 unless stated otherwise.")
    assert (found.license, found.text) == ("CC-BY-4.0", "licensed under CC BY 4.0")
    both = finder.find("Code: released under the MIT License. Text: licensed under CC BY-SA 4.0.")
    assert [x.license for x in both] == ["MIT", "CC-BY-SA-4.0"]
    assert not finder.find("Licensed under the Apache License, Version 1.1. See the file for what that means.")


def test_related_licenses_are_told_apart():
    finder = licenses.NoticeFinder(licenses.TEMPLATES, 0.8)
    for license, text in licenses.TEMPLATES:
        assert [(x.license, x.similarity) for x in finder.find(f"Some words before. {text} Some words after.")] == [(license, 1.0)], text
    gnu = "Foo is free software; you can redistribute it and/or modify it under the terms of the GNU {} as published by the Free Software Foundation; either version {} of the License, or (at your option) any later version."
    cases = {
        "LGPL-2.1-or-later": gnu.format("Lesser General Public License", "2.1"),
        "AGPL-3.0-or-later": gnu.format("Affero General Public License", "3"),
        "GPL-2.0-or-later": gnu.format("General Public License", "2"),
        "BSD-2-Clause": dict(licenses.TEMPLATES)["BSD-2-Clause"].replace("1.", "*").replace("2.", "*") + " THIS SOFTWARE IS PROVIDED AS IS",
        "CC0-1.0": "To the extent possible under law, Ann Person has waived all copyright and related or neighboring rights to Foo.",
    }
    assert {name: [x.license for x in finder.find(text)] for name, text in cases.items()} == {name: [name] for name in cases}


def test_many_languages_share_the_room_for_grams(spark):
    # Made-up languages: each writes with eight letters of its own.
    alphabets = {f"l{k:03}": [chr(0x4E00 + 8 * k + j) for j in range(8)] for k in range(150)}
    rng = np.random.default_rng(5)
    rows = [(lang, "".join(rng.choice([*letters, " "], 300))) for lang, letters in alphabets.items() for _ in range(4)]
    trees = language_id.fit(spark.createDataFrame(rows, "lang string, text string"), most_grams=15_000)
    assert len(trees) == 150 and all(len(tree.grams[4][0]) <= 100 for tree in trees.values())
    texts = [(lang, "".join(rng.choice(letters, 50))) for lang, letters in alphabets.items()]
    found = spark.createDataFrame(texts, "lang string, text string").select("lang", language_id.identify(F.col("text"), trees).alias("p"))
    assert all(r.lang == r.p.lang for r in found.collect())


def test_long_runs_of_letters_are_cut():
    long = "ab" * 1_000
    edges, index, words = language_id.split_words(pa.array([f"x {long}", "y", long[:500]]))
    assert edges.tolist() == [0, 5, 6, 7] and "".join(words[k] for k in index[1:5]) == long
