"""Quality rules, license notices, URL verdicts, personal data and main text against plain readings."""

from __future__ import annotations

import time

import pytest
from pyspark.sql import functions as F

from estatelens.llm import disclosure, licenses, main_text, quality, urls
from estatelens.llm.hashing import word_hashes
from frames_of_text import documents, prose


def _repeated(words: list[str]) -> int:
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    return len({j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(i, i + 5)})


@pytest.mark.parametrize("text", ["", "a b c d e", "a b c d e a b c d e", "a a a a a a a", "x\n\nx\n \nx # <b>\n",
                                  prose(1, 80) + " " + prose(1, 20) + "\né ü\ré ü"])
def test_rule_counts(text):
    words = [w for w in text.replace("\r", " ").split() if w]
    lines = [line for line in text.split("\n") if line.strip()]
    data = text.encode()
    assert quality.rule_counts(text, data, word_hashes(data)) == (
        len(words), sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)),
        _repeated(words))


def test_classifier_separates_held_out_text(spark):
    good = {i: prose(i, 60) for i in range(0, 200, 2)}
    bad = {i: prose(i, 60).replace(" ", " %%% ") for i in range(1, 200, 2)}
    seen = spark.createDataFrame([(i, 1 - i % 2) for i in range(150)], "doc_id long, quality int")
    docs = documents(spark, good | bad | {500: None, 501: ""})
    rows = {r["doc_id"]: r for r in quality.judge_quality(docs, quality.train_quality_model(docs, seen)).collect()}
    assert all(rows[i]["kept"] == (i % 2 == 0) for i in range(150, 200))
    assert rows[500]["base_failed"] and not rows[501]["kept"]
    assert quality.train_quality_model(docs, seen.filter("quality = 1")) is None
    assert quality.keep_good(docs, None).columns == docs.columns


def test_license_notices(spark):
    filler = prose(3, 400)
    rows = {r["doc_id"]: r for r in licenses.license_mentions(documents(spark, {
        1: None, 2: "CC-BY and cc by. All rights\nreserved!", 3: f"{filler}\nReleased under the MIT license.\n",
        4: "Licensed under the Apache License", 5: f"{filler} This program is free software; you may redistribute it and/or "
        "modify it under the terms of the GNU General Public License as published by the Free Software Foundation"})).collect()}
    assert tuple(rows[1]) == (1, 0, 0, None, None, "", "", 0.0)
    assert tuple(rows[2]) == (2, 8, 3, 0, 5, "cc-by,reserved", "cc-by,reserved", 1.0)
    assert (rows[3]["n_base"], rows[3]["labels"], rows[3]["score"]) == (0, "mit", 1.0)
    assert rows[4]["labels"] == "" and rows[5]["labels"] == "gpl"
    assert licenses.license_mentions(documents(spark, {1: "x"}).limit(0)).count() == 0


def test_license_notices_over_several_lines(spark):
    notices = {
        "mit": "Permission is hereby granted, free of charge, to any person obtaining a copy\nof this software and associated "
               "documentation files (the \"Software\"), to deal\nin the Software without restriction, including",
        "mpl-2.0": " * This Source Code Form is subject to the terms of the Mozilla Public\n * License, v. 2.0. If a copy",
        "apache-2.0": "# you may not use this file except in compliance with the License.\n# You may obtain a copy at\n#\n\n"
                      "# Unless required by applicable law or agreed to in writing, software\n# distributed under the License is "
                      "distributed on an \"AS IS\" BASIS,",
    }
    texts = {i: f"{prose(i, 150)}\n{notice}\n{prose(i + 9, 150)}" for i, notice in enumerate(notices.values())}
    texts[9] = f"released {prose(30, 90)} under the {prose(31, 90)} mit {prose(32, 90)} license"
    rows = {r["doc_id"]: r["labels"] for r in licenses.license_mentions(documents(spark, texts)).collect()}
    assert [rows[i] for i in range(3)] == list(notices) and rows[9] == ""


def test_url_rules_and_classifier(spark):
    given = {
        "http://a.Example.COM/en/x?y": ("a.example.com", "/en/x", "example.com/en/", "block"),
        "https://www.example.com/en/": ("www.example.com", "/en/", "www.example.com/en/", "allow"),
        "http://shop.com/fr": ("shop.com", "/fr", "com/", "allow"),
        "http://a.net/es/1#top": ("a.net", "/es/1", "net/es/", "block"),
        "http://xnet/es/": ("xnet", "/es/", None, "allow"),
        "http://city-library.org?q=://b": ("city-library.org", "", None, "allow"),
        "http://m.casino-bets.org/en/5": ("m.casino-bets.org", "/en/5", None, "block"),
        "no scheme": ("", "", None, "allow"), None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(i, u, "own") for i, u in enumerate(given)], "page_id long, url string, host string")
    rows = {r["page_id"]: tuple(r)[1:5] for r in urls.judge_urls(pages, urls.train_url_model(spark)).collect()}
    assert [rows[i] for i in range(len(given))] == list(given.values())


def test_personal_spans():
    # All addresses and numbers are made up for the test.
    text = "a@b@c.de_f@g.hi 1.2.3.4.5.6.7.8 300.1.1.1 x 4111 1111 1111 1111 x 4111111111111112 x +1 (555) 010-9999) +12"
    assert [(k, text[s:e]) for k, s, e in disclosure.personal_spans(text)] == [
        ("email", "b@c.de"), ("email", "_f@g.hi"), ("ip", "1.2.3.4"), ("ip", "5.6.7.8"), ("card", "4111 1111 1111 1111"),
        ("phone", "+1 (555) 010-9999")]
    assert disclosure.personal_spans("9" * 50000 + "@" * 1000 + "a" * 50000) == []


def test_words_that_give_a_value_away(spark):
    # Made up: one address that always stands near the same name, and one common word near it.
    texts = {i: f"{prose(i, 4)} common Zanzibarov {prose(i + 50, 1)} z@mail.test {prose(i + 90, 4)}" for i in range(6)}
    texts |= {i: f"common {prose(i, 20)}" for i in range(10, 60)} | {70: None}
    docs = documents(spark, texts)
    found = {r["doc_id"]: r for r in disclosure.find_personal_data(docs).collect()}
    assert all([texts[i][s["start"]:s["end"]] for s in found[i]["word_spans"]] == ["Zanzibarov"] for i in range(6))
    assert not found[10]["spans"] and not found[70]["spans"]
    clean = disclosure.sanitise(docs)
    by_id = {r["doc_id"]: r["text"] for r in clean.collect()}
    assert clean.columns == docs.columns and by_id[10] == texts[10] and by_id[70] is None
    assert "[EMAIL]" in by_id[0] and "Zanzibarov" not in by_id[0] and "common" in by_id[0]


def test_disclosing_words_leave_every_text(spark):
    # Made up: a name far from its owner's address, also in a text without the address, and one text copied many times.
    texts = {i: f"Quillfeather {prose(i, 60)}\n\nwrite to q@mail.test" for i in range(12)}
    texts |= {20: f"{prose(20, 9)} quillfeather, {prose(21, 9)} QUILLFEATHER"}
    texts |= {i: "Oxbridge wrote from o@mail.test" for i in range(30, 36)} | {i: prose(i, 60) for i in range(100, 200)}
    found = {r["doc_id"]: r["word_spans"] for r in disclosure.find_personal_data(documents(spark, texts)).collect()}
    assert [texts[20][s["start"]:s["end"]] for s in found[20]] == ["quillfeather", "QUILLFEATHER"]
    assert all("Quillfeather" in [texts[i][s["start"]:s["end"]] for s in found[i]] for i in range(12))
    assert found[30] == []
    clean = disclosure.sanitise(documents(spark, texts)).collect()
    assert not any("quillfeather" in r["text"].lower() for r in clean)


def test_main_text(spark):
    long = prose(4, 40)
    marked = (f"<html><head><title>T</title><script>x='</p>'</script></head><body><nav><a href=/>Home</a></nav>"
              f"<article class=post><h1>A &amp; B</h1><p><b>{long}<br>x<i>y</i>\n z<p>Short.<div class='share'>Tell</div>"
              f"</article><div id=comments><p>{long}</p></div><!-- <p>no --><footer>&copy; us</footer></body></html>")
    plain = f"<div><a href=1>One</a> <a href=2>Two</a></div><p>{long}</p><p>Yes.</p><p>{long}</p><p><a href=3>Next</a></p>"
    pages = spark.createDataFrame([(1, "u", marked, "own"), (2, None, plain, "own"), (3, "u", None, "own"), (4, "u", "", "own")],
                                  "page_id long, url string, html string, text string")
    rows = {r["page_id"]: r for r in main_text.extract_main_text(pages, main_text.train_block_tree(spark)).collect()}
    assert rows[1]["text"] == f"A & B {long} xy z Short."
    assert rows[2]["text"] == f"{long} Yes. {long}"
    assert rows[3]["text"] == rows[4]["text"] == "" and rows[1]["n_chars"] == len(rows[1]["text"])
    assert main_text.extract_main_text(pages.filter(F.lit(False)), main_text.train_block_tree(spark)).count() == 0


def test_main_text_behind_icons_and_inside_frames(spark):
    tree = main_text.train_block_tree(spark)
    long, other, menu = prose(5, 60), prose(6, 50), "<nav><a href=1>Home</a></nav>"
    for icon in ("<svg-icon name=x></svg-icon>", "<svg/>", "<svg class='a>b' />", "<svg><path d=''/>no</svg>"):
        assert main_text.main_text(f"{menu}{icon}<p>{long}</p><p>{other}</p>", tree) == f"{long} {other}"
    article, plain = f"<article><p>{long}</p><p>{other}</p></article>", f"<p>{long}</p><p>{other}</p>"
    aside = f"<aside><article>{prose(7, 30)}</article></aside><div id=comments><p>{prose(8, 40)}</p></div>"
    for inner in (article, plain):
        for start, end in (("<body class='has-sidebar'>", "</body>"), ("<form id=page>", "</form>"),
                           ("<div class='has-sidebar'><form>", "</form></div>")):
            assert main_text.main_text(f"<html>{start}{menu}{inner}{aside}{end}</html>", tree) == f"{long} {other}"
    comments = f"<div id=comments><p>{long}</p><p>{other}</p><p>{long}</p></div>"
    assert main_text.main_text(f"{menu}<p>{other}</p><p>{long}</p>{comments}", tree) == f"{other} {long}"


def test_main_text_of_broken_markup(spark):
    tree = main_text.train_block_tree(spark)
    long, other = prose(5, 60), prose(6, 50)
    for start in ("<p title='it's here'>", '<p><img alt="5" screen">', "<p data-x = 'a>b' y=\"c>d\">", "<p a=b'c>", "<p \">"):
        assert main_text.main_text(f"{start}{long}</p><p>{other}</p>", tree) == f"{long} {other}"
    assert main_text.main_text(f"<p>{long}</p><p>{other}<a hre", tree) == f"{long} {other}"
    assert main_text.main_text(f"<p>{long} > 5 >", tree) == f"{long} > 5 >"
    for words in (30, 60, 500):  # a long footer doesn't make an article in a form furniture
        page = f"<form id=page><p>{other}</p></form><footer><p>{prose(9, words)}</p></footer>"
        assert main_text.main_text(page, tree) == other
    started = time.perf_counter()
    for piece in ("<a ", "<p x='", "<svg ", "<script ", "<!-", "</", "<a b=\""):
        main_text.main_text(piece * (1_000_000 // len(piece)), tree)
        main_text.main_text(piece * (1_000_000 // len(piece)) + "<p>x</p>", tree)
    assert time.perf_counter() - started < 14
