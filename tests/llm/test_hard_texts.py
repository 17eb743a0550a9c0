"""Long and unusual texts, all made up: each has to be read in a time that follows its length."""

from __future__ import annotations

import re
import time

from scorelake.llm import articles, credentials, languages, leaks, licenses, repeats
from tests.llm.rows import documents, prose


def test_very_many_possible_secrets(spark):
    text = " ".join(f"item_{i:016d}" for i in range(200_000))
    docs = documents(spark, [(1, text), (2, "ab1" * 6 + " " + "x2" * 9)])
    start = time.monotonic()
    found = credentials.candidates(docs).where("start % 1000003 = 22 * 7 or doc_id = 2").collect()
    assert time.monotonic() - start < 60
    assert {(r["doc_id"], r["start"], r["secret"], r["before"]) for r in found} == {
        (1, 154, f"item_{7:016d}", text[114:154]), (2, 0, "ab1" * 6, ""), (2, 19, "x2" * 9, "ab1" * 6 + " ")}


def test_pages_with_broken_tags():
    start = time.monotonic()
    for broken in ("<a ", "<b x='", '<b x="', "<!", "</div>", "<div>", "<div><p>" + "</i>", "<!-- ", "<script "):
        articles.main_text(f"<article><p>{prose(1, 60)}</p>" + broken * 100_000)
    assert time.monotonic() - start < 60


def test_quotes_and_formulas_in_pages():
    words = prose(2, 50)
    page = f"<article><p title=it's>{words}</p><p id=\"a > b\">The relation <math><mi>x</mi><mo>=</mo><mn>2</mn>" \
           f"<annotation>x = 2</annotation></math> holds. {words}</p></article>"
    assert articles.main_text(page) == f"{words}\nThe relation x=2 holds. {words}"


def test_signs_that_are_no_letters(spark):
    labelled = [(i, prose(i, 30)) for i in range(1, 9)]
    docs = documents(spark, [*labelled, (20, "½ ²"), (21, "Ⅳ ①"), (22, "x²"), (23, "一二三")])
    found = {r["doc_id"]: (r["lang_pred"], r["score"]) for r in languages.identify(docs).collect()}
    assert found[20] == found[21] == ("und", 0.0) and found[22][0] == found[23][0] == "en"


def test_the_number_of_indexes_changes_no_score(spark, monkeypatch):
    items = [(i, f"{prose(100 + i, 12)}. {prose(200 + i, 5)}.") for i in range(40)]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    edited = " ".join(w for i, w in enumerate(items[3][1].split()) if i != 14)
    docs = documents(spark, [(1, f"{prose(9, 90)} {edited}"), (2, items[4][1]), (3, None)])

    def found(size):
        monkeypatch.setattr(leaks, "ITEMS", size)
        return sorted((r["doc_id"], r["item_id"], round(r["score"], 5)) for r in leaks.find_leaks(docs, benchmark).collect())

    assert found(3) == found(500) and {r[:2] for r in found(500)} == {(1, 3), (2, 4)}


def test_licenses_are_told_from_their_relatives():
    scanner = licenses.Scanner(licenses.TEMPLATES)

    def found(text):
        return [name for name, *_ in scanner.scan(f"{prose(1, 30)} {text} {prose(2, 30)}", 0.8)]

    assert found("Licensed under CC BY-ND 4.0.") == ["CC-BY-ND-4.0"]
    assert found("Licensed under CC BY-NC-SA 4.0.") == ["CC-BY-NC-SA-4.0"]
    assert found("Licensed under CC BY 9.0.") == []
    for name, license in (("Lesser ", "LGPL"), ("Affero ", "AGPL"), ("", "GPL")):
        assert found(f"This work is licensed under the GNU {name}General Public License, version 3.") == [f"{license}-3.0"]
    assert found("This work is licensed under the GNU General Public License, version 2.") == ["GPL-2.0"]
    assert found("Licensed under the ISC License.") == ["ISC"] and found("Released under the MIT License.") == ["MIT"]


def test_every_template_finds_itself_whole():
    scanner = licenses.Scanner(licenses.TEMPLATES)
    for name, template in licenses.TEMPLATES.items():
        text = re.sub(r"[][]", "", template)
        assert [hit[:2] for hit in scanner.scan(f"{prose(3, 9)}\n{text}\n{prose(4, 9)}", 0.8)] == [(name, 1.0)]


def test_long_texts_of_one_repeated_word(spark):
    docs = documents(spark, [(1, "so " * 60), (2, "so " * 500_000), (3, "so " * 49), (4, "so " * 70 + prose(4, 60))])
    found = {r["doc_id"]: (r["n_words"], r["n_removed"]) for r in repeats.without_repeats(docs).collect()}
    assert found == {1: (60, 0), 2: (500_000, 500_000), 3: (49, 0), 4: (130, 70)}
