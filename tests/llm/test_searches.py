"""Leaks, secrets, pages and vectors over small made-up rows, and the pipeline end to end."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from scorelake.llm import articles, credentials, leaks, neighbours
from tests.llm.rows import documents, odd_texts, prose


def test_leaks_are_found_in_any_layout(spark, monkeypatch):
    monkeypatch.setattr(leaks, "ITEMS", 8)  # several indexes
    items = [(i, f"{prose(100 + i, 12)}. {prose(200 + i, 5)}.") for i in range(20)]
    items += [(20, None), (21, ""), (22, "!!!"), (3, items[3][1])]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    leaked = prose(9, 500) + " " + items[3][1].upper().replace(" ", "\n") + " " + prose(8, 500)
    partly = " ".join(items[5][1].split()[:8]) + " " + prose(7, 80)
    docs = documents(spark, [*odd_texts(), (90, leaked), (91, partly), (92, items[7][1])])
    found = {(r["doc_id"], r["item_id"]) for r in leaks.find_leaks(docs, benchmark).collect()}
    assert found == {(90, 3), (92, 7)}
    kept = leaks.without_leaks(docs, benchmark)
    assert kept.count() == docs.count() - 2 and kept.columns == docs.columns
    assert leaks.find_leaks(docs, benchmark.limit(0)).count() == 0
    assert leaks.find_leaks(docs.limit(0), benchmark).count() == 0


def test_secrets_are_told_from_harmless_strings(spark):
    draw = random.Random(4)
    token = "".join(draw.choices("0123456789abcdef", k=40))  # made up for the test
    word = "".join(draw.choices("abcXYZ0189", k=24))  # made up for the test
    texts = [
        (60, f'set token = "{token}" and token = "{token}" twice'),
        (61, f"password: {word}!"),
        (62, f"fixed in commit {token} last week"),
        (63, "see /docs/user/guide_2024/index.html or order number 4532015112830366"),
        *odd_texts(),
    ]
    docs = documents(spark, texts)
    found = {(r["doc_id"], r["start"]): r["secret"] for r in credentials.find_secrets(docs).collect()}
    assert found == {(60, 13): token, (61, 10): f"{word}!"}
    clean = {r["doc_id"]: r for r in credentials.redact(docs).where("doc_id >= 60").collect()}
    assert clean[60]["text"] == 'set token = "[SECRET]" and token = "[SECRET]" twice'
    assert clean[60]["n_chars"] == len(clean[60]["text"])
    assert clean[62]["text"] == texts[2][1]
    assert credentials.redact(docs).count() == docs.count()
    assert credentials.redact(docs.limit(0)).count() == 0


def test_long_secrets_are_found_whole(spark):
    draw = random.Random(5)
    letters = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789-_"
    token = ".".join("".join(draw.choices(letters, k=k)) for k in (40, 900, 342))  # made up for the test
    late = "".join(draw.choices(letters[:52], k=60)) + "7"  # made up for the test
    texts = [(1, f"Authorization: Bearer {token}\nHost: here"), (2, f'token = "{token}"'), (3, f"Bearer {late} ")]
    docs = documents(spark, texts)
    found = {r["doc_id"]: (r["start"], r["secret"], r["length"]) for r in credentials.find_secrets(docs).collect()}
    assert found == {1: (22, token, 1284), 2: (9, token, 1284), 3: (7, late, 61)}
    clean = {r["doc_id"]: r["text"] for r in credentials.redact(docs).collect()}
    assert clean == {1: "Authorization: Bearer [SECRET]\nHost: here", 2: 'token = "[SECRET]"', 3: "Bearer [SECRET] "}


def test_a_string_is_judged_wherever_it_stands(spark):
    draw = random.Random(6)
    token = "".join(draw.choices("0123456789abcdef", k=40))  # made up for the test
    start, end = f"Ünï 🎉 fixed in commit {token} by us. ", "and then some. "
    texts = [(1, f'{start}{end * 5}token = "{token}"'), (2, f'token = "{token}" {end * 5}{start}'), (3, start * 3)]
    docs = documents(spark, texts)
    found = {r["doc_id"]: (r["start"], r["secret"]) for r in credentials.find_secrets(docs).collect()}
    assert found == {1: (start.index(token), token), 2: (9, token)}
    clean = {r["doc_id"]: r["text"] for r in credentials.redact(docs).collect()}
    assert clean == {i: t.replace(token, "[SECRET]") if i < 3 else t for i, t in texts}
    for r in credentials.candidates(docs).collect():
        text, stop = texts[r["doc_id"] - 1][1], r["start"] + len(r["secret"])
        assert text[r["start"] : stop] == r["secret"] and text[stop:].startswith(r["after"])
        assert r["before"] == text[max(r["start"] - 40, 0) : r["start"]]


def test_forest_on_held_out_findings(spark):
    """Trained on some of the made-up findings, the forest judges the others."""
    rows = credentials.made_up_findings(spark, 80).withColumn("part", F.monotonically_increasing_id() % 4)
    model = credentials.train(rows.where("part > 0"))
    judged = model.transform(credentials.with_features(rows.where("part = 0")))
    assert judged.select(F.avg((F.col("prediction") == F.col("label")).cast("int"))).first()[0] > 0.95


PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{{}}</style></head><body>
<header><h1>Site</h1></header><nav><ul><li><a href="/a">Home</a><li><a href="/b">News</a></ul></nav>
<div class="cookie-notice">We use cookies to do this and that, and you can say no to them here.</div>
<{tag}><h1>A&nbsp;title &amp;amp; more</h1><p>{long}<br>next   <b>li</b>ne<script>var t="</p>";</script>
<p>{long}</p></{tag}><form><p>Your name</p></form>
<div id="comments"><p>{long}</p></div><footer>&copy; Site</footer></body></html>"""


@pytest.mark.parametrize("tag", ["article", "div"])
def test_article_text(spark, tag):
    long = "some words that say a little and go on for a while " * 3
    rows = [(1, "u", PAGE.format(tag=tag, long=long)), (2, "u", None), (3, None, ""), (4, "u", "<p"), (4, "u", "<p")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").withColumn("text", F.lit(1))
    found = [tuple(r) for r in articles.extract(pages).collect()]
    text = f"A title &amp; more\n{long.strip()} next line\n{long.strip()}"
    assert found[0] == (1, "u", text, len(text))
    assert [f[2:] for f in found[1:3]] == [("", 0), ("", 0)]
    assert len(found) == 5
    assert articles.extract(pages.limit(0)).count() == 0


@pytest.mark.parametrize("tag", ["article", "div"])
@pytest.mark.parametrize(
    "around, each",
    [
        ('div class="content with-sidebar"', "div"),
        ('form id="aspnetForm"', "div"),
        ("div", 'div class="elementor-widget elementor-widget-text-editor"'),
    ],
)
def test_text_in_wrappers_named_as_something_else(tag, around, each):
    long = ("some words that say a little and go on for a while " * 3).strip()
    part = f"<{each}><h2>A part</h2></{each.split()[0]}><{each}><p>{long}</p><p>{long}</p></{each.split()[0]}>"
    share = '<div class="share"><p>Share this</p><p><a href="/s">Mail</a></p></div>'
    page = (
        f'<body><{around}><nav><a href="/a">Home</a></nav><{tag}>{part * 3}{share}</{tag}>'
        f'<div class="comments"><p>{long}</p></div></{around.split()[0]}><footer>Site</footer></body>'
    )
    assert articles.main_text(page) == "\n".join(["A part", long, long] * 3)


@pytest.mark.parametrize("cell", [50_000, 60])
def test_nearest_vectors(spark, monkeypatch, cell):
    monkeypatch.setattr(neighbours, "CELL", cell)
    draw = random.Random(3)
    vectors = {i: [draw.gauss(0, 1) for _ in range(8)] for i in range(400)}
    vectors |= {i: vectors[0] for i in range(400, 460)}  # a group of copies
    odd = [(500, None), (520, [0.0] * 8), (540, [math.nan] * 8), (560, [None] * 8), (580, [1.0]), (None, vectors[1])]
    rows = [*vectors.items(), (7, vectors[7]), *odd]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>").withColumn("ids", F.lit(1))
    found: dict[int, list] = {}
    for r in neighbours.nearest(table).orderBy("query_id", "rank").collect():
        found.setdefault(r["query_id"], []).append(r["vec_id"])
    hits = 0
    for query in range(0, 460, 20):
        scores = {i: sum(a * b for a, b in zip(v, vectors[query])) for i, v in vectors.items() if i != query}
        best = sorted(scores, key=lambda i: (-round(scores[i], 9), i))[:20]
        assert len(found[query]) == 20
        hits += len(set(best) & set(found[query]))
    assert found.keys() == set(range(0, 460, 20)) and hits >= 0.9 * 20 * 23
    assert found[400] == [0, *range(401, 420)]
    assert neighbours.nearest(table.limit(0)).count() == 0


def test_pipeline_keeps_clean_documents(spark, tmp_path):
    draw = random.Random(4)
    token = "".join(draw.choices("0123456789abcdef", k=40))  # made up for the test
    item = f"{prose(301, 12)}. {prose(302, 5)}."
    leaked = f"{prose(303, 90)} {item}"
    texts = [*odd_texts(), (70, leaked), (71, f'{prose(304, 90)} token = "{token}"'), (72, prose(305, 90))]
    documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    kept = [r["doc_id"] for r in corpus_pipeline.run(spark, str(tmp_path)).collect()]
    assert len(kept) == len(set(kept))
    assert {1, 2, 7, 9, 10, 11, 71, 72} <= set(kept)
    assert not {4, 5, 6, 8, 70} & set(kept)
