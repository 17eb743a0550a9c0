"""Operators on texts against plain versions of the same rules, over small made-up rows."""

from __future__ import annotations

import hashlib
import os
import re
from collections import Counter

import pytest
import tiktoken
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from scorelake.llm import byte_pairs, components, languages, licenses, repeats, simhash, token_counts
from scorelake.llm.queries import document_languages, tokenizer_path
from tests.llm.rows import documents, odd_texts, prose

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
TRICKY = ["don't  stop\n\n now ", "a<|endoftext|> b", "½²3 ①", "aaaaaaa" * 900, "　x \x85y\x1fz", " \n"]


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def sha(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


def collected(frame):
    return Counter(map(tuple, frame.collect()))


def test_byte_pairs_match_the_library(spark):
    ranks = byte_pairs.read_ranks(tokenizer_path("byte_bpe_50k.tiktoken"))
    table = byte_pairs.encoder(ranks).merger.ranks
    library = tiktoken.Encoding("test", pat_str=PATTERN, mergeable_ranks=table, special_tokens={})
    texts = odd_texts() + [(100 + i, t) for i, t in enumerate(TRICKY)]
    expected = Counter()
    for doc, text in texts:
        ids = library.encode_ordinary(text or "")
        packed = b"".join(i.to_bytes(4, "little") for i in ids)
        expected[doc, len(ids), sha(packed), sha((text or "").encode())] += 1
    assert collected(byte_pairs.encoding_digests(documents(spark, texts), ranks)) == expected


def test_lower_ranks_opened_by_a_merge_come_first():
    # Made-up ranks: joining "ab" opens "abc", which ranks before "ab" itself.
    ranks = {bytes([b]): b for b in range(256)} | {b"abc": 300, b"ab": 301, b"ca": 302, b"bca": 303}
    library = tiktoken.Encoding("test", pat_str=r"\S+", mergeable_ranks=ranks, special_tokens={})
    texts = ["abcabcab", "ababab", "cabcab", "abab" * 5 + "c"]
    merged = byte_pairs.Merger(ranks).merge([t.encode() for t in texts])
    assert [list(memoryview(m).cast("I")) for m in merged] == [library.encode_ordinary(t) for t in texts]


def test_token_counts_match_the_library(spark):
    path = tokenizer_path("byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    texts = odd_texts() + [(100 + i, t) for i, t in enumerate(TRICKY)]
    expected = Counter()
    for doc, text in texts:
        n = len(library.encode(text or "", add_special_tokens=False).ids)
        expected[doc, len((text or "").encode()), n, n > 1024] += 1
    found = token_counts.token_counts(documents(spark, texts), token_counts.read_tokenizer(path))
    assert collected(found) == expected


def plain_fingerprint(text) -> int:
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    found = words(lower)
    shingles = [" ".join(found[i : i + 3]) for i in range(max(1, len(found) - 2))] if found else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("crowded", [200, 1])
def test_near_duplicates_are_all_linked(spark, monkeypatch, crowded):
    monkeypatch.setattr(simhash, "CROWDED", crowded)
    base = prose(5, 400).split()
    texts = odd_texts() + [
        (50 + i, " ".join(base[:at] + ["New"] + base[at + 1 :])) for i, at in enumerate(range(0, 400, 25))
    ]
    prints = [(doc, plain_fingerprint(text)) for doc, text in texts]
    groups = [{p} for p in {p for _, p in prints}]
    for p in {p for _, p in prints}:
        near = [g for g in groups if any((p ^ q).bit_count() <= 2 for q in g)]
        groups = [g for g in groups if g not in near] + [set().union(*near)]
    least = {p: min(d for d, q in prints if q in g and d is not None) for g in groups for p in g}
    expected = Counter((d, f"{p:016x}", least[p]) for d, p in prints)
    assert collected(simhash.near_duplicates(documents(spark, texts))) == expected
    kept = simhash.one_of_each_group(documents(spark, texts))
    assert kept.count() == len(groups) and len(kept.columns) == 10


def test_a_node_between_two_smaller_ones_joins_them(spark):
    links = spark.createDataFrame([(1, 4), (4, 3), (3, 5), (5, 2), (8, 7)], "a long, b long")
    found = components.components(links).collect()
    assert sorted(map(tuple, found)) == [(1, 1), (2, 1), (3, 1), (4, 1), (5, 1), (7, 7), (8, 7)]


@pytest.mark.parametrize("crowded", [2000, 1])
def test_repeated_passages_are_removed(spark, monkeypatch, crowded):
    monkeypatch.setattr(repeats, "CROWDED", crowded)
    first: dict[tuple, int] = {}
    for doc, text in odd_texts():
        found = words(text)
        for i in range(len(found) - 49):
            if doc is not None:
                window = tuple(found[i : i + 50])
                first[window] = min(first.get(window, doc), doc)
    expected = Counter()
    for doc, text in odd_texts():
        found, gone = words(text), set()
        for i in range(len(found) - 49):
            if doc is not None and first[tuple(found[i : i + 50])] < doc:
                gone |= set(range(i, i + 50))
        kept = " ".join(w for i, w in enumerate(found) if i not in gone)
        expected[doc, len(found), len(gone), sha(kept.encode())] += 1
    assert sum(n for _, _, n, _ in expected) > 200
    assert collected(repeats.without_repeats(documents(spark))) == expected


def test_languages_of_held_out_documents(spark, sf001):
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet")).select("doc_id", "lang")
    found = document_languages(spark, sf001).join(docs, "doc_id").where("held_out and lang is not null")
    right = F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))
    assert found.select(right).first()[0] > 0.97


def test_mixed_and_wordless_texts(spark):
    one, two = "the thing with that other", "der und nicht auch schon"
    texts = [(i, " ".join([one, two][i % 2] for _ in range(20))) for i in range(40)]
    labelled = documents(spark, texts).withColumn("lang", F.when(F.col("doc_id") % 2 == 0, "a").otherwise("b"))
    model = languages.learn(labelled)
    asked = documents(spark, [(1, f"{one} {two} " * 30), (2, None), (3, "12 !"), (4, ""), (5, one)])
    rows = asked.select("doc_id", languages.predict(F.col("text"), model).alias("x")).select("doc_id", "x.*")
    found = {r["doc_id"]: r for r in rows.collect()}
    assert found[1]["mixture"].keys() == {"a", "b"} and 0.4 < found[1]["score"] < 0.6
    assert [found[i]["lang_pred"] for i in (2, 3, 4, 5)] == ["und", "und", "und", "a"]
    nothing = languages.identify(asked.withColumn("lang", F.lit(None).cast("string")))
    assert {r["lang_pred"] for r in nothing.collect()} == {"und"}


def test_texts_in_no_known_language_are_dropped(spark):
    one, two = "the thing with that other", "der und nicht auch schon"
    texts = [(i, " ".join([one, two][i % 2] for _ in range(20))) for i in range(40)]
    lang = F.when(F.col("doc_id") >= 40, None).when(F.col("doc_id") % 2 == 0, "a").otherwise("b")
    others = ["это просто текст на другом языке", "这是另一种语言的文字", "qzxv wkjq xqzz vvkq", "12 !"]
    asked = [(50, f"{one} {two}"), (51, "that other thing und auch nicht"), *((60 + i, f"{t} " * 20) for i, t in enumerate(others))]
    docs = documents(spark, texts + asked).withColumn("lang", lang)
    kept = {r["doc_id"] for r in languages.in_known_languages(docs).collect()}
    assert kept == {*range(40), 50, 51}


def test_license_notices(spark):
    grant = licenses.TEMPLATES["MIT-grant"].replace("software", "program").replace("\n", " ")
    texts = [(1, f"İ: so it is. {grant} and more"), (2, "Licensed under CC BY-NC 4.0."), *odd_texts()[2:]]
    found = licenses.find_notices(documents(spark, texts)).collect()
    assert [(r["doc_id"], r["license"]) for r in found] == [(1, "MIT-grant"), (2, "CC-BY-NC-4.0")]
    assert texts[0][1][found[0]["start"] : found[0]["stop"]] == grant
    assert 0.9 < found[0]["coverage"] < 1 and found[1]["coverage"] == 1


def test_empty_tables(spark):
    none = documents(spark, [])
    ranks = byte_pairs.read_ranks(tokenizer_path("byte_bpe_50k.tiktoken"))
    for frame in (
        byte_pairs.encoding_digests(none, ranks),
        simhash.near_duplicates(none),
        simhash.one_of_each_group(none),
        repeats.without_repeats(none),
        languages.identify(none),
        licenses.find_notices(none),
    ):
        assert frame.count() == 0
