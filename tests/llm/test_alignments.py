"""Aligned tokens against a plain comparison of all byte ranges."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import pytest
import sentencepiece
import tokenizers

from scorelake.llm import alignments
from scorelake.llm.token_counts import byte_letters, read_tokenizer
from tests.llm.rows import documents, odd_texts, prose

FOLDER = os.environ["TOKENIZER_DIR"]
JSON, MODEL = f"{FOLDER}/byte_bpe_50k.json", f"{FOLDER}/piece_bpe_32k.model"
MORE = ["f(x);\r\n}\r\n", "<|endoftext|> a<|endoftext|>", " a  b\n\n c\t\n d \n", "\n", " ", "x　y  z", "▁ a▁b", "don't we'll", "<s> </s> <unk><0x0A>"]


@pytest.fixture(scope="module")
def model():
    with open(MODEL, "rb") as f:
        return f.read()


def plainly(texts):
    """The expected row of each text but its id."""
    a = tokenizers.Tokenizer.from_file(JSON)
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=MODEL)
    letters = byte_letters()
    found, counts = [], Counter()
    for text in texts:
        whole = (" " + (text or "")).encode()
        ids_a = a.encode(whole.decode(), add_special_tokens=False).ids if text else []
        ids_b = b.encode(text) if text else []
        bytes_a = [bytes(letters[c] for c in a.id_to_token(i)) for i in ids_a]
        bytes_b = [bytes([int(p[3:5], 16)]) if b.is_byte(i) else p.replace("▁", " ").encode() for i in ids_b for p in [b.id_to_piece(i)]]
        if not text or b"".join(bytes_a) != whole or b"".join(bytes_b) != whole:
            found.append(None)
            continue
        ends_a = [sum(map(len, bytes_a[: i + 1])) for i in range(len(ids_a))]
        ends_b = [sum(map(len, bytes_b[: i + 1])) for i in range(len(ids_b))]
        links = [
            (x, y)
            for x, end_x, bx in zip(ids_a, ends_a, bytes_a)
            for y, end_y, by in zip(ids_b, ends_b, bytes_b)
            if max(end_x - len(bx), end_y - len(by)) < min(end_x, end_y)
        ]
        borders = sorted(set(ends_a) & set(ends_b))
        groups = ";".join(
            ",".join(str(i) for i, e in zip(ids_a, ends_a) if lo < e <= hi) + "|" + ",".join(str(i) for i, e in zip(ids_b, ends_b) if lo < e <= hi)
            for lo, hi in zip([0, *borders], borders)
        )
        counts.update(links)
        found.append((len(ids_a), len(ids_b), len(borders), links, hashlib.sha256(groups.encode()).hexdigest()))
    most = {}
    for (_, y), n in counts.items():
        most[y] = max(n, most.get(y, 0))
    for row in found:
        if row is None:
            yield 0, 0, 0, 0, "", 0, 0
        else:
            n_a, n_b, borders, links, digest = row
            yield n_a, n_b, borders, len(links), digest, sum(counts[x] == most[x[1]] for x in links), sum(counts[x] for x in links)


@pytest.mark.parametrize("common, remembered", [(1 << 18, 2_000_000), (20, 50)])
def test_every_text_against_all_byte_ranges(spark, model, monkeypatch, common, remembered):
    monkeypatch.setattr(alignments, "COMMON", common)
    rng = random.Random(2)
    texts = [t if t is None else t[:3000] for _, t in odd_texts()] + MORE
    texts += ["".join(rng.choices("aeé n \n\t;\r.,日🎉't0<", k=rng.randint(1, 80))) for _ in range(150)] + [prose(i, 40) for i in range(20)]
    docs = documents(spark, list(enumerate(texts)))
    got = alignments.with_corpus_counts(alignments.align(docs.repartition(3), read_tokenizer(JSON), model)).collect()
    assert [tuple(r)[1:] for r in sorted(got, key=lambda r: r["doc_id"])] == list(plainly(texts))
    aligner = alignments.Aligner(read_tokenizer(JSON), model)
    alignments.REMEMBERED, before = remembered, alignments.REMEMBERED
    rows = [row for text in texts for row in aligner.align([text or ""])]
    alignments.REMEMBERED = before
    assert [r[:5] for r in rows] == [r[:5] for r in plainly(texts)]


def test_no_documents(spark, model):
    assert alignments.with_corpus_counts(alignments.align(documents(spark, []), read_tokenizer(JSON), model)).collect() == []
