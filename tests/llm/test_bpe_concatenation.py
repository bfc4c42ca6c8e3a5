"""Joined encodings against those of whole texts by the tokenizer's own library."""

from __future__ import annotations

import os
import random

import pytest

from ridemart.llm.bpe_concatenation import Tokens, Vocabulary, cut, default_tokenizer, encode_and_decode, join_all

PIECES = [
    *"aaabcdeelmnorst's're'll!!?-.123", " ", "\n", "don't", "'llama", "the", "ing", "é", "é", "̧́", "ß", "İ", "Σ", "中文", "字",
    "한", "한", "😀", "👩‍💻", " ", " ", "<|", "|>", "AbC", "0xff", "aaaaaaaaaaaa", "----------",
]


@pytest.fixture(scope="module")
def vocabulary():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    with open(default_tokenizer(), encoding="utf-8") as file:
        return Vocabulary(file.read()).open()


def by_parts(vocabulary, text, size, window):
    tokens = []
    for begin, part in cut(text, size):
        ids, starts, ends = vocabulary.tokens(part)
        tokens.append(Tokens(begin, begin + len(part), ids, starts + begin, ends + begin))
    return join_all(text, tokens, vocabulary.tokens, window).ids.tolist()


def test_parts_of_any_size_join_to_the_whole(vocabulary):
    draw = random.Random(3)
    for size in (3, 10, 50):
        for _ in range(1500):
            text = "".join(draw.choices(PIECES, k=draw.randrange(1, 60)))
            if draw.random() < 0.5:
                text = text.replace(" ", "").replace("\n", "")
            assert by_parts(vocabulary, text, size, 2) == vocabulary.tokenizer.encode(text, add_special_tokens=False).ids, text


def test_a_long_run_without_spaces(vocabulary):
    draw = random.Random(4)
    for text in ("a" * 5_000, "".join(draw.choices("abcdefghij中文字", k=100_000))):
        assert by_parts(vocabulary, text, 1_000, 64) == vocabulary.tokenizer.encode(text, add_special_tokens=False).ids


def test_texts(spark, vocabulary):
    draw = random.Random(5)
    texts = ["".join(draw.choices([*PIECES, "<|endoftext|>", "<|ENDOFTEXT|>"], k=k)) for k in (0, 1, 5, 40, 80, 300, 300, 2_000)]
    texts += [None, "", " ", "word " * 500, "x" * 2_000, "<|endoftext|>" * 20, "same text", "same text"]
    rows = [(i % 5, t, "key", [7]) for i, t in enumerate(texts)]
    frame = spark.createDataFrame(rows, "doc_id int, text string, key string, ids array<int>")
    found = encode_and_decode(frame.repartition(3), part=100).collect()
    expected = [vocabulary.tokenizer.encode(t or "", add_special_tokens=False).ids for t in texts]
    decoded = vocabulary.tokenizer.decode_batch(expected, skip_special_tokens=False)
    key = lambda r: (r[0], r[1] or "", r[1] is None)
    assert sorted([(r.doc_id, r.text, r.ids, r.decoded) for r in found], key=key) == sorted(
        [(i % 5, t, e, d) for i, (t, e, d) in enumerate(zip(texts, expected, decoded, strict=True))], key=key
    )
    assert {r.key for r in found} == {"key"}


def test_no_texts(spark, vocabulary):
    assert encode_and_decode(spark.createDataFrame([], "doc_id int, text string")).count() == 0
