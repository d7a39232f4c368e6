"""Token encoding, piece counts, statistics and quality rules on small built texts."""

from __future__ import annotations

import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Regex, Tokenizer, models, pre_tokenizers

from starloom.llm import byte_bpe, piece_counts, quality_rules
from starloom.llm.text_statistics import COUNTS, text_statistics

ODD = [None, "", " ", "\n\n", "a", "It's 42 o'clock…\t\tÄrger 日本語 🙂\r\n", "x" * 3000, "  two  spaces ", "<|endoftext|>", "e\u0301 \u00a0 \u2003z"]


@pytest.fixture(scope="module")
def ranks(tokenizers):
    return byte_bpe.read_ranks(os.path.join(tokenizers, "byte_bpe_multi_50k.tiktoken"))


def test_round_trip(documents, ranks):
    enc = byte_bpe.encoding(ranks)
    rows = documents(ODD).withColumn("ids", byte_bpe.encode(F.col("text"), ranks))
    for r in rows.withColumn("back", byte_bpe.decode(F.col("ids"), ranks)).collect():
        assert np.frombuffer(r["ids"], dtype="<u4").tolist() == enc.encode_ordinary(r["text"] or "")
        assert bytes(r["back"]) == (r["text"] or "").encode()


def test_cut_texts_have_the_same_tokens(ranks, monkeypatch):
    monkeypatch.setattr(byte_bpe, "LONG_TEXT", 50)
    enc, rng = byte_bpe.encoding(ranks), random.Random(2)
    for _ in range(200):
        text = "".join(rng.choice(["word", " ", "  ", "\n", "'s", "12", "!?", "é", " a", "\u2003"]) for _ in range(200))
        assert byte_bpe.encode_text(enc, text).tolist() == enc.encode_ordinary(text)


@pytest.mark.parametrize("tail", ["", "x", "\n", " !"])
def test_very_long_white_space(ranks, tail):
    enc = byte_bpe.encoding(ranks)
    text = "a b" + " " * 150_000 + tail
    assert byte_bpe.encode_text(enc, text).tolist() == enc.encode_ordinary(text)
    huge = "a" + " \n" * 600_000 + tail
    assert enc.decode_bytes(byte_bpe.encode_text(enc, huge).tolist()) == huge.encode()


def test_piece_counts_equal_the_tokenizer(documents):
    rng = random.Random(4)
    # Whole-number scores make many segmentations tie.
    pieces = {"▁": -3.0, "a": -2.0, "b": -2.0, "▁a": -3.0, "é": -4.0}
    for _ in range(60):
        pieces["".join(rng.choices("▁aabbcé", k=rng.randrange(2, 5)))] = float(-rng.randrange(1, 7))
    vocabulary = tuple(pieces.items())
    tokenizer = Tokenizer(models.Unigram([("<unk>", 0.0), *vocabulary], unk_id=0, byte_fallback=False))
    tokenizer.pre_tokenizer = pre_tokenizers.Sequence(
        [pre_tokenizers.Split(Regex(r"[ \t-\r]+"), "removed"), pre_tokenizers.Metaspace(prepend_scheme="always")]
    )
    texts = [None, "", " \n", *("".join(rng.choices("aaabbbcéxy \n", k=rng.randrange(1, 60))) for _ in range(400))]
    found = documents(texts).select("text", piece_counts.count_pieces(F.col("text"), vocabulary).alias("n")).collect()
    assert [r["n"] for r in found] == [len(tokenizer.encode(t or "", add_special_tokens=False).ids) for t in texts]


def expected_counts(text: str | None) -> tuple[int, ...]:
    text = text or ""
    word = re.compile(r"[^\x20\x09-\x0D]+")
    words = word.findall(text)
    windows = list(zip(words, words[1:], words[2:]))
    covered = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if word.search(line)]
    symbols = sum(text.count(c) for c in "#*$%&|<>")
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(covered)


def test_text_statistics(documents, small_batches):
    rng = random.Random(6)
    texts = [*ODD, *("".join(rng.choices(["a ", "b ", "# ", "é\n", "c\t"], k=rng.randrange(40))) for _ in range(60))]
    found = text_statistics(documents(texts), ["doc_id"]).orderBy("doc_id").collect()
    assert [tuple(r[c] for c in COUNTS) for r in found] == [expected_counts(t) for t in texts]


def test_quality_rules_reject_junk_and_keep_the_rest(documents):
    rng = random.Random(8)
    words = [f"{a}{b}" for a in ("re", "sol", "mi", "tan") for b in ("do", "lar", "ne", "ver", "ki")]
    good = [" ".join(rng.choices(words, k=rng.randrange(60, 400))) for _ in range(300)]
    junk = [" ".join(w + "#$%" for w in rng.choices(words, k=100)) for _ in range(60)]
    odd = [None, "", "short", "same three words " * 50]
    # Half of the sources are too small for a spread of their own, and one is NULL.
    sources = [rng.choice(["a", "b", None, *map(str, range(20))]) for _ in range(364)]
    found = quality_rules.judge_texts(documents([*good, *junk, *odd], sources)).orderBy("doc_id").collect()
    kept = [r["kept"] for r in found]
    assert sum(kept[:300]) >= 299 and not any(kept[300:])
    assert [r["base_failed"] for r in found[-4:]] == [True] * 4


def test_empty_tables(documents, ranks):
    empty = documents([])
    assert quality_rules.keep_good_texts(empty).collect() == []
    assert text_statistics(empty, ["doc_id"]).collect() == []
    assert empty.select(byte_bpe.encode(F.col("text"), ranks)).collect() == []
