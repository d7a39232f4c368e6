"""Removal of repeated strings against a scan over every start."""

from __future__ import annotations

import random

import numpy as np
import pytest

from starloom.llm.repeated_passages import remove_repeated_passages
from starloom.llm.suffix_arrays import suffix_array


def expected(texts: list[str | None], length: int) -> list[tuple[bytes, list[tuple[int, int]]]]:
    seen: set[bytes] = set()
    out = []
    for text in texts:
        data = (text or "").encode()
        gone = [False] * len(data)
        for i in range(len(data) - length + 1):
            piece = data[i : i + length]
            if piece in seen:
                gone[i : i + length] = [True] * length
            seen.add(piece)
        edges = [i for i in range(len(data) + 1) if (i < len(data) and gone[i]) != (i > 0 and gone[i - 1])]
        out.append((bytes(b for b, g in zip(data, gone) if not g), list(zip(edges[::2], edges[1::2]))))
    return out


@pytest.mark.parametrize("alphabet", ["ab", "abcdefgh ïß\n", "\0\x01ÿ日本"])
def test_removal_equals_brute_force(documents, small_batches, alphabet):
    rng = random.Random(alphabet)
    draw = lambda n: "".join(rng.choices(alphabet, k=n))
    shared = [draw(n) for n in (60, 99, 100, 101, 250, 900)]
    texts: list[str | None] = [None, "", "a", "a" * 500, "ab" * 300]
    for _ in range(60):
        parts = [draw(rng.randrange(200)) if rng.random() < 0.5 else rng.choice(shared) for _ in range(rng.randrange(6))]
        texts.append("".join(parts))
    texts += texts[10:20]
    found = remove_repeated_passages(documents(texts)).orderBy("doc_id").collect()
    assert [(bytes(r["kept"]), [tuple(s) for s in r["removed"]]) for r in found] == expected(texts, 100)


def test_a_row_held_twice_keeps_its_text(documents, small_batches):
    rng = random.Random(7)
    draw = lambda n: "".join(rng.choices("abcdefgh", k=n))
    shared = [draw(n) for n in (101, 250, 900)]
    texts = [draw(rng.randrange(300)) + rng.choice(shared) + draw(rng.randrange(200)) for _ in range(20)]
    docs = documents(texts)
    found = remove_repeated_passages(docs.union(docs)).orderBy("doc_id").collect()
    want = [row for row in expected(texts, 100) for _ in range(2)]
    assert [(bytes(r["kept"]), [tuple(s) for s in r["removed"]]) for r in found] == want


def test_empty_table(documents):
    assert remove_repeated_passages(documents([])).collect() == []


def test_text_longer_than_a_slab(documents, monkeypatch):
    rng = random.Random(3)
    text = "".join(rng.choices("abcdefgh", k=5000))
    monkeypatch.setattr("starloom.llm.repeated_passages._SLAB", 1024)
    from starloom.llm.repeated_passages import anchors

    data = np.frombuffer((text + text[1000:3000]).encode(), dtype=np.uint8)
    _, _, _, start, count = anchors(data, np.array([0, len(data)]), 100)
    covered = np.concatenate([np.arange(s, s + n) for s, n in zip(start, count)])
    assert sorted(covered.tolist()) == list(range(len(data) - 99))


def test_suffix_array_sorts_all_suffixes():
    rng = random.Random(1)
    for _ in range(100):
        text = bytes([*rng.choices(range(1, rng.choice([2, 3, 4, 200])), k=rng.randrange(1, 80)), 0])
        order = suffix_array(np.frombuffer(text, dtype=np.uint8), len(text))
        assert order.tolist() == sorted(range(len(text)), key=lambda i: text[i:])
