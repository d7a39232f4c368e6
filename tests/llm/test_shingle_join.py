"""Near-duplicate classes against all pairs compared one by one."""

from __future__ import annotations

import random
import re

import pytest

from starloom.llm.shingle_join import most_different, plan_band, similar_texts

ODD = [None, "", " \n\t", "one", "One", "one two three", "ONE two\tthree", "x" * 5000, " ", "İ i"]


def shingles(text: str | None, length: int) -> set:
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lower)
    return {tuple(words[i : i + length]) for i in range(max(1, len(words) - length + 1))} if words else set()


def expected(texts: list[str | None], length: int, percent: int) -> list[tuple[int, int]]:
    sets = [shingles(t, length) for t in texts]
    root = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            common = len(sets[i] & sets[j])
            if common and 100 * common >= percent * (len(sets[i]) + len(sets[j]) - common) and root[i] != root[j]:
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
    return [(len(s), r) for s, r in zip(sets, root)]


@pytest.mark.parametrize(("length", "percent"), [(4, 85), (2, 60)])
def test_classes_equal_brute_force(documents, small_batches, length, percent):
    rng = random.Random(length)
    words = [f"w{i}" for i in range(400)]
    texts: list[str | None] = list(ODD)
    for size in (5, 12, 40, 150, 600):
        for _ in range(3):
            base = rng.choices(words, k=size)
            texts.append(" ".join(base))
            for edits in range(12):
                copy = list(base)
                for _ in range(edits * size // 100 + edits % 2):
                    copy[rng.randrange(len(copy))] = rng.choice(words)
                texts.append(" ".join(copy))
    rng.shuffle(texts)
    found = similar_texts(documents(texts), length=length, percent=percent).orderBy("doc_id").collect()
    assert [(r["n_shingles"], r["component_id"]) for r in found] == expected(texts, length, percent)


def test_empty_table(documents):
    assert similar_texts(documents([])).collect() == []


def test_crowded_bands_tolerate_differences():
    few, many = plan_band(300, 1_000, 85), plan_band(300, 10**10, 85)
    needed = most_different(300, 300, 85) + 1
    assert few[0] == 0 and many[0] > 0
    assert all(2 * loose + exact == needed for loose, exact in (few, many))


def test_deletion_neighbourhoods_find_the_same(documents, monkeypatch):
    rng = random.Random(5)
    base = [f"w{i}" for i in range(80)]
    texts = []
    for _ in range(40):
        copy = list(base)
        for _ in range(rng.randrange(3)):
            copy[rng.randrange(80)] = f"x{rng.randrange(9)}"
        texts.append(" ".join(copy))
    monkeypatch.setattr("starloom.llm.shingle_join.plan_band", lambda largest, texts, percent: plan_band(largest, 10**12, percent))
    found = similar_texts(documents(texts), length=3, percent=80).orderBy("doc_id").collect()
    assert [(r["n_shingles"], r["component_id"]) for r in found] == expected(texts, 3, 80)
