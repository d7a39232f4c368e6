"""Phrase mining against a count of every phrase, and the summaries it rests on."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np

from starloom.llm.collocations import collocations
from starloom.llm.frequent_items import Summary, _unpacked, summarize


def every_collocation(rows, min_count: int, top: int) -> list[tuple]:
    found = []
    for lang in {lang or "und" for lang, _ in rows}:
        f, n = Counter(), 0
        for text in (t for g, t in rows if (g or "und") == lang):
            lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
            for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
                words = re.findall(r"[^\x20\x09]+", piece)
                n += len(words)
                f.update(tuple(words[i:j]) for i in range(len(words)) for j in range(i + 1, min(i + 5, len(words)) + 1))
        phrases = {p: a for p, a in f.items() if len(p) > 1 and a >= min_count}
        inside = {q[i:j] for q, b in phrases.items() for i in range(len(q)) for j in range(i + 2, len(q) + 1) if f[q[i:j]] == b and j - i < len(q)}
        ranked = []
        for p in phrases.keys() - inside:
            score, k = min((1000 * f[p] * n // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            ranked.append((-score, -f[p], " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(ranked)[:top], 1):
            found.append((lang, rank, phrase.decode(), -a, left, right, n, -score))
    return sorted(found)


def test_collocations_equal_a_full_count(spark, small_batches):
    rng = random.Random(5)
    words = ["New", "York", "new", "a", "é", "of", "the", "x" * 2000, "日本", "a.b", "\u00a0"]
    rows = [("en", None), (None, ""), ("und", "a a a a a a"), ("de", " \t "), ("en", "one , two")]
    for _ in range(150):
        text = "".join(rng.choice(words) + rng.choice([" ", " ", " ", "  ", "\t", ". ", "\n"]) for _ in range(rng.randrange(40)))
        rows.append((rng.choice(["en", "en", "de", None]), text))
    docs = spark.createDataFrame(rows * 2, "lang string, text string").repartition(5)
    for min_count, top in ((3, 2000), (12, 5)):
        found = sorted(tuple(r) for r in collocations(docs, min_count, top).collect())
        assert found == every_collocation(rows * 2, min_count, top) and found


def test_no_phrases(documents):
    assert collocations(documents([])).collect() == []
    assert collocations(documents([None, "", "one two"])).collect() == []


def test_a_summary_keeps_every_frequent_item():
    rng = np.random.default_rng(1)
    threshold = 50
    frequent = np.repeat(np.arange(40), rng.integers(threshold, 3 * threshold, 40))
    for _ in range(5):
        stream = rng.permutation(np.concatenate([frequent, rng.integers(100, 30_000, 60_000)]))
        summary = Summary(len(stream), threshold)
        for part in np.array_split(stream, 97):
            summary.add(*np.unique(part, return_counts=True))
        kept = summary.frequent()
        assert np.isin(np.arange(40), kept).all() and 0 < summary.lost < threshold
        assert len(summary.items) <= summary.capacity and len(kept) < 200


def test_summary_rows_hold_every_count():
    items = np.random.default_rng(2).integers(0, 2**63, 500, dtype=np.uint64) * np.uint64(2)
    found = Counter()
    for row in summarize(np.repeat(items, 3), 64).to_pylist():
        if row["step"] == 0:
            mass = row["mass"]
        else:
            keys, counts = np.cumsum(_unpacked(row["items"])), _unpacked(row["counts"])
            assert counts.sum() == mass
            found.update(dict(zip(((row["part"] << 32) + keys).tolist(), counts.tolist())))
    assert found == Counter({int(i) >> 26: 3 for i in items})
