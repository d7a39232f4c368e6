"""Importance resampling against plain Python."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

from starloom.llm.importance import draw_documents, ngram_buckets, ngram_pattern, rank_by_importance


def buckets(text: str | None, longest: int = 2) -> list[int]:
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
    return [zlib.crc32(" ".join(words[i : i + n]).encode()) % 10_000 for n in range(1, longest + 1) for i in range(len(words) - n + 1)]


def expected(texts, target) -> list[tuple]:
    features = [buckets(t) for t in texts]
    s, t = Counter(b for f in features for b in f), Counter(b for x in target for b in buckets(x))
    totals = sum(s.values()) + 10_000, sum(t.values()) + 10_000
    gain = [math.floor(1000 * math.log((t[b] + 1) * totals[0] / ((s[b] + 1) * totals[1]))) for b in range(10_000)]
    rows = []
    for i, f in enumerate(features):
        weight = sum(gain[b] for b in f) // len(f) if f else 0
        h = int(hashlib.sha256(f"7:{i}".encode()).hexdigest()[:8], 16)
        rows.append([i, len(f), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None])
    able = sorted((r for r in rows if (r[1] + 1) // 2 >= 20), key=lambda r: (-r[3], r[0]))
    for rank, row in enumerate(able[: 25 * len(able) // 100], 1):
        row[4] = rank
    return [tuple(r) for r in rows]


def test_ranks_equal_plain_python(spark, documents, small_batches):
    rng = random.Random(3)
    words = ["Sum", "of", "the", "2", "x-y", "École", "日本", "a_b", "Proof", "\u00a0", "sale", "cheap", "\x00"]
    texts = [None, "", "!?", "\n", *(" ".join(rng.choices(words, k=rng.randrange(60))) for _ in range(300))]
    target = [None, *(" ".join(rng.choices(words[:6], k=30)) for _ in range(20))]
    docs, wanted = documents(texts), spark.createDataFrame([(t,) for t in target], "text string")
    found = [tuple(r) for r in rank_by_importance(docs, wanted).orderBy("doc_id").collect()]
    assert found == expected(texts, target)
    drawn = draw_documents(docs, wanted)
    assert {r["doc_id"] for r in drawn.collect()} == {r[0] for r in found if r[4]} and drawn.columns == docs.columns


def test_longer_ngrams():
    text = "a b\tC, d 3 é"
    found, words = ngram_buckets(text.encode(), ngram_pattern(4), 10_000)
    assert words == 6 and Counter(found.tolist()) == Counter(buckets(text, 4))


def test_nothing_to_rank(documents):
    assert rank_by_importance(documents([]), documents([])).collect() == []
    assert [r["rank"] for r in rank_by_importance(documents([None, "a"]), documents([])).collect()] == [None, None]
