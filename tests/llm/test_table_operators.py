"""Sharding, mixing, URL rules, vector links and line dedup on small built tables."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from starloom.llm import line_dedup, mixing, near_vectors, sharding, url_rules


def shards(spark, keys, n):
    rows = spark.createDataFrame([(i, k) for i, k in enumerate(keys)], "id long, key string")
    return {r["id"]: (r["shard"], r["slot"]) for r in sharding.assign_shards(rows, F.col("key"), ["id"], n).collect()}


def test_shards_are_even_and_numbered(spark, monkeypatch):
    monkeypatch.setattr(sharding, "CELL_ROWS", 10)
    keys = [None, *("hot" if i % 3 == 0 else str(i) for i in range(1000))]
    found = shards(spark, keys, 16)
    by_shard = defaultdict(list)
    for shard, slot in found.values():
        by_shard[shard].append(slot)
    assert sorted(by_shard) == list(range(16)) and {len(s) for s in by_shard.values()} <= {62, 63}
    assert all(sorted(s) == list(range(len(s))) for s in by_shard.values())


def test_a_new_shard_moves_few_rows(spark):
    keys = [str(i) for i in range(4000)]
    before, after = shards(spark, keys, 8), shards(spark, keys, 9)
    moved = sum(before[i][0] != after[i][0] for i in before)
    assert moved < 4000 * 0.4  # dealing by remainder would move 8 of 9


def test_no_rows_to_shard(spark):
    assert shards(spark, [], 4) == {}


def water_fill(sizes: dict, weights=(5, 2, 1), most=3) -> dict:
    names = sorted((s for s in sizes if s is not None)) + [None] * (None in sizes)
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    target, open_names, rest = {}, set(names), float(sum(sizes.values()))
    while open_names:
        share = {s: rest * weight[s] / sum(weight[o] for o in open_names) for s in open_names}
        full = {s for s in open_names if share[s] > most * sizes[s]}
        if not full:
            return target | share
        for s in full:
            target[s] = float(most * sizes[s])
        rest -= sum(target[s] for s in full)
        open_names -= full
    return target


def test_mix_meets_its_targets(documents):
    rng = random.Random(1)
    texts, sources = [], []
    for i in range(900):
        texts.append(rng.choice([None, "", "w " * rng.randrange(1, 60), "w " * rng.randrange(1, 60)]))
        sources.append(rng.choice(["big"] * 9 + ["a", "b", "c", "z", None]))
    docs = documents(texts, sources)
    found = mixing.mix_sources(docs).collect()
    sizes = Counter()
    for t, s in zip(texts, sources):
        sizes[s] += len((t or "").split())
    target = water_fill(sizes)
    taken = Counter()
    for r in found:
        assert 0 <= r["copies"] <= 3 and r["target"] == pytest.approx(target[r["source"]])
        taken[r["source"]] += r["copies"] * r["size"]
    assert len(found) == 900 and all(abs(taken[s] - target[s]) <= 30.001 for s in sizes)
    again = {r["doc_id"]: r["copies"] for r in mixing.mix_sources(docs.repartition(5)).collect()}
    assert again == {r["doc_id"]: r["copies"] for r in found}
    copies = Counter(r["doc_id"] for r in mixing.apply_mix(docs).collect())
    assert copies == Counter({i: n for i, n in again.items() if n})


def test_mix_of_nothing(documents):
    assert mixing.mix_sources(documents([])).collect() == []
    assert {r["copies"] for r in mixing.mix_sources(documents([None, ""])).collect()} <= {0, 3}


def test_url_rules(spark):
    urls = {
        "http://WWW.Example.com/en/x?q=/fr/": ("www.example.com", "/en/x", "www.example.com/en/", "allow"),
        "https://a.example.com/en/": ("a.example.com", "/en/", "example.com/en/", "block"),
        "https://badexample.com/en/": ("badexample.com", "/en/", "com/", "allow"),
        "ftp://example.com": ("example.com", "", None, "allow"),
        "x://y.net/es/a://b.com/": ("y.net", "/es/a://b.com/", "net/es/", "block"),
        "http://net/fr/\n#x": ("net", "/fr/\n", "net/fr/", "block"),
        "http://net/fr": ("net", "/fr", None, "allow"),
        "net/fr/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    rows = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    found = url_rules.judge_urls(rows, "page_id").orderBy("page_id").collect()
    assert [tuple(r)[1:] for r in found] == list(urls.values())


def test_rules_without_a_path_or_with_a_cut_segment(spark):
    rules = (url_rules.Rule("block", "my-site.org", ""), url_rules.Rule("block", "b.org", "/priv"))
    urls = ["http://my-site.org", "http://x.my-site.org/a", "http://my-site.organic/", "http://b.org/private", "http://b.org/pub"]
    rows = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    found = url_rules.judge_urls(rows, "page_id", rules=rules).orderBy("page_id").collect()
    assert [r["verdict"] for r in found] == ["block", "block", "allow", "block", "allow"]


@pytest.mark.parametrize("shard_values", [near_vectors.SHARD_VALUES, 500])
def test_vector_links_equal_brute_force(spark, small_batches, monkeypatch, shard_values):
    monkeypatch.setattr(near_vectors, "SHARD_VALUES", shard_values)
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(40, 16))
    near = centres[rng.integers(0, 40, 300)] + rng.normal(size=(300, 16)) * 0.15
    vectors = [v.tolist() for v in np.concatenate([rng.normal(size=(100, 16)), near, near[:5]])]
    odd = [None, [], [0.0] * 16, [None] + [1.0] * 15, [float("nan")] * 16, [float("inf")] + [1.0] * 15, [1.0, 2.0]]
    rows = spark.createDataFrame(list(enumerate(vectors + odd)), "vec_id long, embedding array<double>")
    found = near_vectors.link_vectors(rows).orderBy("vec_id").collect()
    unit = np.array(vectors) / np.linalg.norm(vectors, axis=1)[:, None]
    linked = unit @ unit.T >= 0.9
    root = np.arange(len(vectors))
    for _ in range(20):
        root = np.array([root[row].min() for row in linked])
    true = linked.sum() - len(vectors)
    assert 0.98 * true <= sum(r["n_links"] for r in found) <= true
    assert [r["component_id"] for r in found] == [*root.tolist(), *range(len(vectors), len(found))]
    assert all(r["kept"] == (r["component_id"] == r["vec_id"]) for r in found)


def test_a_large_group_does_not_hide_lost_pairs(monkeypatch):
    monkeypatch.setattr(near_vectors, "START_BEAM", 1)
    rng = np.random.default_rng(4)
    pairs = np.repeat(rng.normal(size=(1000, 32)), 2, axis=0) + rng.normal(size=(2000, 32)) * 0.15
    vectors = np.concatenate([pairs, rng.normal(size=32) + rng.normal(size=(1000, 32)) * 0.01])
    unit = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    linked = np.flatnonzero((unit[:2000] @ unit.T >= 0.9).sum(axis=1) > 1)
    ids = np.arange(len(vectors))
    a, _, n = near_vectors._Shard(ids, vectors, 0.9).answer(ids, vectors)
    assert len(linked) > 1500 and np.isin(linked, a[n > 0]).mean() >= 0.98


def test_no_vectors(spark):
    assert near_vectors.link_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).collect() == []


def within_one_edit(a: str, b: str) -> bool:
    a, b = sorted((a, b), key=len)
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return len(b) - len(a) <= 1 and a[i + (len(a) == len(b)) :] == b[i + 1 :]


def test_line_dedup_equals_brute_force(documents):
    rng = random.Random(9)
    pool = ["x", "", " ", "\r", "short line", *("".join(rng.choices("abc é", k=rng.randrange(28, 45))) for _ in range(25))]

    def change(line: str) -> str:
        at = rng.randrange(len(line) + 1)
        return line[:at] + rng.choice(["", "q", "é"]) + line[at + rng.randrange(2) :]

    texts: list[str | None] = [None, "", "\n\n"]
    for _ in range(80):
        lines = [rng.choice(pool) for _ in range(rng.randrange(1, 6))]
        texts.append("\n".join(change(x) if rng.random() < 0.4 else x for x in lines))
    earlier: list[str] = []
    want = []
    for text in texts:
        kept = []
        for line in (text or "").split("\n"):
            near = any(x == line or min(len(x), len(line)) >= 30 and within_one_edit(x, line) for x in earlier)
            if not line.strip(" \t\r\x0b\x0c") or not near:
                kept.append(line)
            if line.strip(" \t\r\x0b\x0c"):
                earlier.append(line)
        want.append(None if text is None else "\n".join(kept))
    found = line_dedup.drop_repeated_lines(documents(texts)).orderBy("doc_id").collect()
    assert [r["text"] for r in found] == want


def test_longer_lines_may_differ_in_more_characters(documents):
    rng = random.Random(12)
    texts, want = [], []
    for length in (29, 31, 98, 102, 180, 297, 302, 500):
        for changes in range(5):
            for kind in ("replace", "insert", "delete"):
                line = "".join(rng.choices("abcdefgh ", k=length))
                other = list(line)
                for at in sorted(rng.sample(range(0, length, 7), changes), reverse=True):
                    other[at : at + (kind != "insert")] = [] if kind == "delete" else ["é"]
                # The shorter line decides, so deletions may fall below a limit.
                least = min(length, len(other))
                allowed = sum(least >= a for a in (30, 100, 300))
                texts += [line, "".join(other)]
                want += [0, int(changes <= allowed)]
    found = line_dedup.drop_repeated_lines(documents(texts)).orderBy("doc_id").collect()
    assert [r["lines_removed"] for r in found] == want


def test_no_lines(documents):
    assert line_dedup.drop_repeated_lines(documents([])).collect() == []
