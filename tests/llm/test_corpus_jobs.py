"""The corpus jobs and the pipeline on a small folder of tables with odd rows and column names."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from starloom.llm import bytescan, jobs, quality_rules, url_rules
from starloom.session import scratch_path

# Names that the operators might use for columns of their own.
EXTRA = ["_id", "_row", "_removed", "_copies", "copies", "lines_removed", "hash", "rest", "id", "text_hash"]
WORDS = [f"{a}{b}" for a in ("re", "sol", "mi", "tan", "bel") for b in ("do", "lar", "ne", "ver", "ki", "sa")]


@pytest.fixture(scope="module")
def folder(spark):
    rng = random.Random(7)
    texts = [None, "", " \n", "short"]
    for _ in range(120):
        lines = [" ".join(rng.choices(WORDS, k=rng.randrange(8, 15))) for _ in range(rng.randrange(6, 12))]
        texts.append("\n".join([*lines, "all rights are reserved by the owners of this page"]))
    texts += texts[10:20]
    rows = [(i, t, rng.choice(["en", "de", None]), rng.choice(["a", "a", "b", None]), len(t or "")) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    path = scratch_path(spark, "corpus")
    docs.withColumns({c: F.concat(F.lit(f"{c} of "), "doc_id") for c in EXTRA}).write.parquet(f"{path}/documents.parquet")
    docs.where("doc_id % 9 = 0").select("doc_id", "text").write.parquet(f"{path}/benchmark.parquet")
    return path


def test_stages_pass_other_columns_on(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, before = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder)
        assert docs.columns == columns, name
        docs = docs.cache()
        for c in EXTRA:
            assert docs.where(F.col(c) != F.concat(F.lit(f"{c} of "), "doc_id")).isEmpty(), (name, c)
    texts = [r["text"] for r in docs.collect()]
    assert 0 < len({r["doc_id"] for r in docs.select("doc_id").collect()}) < before
    assert sum("all rights" in t for t in set(texts)) <= 1
    tokens = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    assert tokens.where("n_tokens > 0").count() == len(texts)


def test_the_pipeline_runs_on_a_folder(spark, folder):
    found = corpus_pipeline.run(spark, folder)
    assert {"doc_id", "tokens", "n_tokens"} <= set(found.columns) and found.count() > 0


COLUMNS = {
    jobs.near_duplicate_classes: ["doc_id", "n_shingles", "component_id"],
    jobs.documents_without_repeated_lines: ["doc_id", "lines_removed", "text"],
    jobs.token_round_trip: ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
    jobs.document_shards: ["doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard"],
    jobs.documents_without_repeats: ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"],
    jobs.source_mix: ["doc_id", "size", "source_size", "target", "taken"],
    jobs.document_piece_counts: ["doc_id", "n_tokens"],
    jobs.document_quality: ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"],
    jobs.documents_like_benchmark: ["doc_id", "n_features", "weight", "score", "rank"],
}


@pytest.mark.parametrize("job", COLUMNS, ids=lambda job: job.__name__)
def test_every_document_gets_a_row(spark, folder, job):
    found = job(spark, folder)
    assert found.columns[: len(COLUMNS[job])] == COLUMNS[job]
    assert sorted(r["doc_id"] for r in found.select("doc_id").collect()) == list(range(134))


def test_no_phrase_of_a_small_folder_is_frequent(spark, folder):
    assert jobs.common_phrases(spark, folder).collect() == []


def test_urls_equal_a_plain_search(spark):
    rng = random.Random(1)
    bits = ["http://", "x://", "://", "www.", "example.com", "Example.COM", "net", ".net", "com", "/en/", "/es/", "/fr", "/", "?", "#", "a", "é", "\n", ":80"]
    urls = [None, *("".join(rng.choices(bits, k=rng.randrange(1, 7))) for _ in range(1500))]
    want = []
    for i, url in enumerate(urls):
        found = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
        host, path = (re.sub("[A-Z]", lambda m: m[0].lower(), found[1]), found[2]) if found else ("", "")
        fits = [r for r in url_rules.RULES if (host == r.host or host.endswith(f".{r.host}")) and path.startswith(r.path)]
        rule = max(fits, key=lambda r: len(r.name), default=None)
        want.append((i, host, path, rule and rule.name, rule.verdict if rule else "allow"))
    rows = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    assert [tuple(r) for r in url_rules.judge_urls(rows, "page_id").orderBy("page_id").collect()] == want


def smallest_determinant(x: np.ndarray, starts: int = 40) -> float:
    """The least determinant that moving to the nearest three quarters finds from many random starts."""
    rng, least = np.random.default_rng(0), np.diag([s**2 for _, s in quality_rules.FEATURES.values()])
    found = []
    for _ in range(starts):
        core = x[rng.choice(len(x), 6, replace=False)]
        for _ in range(50):
            off = x - core.mean(axis=0)
            inverse = np.linalg.inv(np.cov(core.T, bias=True) + least)
            core = x[np.argsort(np.einsum("ij,jk,ik->i", off, inverse, off))[: int(0.75 * len(x))]]
        found.append(np.linalg.slogdet(np.cov(core.T, bias=True) + least)[1])
    return min(found)


def test_outlier_estimate_is_as_tight_as_a_search_from_many_starts(spark):
    rng = np.random.default_rng(5)
    x = rng.normal(size=(2000, 4)) @ rng.normal(size=(4, 4))
    x[:400] = rng.normal(size=(400, 4)) * 0.3 + [9, -7, 8, 9]
    rows = spark.createDataFrame([("a", *map(float, r)) for r in x], ["g", *quality_rules.FEATURES])
    group = quality_rules.robust_groups(rows, ["g"]).first()
    scale = quality_rules.CORE_SCALE
    least = np.diag([s**2 for _, s in quality_rules.FEATURES.values()])
    core = (np.linalg.inv(np.reshape(group["precision"], (4, 4))) - least) / scale + least
    assert np.linalg.slogdet(core)[1] <= smallest_determinant(x) + 0.02


def test_few_normal_texts_are_outliers(spark):
    x = spark.range(200_000).select(F.lit("a").alias("g"), *[F.randn(i + 1).alias(c) for i, c in enumerate(quality_rules.FEATURES)]).cache()
    judged = quality_rules._join_groups(x, quality_rules.robust_groups(x, ["g"]), ["g"])
    far = judged.where(quality_rules._distance(list(quality_rules.FEATURES)) > quality_rules.MAX_DISTANCE)
    assert far.count() <= 14  # four are expected


@pytest.mark.parametrize("length", [1024, 2048, 4096])
def test_patterned_words_hash_apart(length):
    signs = [0]
    while len(signs) < length:
        signs += [1 - s for s in signs]
    words = ["ab" * length, "ba" * length, "aabb" * length, "".join("ab"[s] for s in signs), "".join("ba"[s] for s in signs)]
    assert len(set(bytescan.words(bytescan.pa.array([w[:length] for w in words])).hashes.tolist())) == 5
