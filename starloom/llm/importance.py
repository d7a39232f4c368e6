"""Draw the documents that look most like a target text collection.

Each text is described by its word n-grams, hashed into buckets. Comparing how
full a bucket is in the target and in the corpus tells how much its n-grams speak
for the target. Documents are drawn by that weight plus Gumbel noise, which is
sampling without replacement by importance.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.llm.bytescan import slices
from starloom.llm.storage import materialize

BUCKETS = 10_000
MAX_WORDS = 2
MIN_WORDS = 20
# A-Z become a-z; ASCII characters other than letters and digits become spaces.
_FOLD = bytes(ord(chr(c).lower()) if chr(c).isalnum() else 0x20 for c in range(128)) + bytes(range(128, 256))


def ngram_pattern(max_words: int) -> regex.Pattern:
    """From the start of a word, the runs of 1 to ``max_words`` words; group ``i`` ends where the run of ``i`` words does.

    For overlapping search in text whose words are divided by single spaces.
    """
    longer = rb""
    for _ in range(max_words - 1):
        longer = rb"(?: [^ ]++()" + longer + rb")?+"
    return regex.compile(rb"(?<![^ ])[^ ]++()" + longer)


def ngram_buckets(text: bytes, pattern: regex.Pattern, buckets: int) -> tuple[np.ndarray, int]:
    """The bucket of every n-gram of a UTF-8 text, and its number of words."""
    line = b" ".join(text.translate(_FOLD).split())
    found, words = [], 0
    shorter = range(1, pattern.groups)
    for match in pattern.finditer(line, overlapped=True):
        start, end = match.span()
        found.append(crc32(line[start:end]))
        for group in shorter:
            if start < (less := match.end(group)) < end:
                found.append(crc32(line[start:less]))
        words += 1
    return np.array(found, np.uint32) % np.uint32(buckets), words


def hashed_texts(docs: DataFrame, id_column: str, text: str, max_words: int, buckets: int) -> DataFrame:
    """``id``, ``n_words`` and ``features`` (buckets as little-endian unsigned 32-bit integers) of every row."""
    pattern = ngram_pattern(max_words)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            found, words = [], []
            for value in batch.column("text"):
                ids, n = ngram_buckets((value.as_py() or "").encode(), pattern, buckets)
                found.append(ids.astype("<u4").tobytes())
                words.append(n)
            columns = [batch.column("id"), pa.array(words, pa.int64()), pa.array(found, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["id", "n_words", "features"])

    kind = docs.schema[id_column].dataType.simpleString()
    rows = docs.select(docs[id_column].alias("id"), docs[text].alias("text"))
    return rows.mapInArrow(scan, f"id {kind}, n_words long, features binary")


def bucket_counts(hashed: DataFrame, buckets: int) -> DataFrame:
    """How many n-grams each ``bucket`` holds: ``n``. Every task sends one row for each bucket at most."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for value in batch.column(0):
                total += np.bincount(np.frombuffer(value.as_py(), "<u4"), minlength=buckets)
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(total[held])], ["bucket", "n"])

    return hashed.select("features").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))


def bucket_gains(corpus: DataFrame, target: DataFrame, buckets: int) -> list[int]:
    """By bucket, 1000 times the log of its smoothed share in the target over that in the corpus, rounded down."""
    spark = corpus.sparkSession
    s, t = corpus.select("bucket", F.col("n").alias("s")), target.select("bucket", F.col("n").alias("t"))
    every = spark.range(buckets).withColumnRenamed("id", "bucket").join(s, "bucket", "left").join(t, "bucket", "left").na.fill(0)
    rows = every.collect()  # a fixed number of small rows
    totals = {c: float(sum(r[c] for r in rows) + buckets) for c in "st"}
    table = spark.createDataFrame([(r["bucket"], float(r["s"] + 1), float(r["t"] + 1)) for r in rows], "bucket long, s double, t double")
    gain = F.floor(1000 * F.log(F.col("t") * totals["s"] / (F.col("s") * totals["t"])))
    return [r["gain"] for r in table.select("bucket", gain.alias("gain")).orderBy("bucket").collect()]


def gumbel_noise(id_column: Column, seed: int) -> Column:
    """1000 times a Gumbel variable that the seed and the id decide, rounded down."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(id_column.cast("string"), F.lit(""))), 256)
    h = F.conv(F.substring(digest, 1, 8), 16, 10).cast("double")
    return F.floor(-1000 * F.log(-F.log((h + 0.5) / float(1 << 32))))


def _ranked(scored: DataFrame, percent: int, min_words: int) -> DataFrame:
    """Add ``rank`` to the highest scores of the long enough texts.

    Scores are whole numbers of a narrow range. Counting them by value gives the
    ranks that each value starts from; only rows of one score are put in order.
    """
    able = F.col("n_words") >= min_words
    by_score = scored.where(able).groupBy("score").agg(F.count("*").alias("n"))
    above = F.coalesce(F.sum("n").over(Window.orderBy(F.desc("score")).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    starts = materialize(by_score.select("score", "n", above.alias("above")), "score-ranks")
    wanted = percent * (starts.agg(F.sum("n")).first()[0] or 0) // 100
    starts = starts.where(F.col("above") < wanted).select("score", "above")
    # Rows that can't be drawn are spread out instead of sharing a group.
    scored = scored.join(F.broadcast(starts), "score", "left").withColumn("drawn", able & F.col("above").isNotNull())
    place = F.row_number().over(Window.partitionBy("score").orderBy("id")) + F.col("above")
    drawn = scored.where("drawn").withColumn("rank", place).withColumn("rank", F.when(F.col("rank") <= wanted, F.col("rank")))
    return drawn.unionByName(scored.where("not drawn").withColumn("rank", F.lit(None).cast("long")))


def rank_by_importance(
    docs: DataFrame,
    target: DataFrame,
    percent: int = 25,
    min_words: int = MIN_WORDS,
    seed: int = 7,
    id_column: str = "doc_id",
    text: str = "text",
    buckets: int = BUCKETS,
    max_words: int = MAX_WORDS,
) -> DataFrame:
    """One row for each of ``docs``: its id, ``n_features``, ``weight``, ``score`` and ``rank``.

    ``percent`` of the texts with at least ``min_words`` words get a rank, from 1
    for the highest score; ties go to the smaller id, and the others' rank is
    NULL. ``target`` holds the texts to look like, in a column of the same name.

    Words are runs of ASCII letters, digits and other characters beyond ASCII;
    A-Z count as a-z. NULL and empty texts have no features and weight 0. A NULL id
    draws its noise like an empty one. Repeated rows count, and are drawn, each
    for itself. Other columns play no part.
    """
    hashed = materialize(hashed_texts(docs, id_column, text, max_words, buckets), "hashed-texts")
    wanted = hashed_texts(target.select(F.lit(0).alias("id"), target[text]), "id", text, max_words, buckets)
    gains = np.array(bucket_gains(bucket_counts(hashed, buckets), bucket_counts(wanted, buckets), buckets), np.int64)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            features = [np.frombuffer(v.as_py(), "<u4") for v in batch.column("features")]
            sizes = [len(f) for f in features]
            weights = [int(gains[f].sum()) // max(1, len(f)) for f in features]
            columns = [*batch.columns[:2], pa.array(sizes, pa.int64()), pa.array(weights, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["id", "n_words", "n_features", "weight"])

    kind = docs.schema[id_column].dataType.simpleString()
    scored = hashed.mapInArrow(weigh, f"id {kind}, n_words long, n_features long, weight long")
    scored = materialize(scored.withColumn("score", F.col("weight") + gumbel_noise(F.col("id"), seed)), "scored-texts")
    ranked = _ranked(scored, percent, min_words)
    return ranked.select(F.col("id").alias(id_column), "n_features", "weight", "score", F.col("rank").cast("long").alias("rank"))


def draw_documents(docs: DataFrame, target: DataFrame, percent: int = 25, id_column: str = "doc_id", **options) -> DataFrame:
    """The rows of ``docs`` that ``rank_by_importance`` draws, unchanged. Ids must be unique."""
    drawn = rank_by_importance(docs, target, percent, id_column=id_column, **options).where("rank is not null")
    return docs.join(drawn.select(id_column), id_column, "left_semi")
