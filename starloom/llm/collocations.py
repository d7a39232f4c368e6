"""Phrases whose words belong together: they occur far more often than their parts would by chance.

Counting every phrase of a large corpus takes a row for each, though few are
frequent. So a first pass only finds the phrases that may be (see
``frequent_items``), by hash, and a second one counts these exactly, by text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.llm.bytescan import TO_LOWER, mix, prefix_sums, slice_hashes, slices, text_bytes, word_spans
from starloom.llm.frequent_items import SUMMARY_SCHEMA, build_filter, may_be_frequent, summarize, survivors
from starloom.llm.storage import materialize

MAX_WORDS = 5
# Phrases summarized at a time in a task, and bytes of text looked at: a task needs some 200 MB.
_AT_ONCE = 3 << 20
_TEXT_BYTES = 2 << 20
# Text for each hash partition, whose phrases are summarized together.
_PART_BYTES = 2 << 20

_IS_BREAK = np.zeros(256, dtype=bool)
_IS_BREAK[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
_IS_GAP = _IS_BREAK.copy()
_IS_GAP[[0x20, 0x09]] = True


class _Phrases:
    """All runs of 1 to ``MAX_WORDS`` words in a batch of texts that no punctuation or line end divides."""

    def __init__(self, batch: pa.RecordBatch) -> None:
        data, starts = text_bytes(batch.column("text"))
        data = TO_LOWER[data]
        self.begins, self.ends = word_spans(data, starts[: np.searchsorted(starts, len(data))], _IS_GAP)
        self.text = np.searchsorted(starts, self.begins, side="right") - 1
        breaks = np.cumsum(_IS_BREAK[data])[self.begins] if len(data) else self.begins
        goes_on = (breaks[1:] == breaks[:-1]) & (self.text[1:] == self.text[:-1])
        langs, lang_starts = text_bytes(batch.column("lang"))
        lang = slice_hashes(prefix_sums(langs), lang_starts[:-1], lang_starts[1:])
        words = slice_hashes(prefix_sums(data), self.begins, self.ends)
        self.data = data

        at = np.arange(len(words))
        with np.errstate(over="ignore"):
            value = mix(words + lang[self.text] * np.uint64(3))
            hashes, first = [value], [at]
            for length in range(2, MAX_WORDS + 1):
                more = at + length - 2 < len(goes_on)
                at, value = at[more], value[more]
                more = goes_on[at + length - 2]
                at, value = at[more], value[more]
                value = mix(value * np.uint64(5) + words[at + length - 1])
                hashes.append(value)
                first.append(at)
        self.hashes, self.first = np.concatenate(hashes), np.concatenate(first)
        self.length = np.repeat(np.arange(1, MAX_WORDS + 1, dtype=np.uint8), [len(h) for h in hashes])

    def words_of(self, phrase: int) -> bytes:
        first = self.first[phrase]
        last = first + int(self.length[phrase])
        return b" ".join(self.data[a:b].tobytes() for a, b in zip(self.begins[first:last], self.ends[first:last]))


def _summaries(partitions: int):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []
        for batch in slices(batches, "text", _TEXT_BYTES):
            held.append(_Phrases(batch).hashes)
            if sum(map(len, held)) > _AT_ONCE:
                yield summarize(np.concatenate(held), partitions)
                held = []
        if held:
            yield summarize(np.concatenate(held), partitions)

    return scan


def _counts(partitions: int, wanted):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", _TEXT_BYTES):
            found = _Phrases(batch)
            hits = may_be_frequent(found.hashes, partitions, wanted.value)
            _, one, counts = np.unique(found.hashes[hits], return_index=True, return_counts=True)
            one = hits[one]
            langs = batch.column("lang")
            phrases = pa.array([found.words_of(i) for i in one.tolist()], pa.binary()).cast(pa.string())
            columns = [langs.take(pa.array(found.text[found.first[one]])), phrases, pa.array(counts, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["lang", "phrase", "f"])
            # The empty phrase counts all words.
            totals = np.bincount(found.text, minlength=len(batch))
            yield pa.RecordBatch.from_arrays([langs, pa.array([""] * len(batch)), pa.array(totals, pa.int64())], ["lang", "phrase", "f"])

    return scan


def frequent_phrases(texts: DataFrame, min_count: int) -> DataFrame:
    """``lang``, ``phrase`` and its exact count ``f``, for all phrases found ``min_count`` times or more in a language.

    ``texts`` has the columns ``lang`` and ``text``. The phrase '' holds the
    number of all words of a language.
    """
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    partitions = min(1 << 16, max(64, 1 << (size // _PART_BYTES).bit_length()))
    items = materialize(survivors(texts.mapInArrow(_summaries(partitions), SUMMARY_SCHEMA), min_count), "frequent-phrases")
    wanted = texts.sparkSession.sparkContext.broadcast(build_filter(items))
    counts = texts.mapInArrow(_counts(partitions, wanted), "lang string, phrase string, f long")
    return counts.groupBy("lang", "phrase").agg(F.sum("f").alias("f")).where((F.col("f") >= min_count) | (F.col("phrase") == ""))


def _scored(counts: DataFrame) -> DataFrame:
    """Every phrase of two words or more at the cut where its parts explain it best."""
    words = F.split("phrase", " ")
    phrases = counts.where("phrase != ''").withColumn("words", words).where(F.size("words") > 1)
    cuts = phrases.select("lang", "phrase", F.col("f").alias("a"), "words", F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("k"))
    cuts = cuts.select(
        "lang", "phrase", "a", "k",
        F.array_join(F.slice("words", 1, F.col("k")), " ").alias("left"),
        F.array_join(F.slice("words", F.col("k") + 1, F.size("words")), " ").alias("right"),
    )
    left = counts.select("lang", F.col("phrase").alias("left"), F.col("f").alias("l"))
    right = counts.select("lang", F.col("phrase").alias("right"), F.col("f").alias("r"))
    totals = counts.where("phrase = ''").select("lang", F.col("f").alias("n"))
    cuts = cuts.join(left, ["lang", "left"]).join(right, ["lang", "right"]).join(totals, "lang")
    a, n, l, r = (F.col(c).cast("decimal(19,0)") for c in "anlr")
    cuts = cuts.withColumns({"above": a * n * 1000, "below": l * r}).withColumn("score", F.expr("above div below"))
    best = cuts.groupBy("lang", "phrase").agg(F.min(F.struct("score", "k", "a", "l", "r", "n")).alias("best"))
    return best.select("lang", "phrase", "best.*").drop("k")


def _inside_longer(counts: DataFrame) -> DataFrame:
    """Phrases that only occur inside one that is a word longer; any still longer one contains such a phrase too."""
    longer = counts.withColumn("words", F.split("phrase", " ")).where(F.size("words") > 2)
    shorter = F.array(F.slice("words", 1, F.size("words") - 1), F.slice("words", 2, F.size("words") - 1))
    parts = longer.select("lang", F.explode(shorter).alias("words"), "f").select("lang", F.array_join("words", " ").alias("phrase"), "f")
    return parts.join(counts, ["lang", "phrase", "f"], "left_semi").select("lang", "phrase")


def collocations(
    docs: DataFrame, min_count: int = 100, top: int = 2000, text: str = "text", lang: str = "lang"
) -> DataFrame:
    """The ``top`` phrases of two to five words of each language, by how much more often they occur than expected.

    A-Z count as a-z. Words are divided by spaces and tabs; phrases end at
    punctuation (``.,;:!?``) and line ends. ``a`` counts a phrase, ``l`` and
    ``r`` the two parts of the cut with the lowest ``score``, the whole part of
    1000 * a * n / (l * r), where ``n`` counts all words of the language. Ties go
    to the first cut, the more frequent phrase, then to byte order. Phrases that
    never occur outside a longer frequent one are left out.

    NULL and empty texts hold nothing, a NULL language is ``und``. Repeated rows
    count each time. Columns other than ``text`` and ``lang`` play no part.
    """
    texts = docs.select(F.coalesce(docs[lang], F.lit("und")).alias("lang"), docs[text].alias("text"))
    counts = materialize(frequent_phrases(texts, min_count), "phrase-counts")
    found = _scored(counts).join(_inside_longer(counts), ["lang", "phrase"], "left_anti")
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    # The best of each slice first, so that no task has to sort all phrases of a language.
    in_slice = Window.partitionBy("lang", F.pmod(F.hash("phrase"), F.lit(64))).orderBy(*order)
    found = found.withColumn("rank", F.row_number().over(in_slice)).where(F.col("rank") <= top)
    found = found.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long"))
    return found.where(F.col("rank") <= top).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
