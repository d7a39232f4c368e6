"""Reject texts whose statistics are outliers for their language and source.

Each text is described by four transformed statistics. For every language and
source, the minimum-covariance-determinant method finds the three quarters of
texts that lie closest together, so junk does not shift what counts as normal.
From several starts, it moves to the texts nearest to the last core until the
determinant of the core's covariance stops falling, and takes the smallest one.
The core's spread is scaled up to that of normal data. A text is rejected when
its Mahalanobis distance is too large to be chance.

Everything is computed over all texts by distributed aggregations; only the
4 x 4 matrix of each group is inverted in Python. Sources with fewer than
``MIN_GROUP`` texts in a language give no reliable spread and are pooled; texts
of a pool that is too small as well are judged by the base rules alone. NULL
languages and sources form groups of their own.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm.storage import materialize
from starloom.llm.text_statistics import COUNTS, text_statistics

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

# Spread that texts of one kind may always have, as standard deviations. It
# keeps the matrix invertible where most texts share a value (no symbols, say).
FEATURES = {
    "log_word_length": ("ln(greatest(word_chars, 1) / greatest(n_words, 1))", 0.05),
    "symbol_share": ("sqrt(n_symbols / greatest(word_chars, 1))", 0.05),
    "log_repeated_lines": ("ln(1 + n_dup_lines)", 0.35),
    "repeated_share": ("sqrt(n_repeat_words / greatest(n_words, 1))", 0.15),
}
CORE_SHARE = 0.75
# Covariance of four normal variables over that of their closest three quarters: 0.75 / P(chi2(6) <= q) with
# P(chi2(4) <= q) = 0.75.
CORE_SCALE = 1.4866
# A determinant that falls by less than this share has settled.
SETTLED = 0.001
MIN_GROUP = 30
# A chi-square variable of four degrees of freedom exceeds this once in 50,000.
MAX_DISTANCE = 27.0


def base_failed() -> Column:
    """Too short, or mostly made of repeated three-word windows."""
    return (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")
    )


def _distance(x: list[str]) -> Column:
    """Squared Mahalanobis distance by the columns ``centre`` and ``precision``."""
    off = [F.col(c) - F.col("centre")[i] for i, c in enumerate(x)]
    return reduce(
        Column.__add__, [off[i] * off[j] * F.col("precision")[i * len(x) + j] for i in range(len(x)) for j in range(len(x))]
    )


def _join_groups(rows: DataFrame, groups: DataFrame, by: list[str]) -> DataFrame:
    groups = groups.withColumnsRenamed({c: f"_{c}" for c in by})
    same = reduce(Column.__and__, [rows[c].eqNullSafe(groups[f"_{c}"]) for c in by])
    return rows.join(groups, same, "left").drop(*[f"_{c}" for c in by])


def _inverted(groups: DataFrame, by: list[str], scale: float = 1.0) -> DataFrame:
    """Add the inverse and the log determinant of each group's covariance, scaled and with the least spread added.

    The groups are written first. Read back, their few rows lie in few partitions,
    so Python is not started for every partition of a shuffle.
    """
    least = np.diag([spread**2 for _, spread in FEATURES.values()])

    def invert(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            matrices = [scale * np.reshape(m, least.shape) + least for m in part["covariance"]]
            inverse = [np.linalg.inv(m).ravel().tolist() for m in matrices]
            yield part.assign(precision=inverse, log_det=[float(np.linalg.slogdet(m)[1]) for m in matrices])

    groups = materialize(groups.select(*by, "centre", "covariance"), "quality-cores")
    keys = ", ".join(f"`{c}` {groups.schema[c].dataType.simpleString()}" for c in by)
    kinds = f"{keys}, centre array<double>, covariance array<double>, precision array<double>, log_det double"
    return materialize(groups.mapInPandas(invert, kinds), "quality-groups")


def _moments(rows: DataFrame, by: list[str], *more: Column) -> DataFrame:
    """Mean and covariance of the features of each group."""
    x = list(FEATURES)
    products = [F.covar_pop(c, d).alias(f"{c}*{d}") for c in x for d in x]
    groups = rows.groupBy(*by).agg(*[F.avg(c).alias(c) for c in x], *products, *more)
    return groups.withColumns({"centre": F.array(*x), "covariance": F.array(*[F.col(f"`{c}*{d}`") for c in x for d in x])})


def _starts(rows: DataFrame, by: list[str]) -> DataFrame:
    """First guesses for each group that is large enough: by quartiles, by mean and covariance, and round the median."""
    x = list(FEATURES)
    quartiles = [F.percentile_approx(c, [0.25, 0.5, 0.75]).alias(f"{c}_quartiles") for c in x]
    whole = _moments(rows, by, F.count("*").alias("n"), *quartiles).where(F.col("n") >= MIN_GROUP)
    median = F.array(*[F.col(f"{c}_quartiles")[1] for c in x])
    spread = [F.pow((F.col(f"{c}_quartiles")[2] - F.col(f"{c}_quartiles")[0]) / 1.349, 2) for c in x]
    apart = F.array(*[spread[i] if i == j else F.lit(0.0) for i in range(len(x)) for j in range(len(x))])
    guesses = [(median, apart), (F.col("centre"), F.col("covariance")), (median, F.array(*[F.lit(0.0)] * len(x) ** 2))]
    guesses = [F.struct(F.lit(i).alias("start"), c.alias("centre"), v.alias("covariance")) for i, (c, v) in enumerate(guesses)]
    return whole.select(*by, F.inline(F.array(*guesses)))


def robust_groups(rows: DataFrame, by: list[str]) -> DataFrame:
    """Centre and inverse spread (``precision``) of each group of ``rows``, judged by its core."""
    each = [*by, "start"]
    groups = _inverted(_starts(rows, by), each)
    first = falling = True  # the first guesses are no covariances of a core, so the first step compares nothing
    while falling:
        near = _join_groups(rows, groups, by).where("centre is not null").withColumn("distance", _distance(list(FEATURES)))
        near = near.select(*each, *FEATURES, "distance")
        limits = near.groupBy(*each).agg(F.percentile_approx("distance", CORE_SHARE).alias("limit"))
        core = _join_groups(near, limits, each).where("distance <= limit")
        closer = _inverted(_moments(core, each), each)
        before = groups.select(*each, F.col("log_det").alias("before"))
        falls = _join_groups(closer, before, each).where(F.col("log_det") < F.col("before") - SETTLED)
        falling, first, groups = first or not falls.isEmpty(), False, closer
    best = groups.groupBy(*by).agg(F.min(F.struct("log_det", "start", "centre", "covariance")).alias("best"))
    return _inverted(best.select(*by, "best.*"), by, CORE_SCALE)


def judge_texts(docs: DataFrame, id_column: str = "doc_id", by: tuple[str, ...] = ("lang", "source")) -> DataFrame:
    """One row per text: its counts, ``base_failed``, ``kept`` and ``distance``.

    Texts that fail the base rules (NULL and empty ones among them) are not
    used to learn what is normal. Repeated rows are judged alike.
    """
    *wide, fine = by
    rows = materialize(text_statistics(docs, [id_column, *by]), "text-statistics")
    rows = rows.withColumn("base_failed", base_failed())
    large = rows.where(~F.col("base_failed")).groupBy(*by).agg(F.count("*").alias("n")).where(F.col("n") >= MIN_GROUP)
    rows = _join_groups(rows, large, by).withColumn("pooled", F.col("n").isNull()).drop("n")
    rows = rows.withColumn(fine, F.when(~F.col("pooled"), F.col(fine)))
    rows = rows.withColumns({c: F.expr(value) for c, (value, _) in FEATURES.items()})
    by = [*wide, fine, "pooled"]
    groups = robust_groups(rows.where(~F.col("base_failed")).select(*by, *FEATURES), by)
    judged = _join_groups(rows, groups, by)
    distance = F.when(~F.col("base_failed"), _distance(list(FEATURES)))
    return judged.withColumn("distance", distance).select(
        id_column, *COUNTS, "base_failed",
        (~F.col("base_failed") & F.coalesce(F.col("distance") <= MAX_DISTANCE, F.lit(True))).alias("kept"), "distance",
    )


def keep_good_texts(docs: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """The rows of ``docs`` whose text is not rejected, with all their columns."""
    rejected = judge_texts(docs, id_column).where("not kept").select(id_column).distinct()
    return docs.join(rejected, id_column, "left_anti")
