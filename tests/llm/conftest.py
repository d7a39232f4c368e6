"""Fixtures for tests of the corpus operators."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def documents(spark: SparkSession):
    """Build a documents table from texts; ids follow their order."""

    def build(texts: list[str | None], sources: list[str | None] | None = None) -> DataFrame:
        sources = sources or ["a"] * len(texts)
        rows = [(i, t, "en", s, len(t or "")) for i, (t, s) in enumerate(zip(texts, sources))]
        return spark.createDataFrame(rows, SCHEMA)

    return build


@pytest.fixture
def small_batches(spark: SparkSession):
    """Hand rows to Python a few at a time, so that groups reach over batches."""
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, "7")
    yield
    spark.conf.set(name, before)


@pytest.fixture(scope="session")
def tokenizers() -> str:
    return os.environ["TOKENIZER_DIR"]
