"""Counts that describe how a text is written."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from starloom.llm.bytescan import IS_SPACE, mix, slices, text_bytes, windows, words

SYMBOLS = b"#*$%&|<>"
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

_IS_SYMBOL = np.zeros(256, dtype=bool)
_IS_SYMBOL[list(SYMBOLS)] = True
# The first byte of every character that is not white space.
_IS_WORD_CHAR = ~IS_SPACE
_IS_WORD_CHAR[0x80:0xC0] = False


def _repeated_words(found, length: int = 3) -> np.ndarray:
    """For each text, how many words stand in a ``length``-word window that the text holds twice or more."""
    values, at = windows(found, length)
    with np.errstate(over="ignore"):
        values = mix(values + found.text[at].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    order = np.argsort(values, kind="stable")
    same = values[order][1:] == values[order][:-1]
    repeated = np.zeros(len(values), dtype=bool)
    repeated[order[1:][same]] = repeated[order[:-1][same]] = True
    covered = np.zeros(len(found.hashes), dtype=bool)
    for k in range(length):
        covered[at[repeated] + k] = True
    return np.bincount(found.text[covered], minlength=len(found.first) - 1)


def _repeated_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip(b" \t\r\x0b\x0c")]
    return len(lines) - len(set(lines))


def count_batch(texts: pa.Array) -> dict[str, np.ndarray]:
    """The counts of ``COUNTS`` for every text; all 0 for a NULL or empty one."""
    data, starts = text_bytes(texts)
    spans = list(zip(starts[:-1].tolist(), starts[1:].tolist()))
    symbol, char = _IS_SYMBOL[data], _IS_WORD_CHAR[data]
    found = words(texts)
    return {
        "n_words": np.diff(found.first),
        "word_chars": np.array([np.count_nonzero(char[a:b]) for a, b in spans], dtype=np.int64),
        "n_symbols": np.array([np.count_nonzero(symbol[a:b]) for a, b in spans], dtype=np.int64),
        "n_dup_lines": np.array([_repeated_lines(data[a:b].tobytes()) for a, b in spans], dtype=np.int64),
        "n_repeat_words": _repeated_words(found),
    }


def text_statistics(docs: DataFrame, keep: list[str], text: str = "text") -> DataFrame:
    """Columns ``keep`` of every row with the counts of its whole text.

    ``n_words``: runs free of space and 0x09-0x0D. ``word_chars``: their
    characters. ``n_symbols``: characters of ``SYMBOLS``. ``n_dup_lines``: lines
    holding a word and equal to an earlier line of the text.
    ``n_repeat_words``: words inside a three-word window found more than once.
    """
    rows = docs.select(*keep, docs[text].alias("_text"))
    schema = T.StructType([rows.schema[c] for c in keep] + [T.StructField(c, T.LongType()) for c in COUNTS])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "_text"):
            counts = count_batch(batch.column("_text"))
            yield pa.RecordBatch.from_arrays(
                [batch.column(c) for c in keep] + [pa.array(counts[c], pa.int64()) for c in COUNTS], [*keep, *COUNTS]
            )

    return rows.mapInArrow(count, schema)
