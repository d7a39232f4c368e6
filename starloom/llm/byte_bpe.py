"""Byte-level BPE encoding and decoding with a local rank file.

``encode`` gives each text's token ids packed as little-endian unsigned 32-bit
integers, the layout of token files; ``decode`` gives back the exact bytes.
Special tokens are never produced: their strings are ordinary text.

NULL and empty texts have no tokens. Very long texts are cut where the split
pattern always ends a match, so memory stays bounded and ids do not change.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column
from pyspark.sql import functions as F

# How texts are split before byte pairs are merged; part of the rank files' definition.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

LONG_TEXT = 100_000
_LONG_SPACE = re.compile(r"[\t-\r \x85\xa0  -     　]{10000,}")
_SINGLE_SPACE = re.compile(r"(?<=\S) (?=\S)")


def read_ranks(path: str) -> bytes:
    """Content of a rank file, small enough to travel with the tasks."""
    with open(path, "rb") as f:
        return f.read()


@lru_cache(maxsize=4)
def encoding(ranks: bytes, pattern: str = SPLIT_PATTERN) -> tiktoken.Encoding:
    merges = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=merges, special_tokens={})


def _cut(text: str) -> Iterator[str]:
    """Cut before single spaces between visible characters: a match always starts there."""
    start = 0
    while len(text) - start > LONG_TEXT:
        space = _SINGLE_SPACE.search(text, start + LONG_TEXT)
        if not space:
            break
        yield text[start : space.start()]
        start = space.start()
    yield text[start:]


def encode_text(enc: tiktoken.Encoding, text: str) -> np.ndarray:
    """Token ids of one text as unsigned 32-bit integers."""
    if len(text) <= LONG_TEXT:
        return enc.encode_to_numpy(text, disallowed_special=())
    found, start = [], 0
    for run in _LONG_SPACE.finditer(text):
        # Such a run is one match, less its last character if more text follows.
        end = run.end() - (run.end() < len(text))
        found += [enc.encode_to_numpy(part, disallowed_special=()) for part in _cut(text[start : run.start()])]
        found.append(np.array(enc._encode_single_piece(text[run.start() : end]), dtype=np.uint32))
        start = end
    found += [enc.encode_to_numpy(part, disallowed_special=()) for part in _cut(text[start:])]
    return np.concatenate(found).astype(np.uint32)


def encode(text: Column, ranks: bytes, pattern: str = SPLIT_PATTERN) -> Column:
    """Packed token ids of a text column."""

    @F.arrow_udf("binary")
    def packed(texts: pa.Array) -> pa.Array:
        enc = encoding(ranks, pattern)
        return pa.array((encode_text(enc, t.as_py() or "").astype("<u4").tobytes() for t in texts), pa.binary())

    # Spark repeats deterministic functions wherever their result is used; encoding is worth doing once.
    return packed.asNondeterministic()(text)


def decode(tokens: Column, ranks: bytes, pattern: str = SPLIT_PATTERN) -> Column:
    """Bytes that a column of packed token ids stands for; not always valid UTF-8 for cut token lists."""

    @F.arrow_udf("binary")
    def unpacked(packed: pa.Array) -> pa.Array:
        enc = encoding(ranks, pattern)
        return pa.array(
            (enc.decode_bytes(np.frombuffer(p.as_py() or b"", dtype="<u4").tolist()) for p in packed), pa.binary()
        )

    return unpacked(tokens)
