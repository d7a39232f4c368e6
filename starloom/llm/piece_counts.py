"""Count the tokens a unigram tokenizer would make, without making them.

Words are runs free of space and 0x09-0x0D, each with a word mark in front. For
every word, an Aho-Corasick automaton lists the vocabulary pieces ending at each
character; a Viterbi pass keeps the best score and its number of pieces. Ties
follow the tokenizer: of equal scores the longer last piece wins. A character
without a piece of its own is unknown; a run of unknown characters is one token.
"""

from __future__ import annotations

import re
from functools import lru_cache

import ahocorasick
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_MARK = "▁"
UNKNOWN_PENALTY = 10.0
_WORD = re.compile(r"[^\x20\x09-\x0D]+")
_CACHED_WORDS = 500_000
_CACHED_LENGTH = 64

Vocabulary = tuple[tuple[str, float], ...]


def read_vocabulary(path: str) -> Vocabulary:
    """Ordinary pieces of a model file with their scores."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    ids = range(model.get_piece_size())
    special = (model.is_control, model.is_unknown, model.is_unused, model.is_byte)
    return tuple((model.id_to_piece(i), model.get_score(i)) for i in ids if not any(f(i) for f in special))


class PieceCounter(dict):
    """Number of tokens by word; short words are remembered, up to a fixed number of them."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        super().__init__()
        self.automaton = ahocorasick.Automaton()
        for piece, score in vocabulary:
            self.automaton.add_word(piece, (len(piece), score))
        self.automaton.make_automaton()
        self.unknown = min(score for _, score in vocabulary) - UNKNOWN_PENALTY

    def __missing__(self, word: str) -> int:
        count = self.count_word(WORD_MARK + word)
        if len(word) <= _CACHED_LENGTH:
            if len(self) >= _CACHED_WORDS:
                self.clear()
            self[word] = count
        return count

    def count_word(self, word: str) -> int:
        size = len(word)
        scores: list[float | None] = [0.0] + [None] * size
        counts = [0] * (size + 1)
        unknown = [False] * (size + 1)
        matches = self.automaton.iter(word)
        match = next(matches, None)
        for end in range(1, size + 1):
            best, count, single = None, 0, False
            # For one end the automaton lists longer pieces first, so only a higher score replaces them.
            while match and match[0] == end - 1:
                length, score = match[1]
                score += scores[end - length]
                if best is None or score > best:
                    best, count = score, counts[end - length] + 1
                single |= length == 1
                match = next(matches, None)
            if not single and (best is None or scores[end - 1] + self.unknown > best):
                best, count = scores[end - 1] + self.unknown, counts[end - 1] + (not unknown[end - 1])
                unknown[end] = True
            scores[end], counts[end] = best, count
        return counts[size]

    def count_text(self, text: str) -> int:
        return sum(self[word.group()] for word in _WORD.finditer(text))


@lru_cache(maxsize=2)
def _counter(vocabulary: Vocabulary) -> PieceCounter:
    return PieceCounter(vocabulary)


def count_pieces(text: Column, vocabulary: Vocabulary) -> Column:
    """Number of tokens of every text; 0 for NULL, empty and blank ones."""

    @F.arrow_udf("bigint")
    def counted(texts: pa.Array) -> pa.Array:
        counter = _counter(vocabulary)
        return pa.array((counter.count_text(t.as_py() or "") for t in texts), pa.int64())

    return counted(text)
