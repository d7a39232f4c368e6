"""Suffix arrays of byte strings by induced sorting, vectorised bucket by bucket."""

from __future__ import annotations

import numpy as np

from starloom.llm.bytescan import prefix_sums, slice_hashes


def _is_smaller(text: np.ndarray) -> np.ndarray:
    """Whether each suffix is smaller than the next one; the last one counts as smaller."""
    n = len(text)
    step = np.ones(n, dtype=np.int8)
    step[:-1] = np.sign(text[1:].astype(np.int16) - text[:-1])
    decided = np.where(step != 0, np.arange(n), n - 1)
    return step[np.minimum.accumulate(decided[::-1])[::-1]] > 0


def _by_byte(at: np.ndarray, text: np.ndarray) -> list[tuple[int, np.ndarray]]:
    """Positions grouped by their byte, in their given order."""
    values = text[at]
    order = np.argsort(values, kind="stable")
    values, at = values[order], at[order]
    cuts = [0, *(np.flatnonzero(values[1:] != values[:-1]) + 1).tolist(), len(values)]
    return [(int(values[a]), at[a:b]) for a, b in zip(cuts[:-1], cuts[1:]) if b > a]


def _induce(text: np.ndarray, smaller: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """Order all suffixes by the order of the leftmost smaller ones in ``seeds``."""
    larger_part: list[list[np.ndarray]] = [[] for _ in range(256)]
    seeded = dict(_by_byte(seeds, text))
    none = np.zeros(0, np.int64)

    def before(at: np.ndarray, kind: bool) -> np.ndarray:
        at = at[at > 0] - 1
        return at[smaller[at] == kind]

    # Larger suffixes, from the smallest byte up: each follows from the one that starts a byte later.
    for byte in range(256):
        done = 0
        while done < len(larger_part[byte]):
            found = before(larger_part[byte][done], False)
            done += 1
            for value, at in _by_byte(found, text):
                larger_part[value].append(at)
        for value, at in _by_byte(before(seeded.get(byte, none), False), text):
            larger_part[value].append(at)
    # Smaller suffixes, from the largest byte down, each part kept in falling order.
    order: list[np.ndarray] = []
    smaller_part: list[list[np.ndarray]] = [[] for _ in range(256)]
    smaller_part[int(text[-1])].append(np.array([len(text) - 1]))
    for byte in range(255, -1, -1):
        done = 0
        while done < len(smaller_part[byte]):
            found = before(smaller_part[byte][done], True)
            done += 1
            for value, at in _by_byte(found, text):
                smaller_part[value].append(at)
        large = np.concatenate(larger_part[byte])[::-1] if larger_part[byte] else none
        for value, at in _by_byte(before(large, True), text):
            smaller_part[value].append(at)
        order += [*smaller_part[byte], large]
    return np.concatenate(order)[::-1]


def suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Suffixes of ``text`` in the order of at least their first ``depth`` bytes.

    The last byte must be 0 and the only one of its value. Leftmost smaller
    suffixes are sorted first: inducing from them in any order sorts the
    substrings between them, whose names are then paired, and the pairs named
    again, until they cover ``depth`` bytes. Inducing once more gives the rest.
    """
    smaller = _is_smaller(text)
    leftmost = np.flatnonzero(smaller[1:] & ~smaller[:-1]) + 1
    if len(leftmost) < 2:
        return _induce(text, smaller, leftmost)
    index = np.full(len(text), -1)
    index[leftmost] = np.arange(len(leftmost))
    order = index[_induce(text, smaller, leftmost)]
    order = order[order >= 0]
    ends = np.minimum(np.append(leftmost[1:], len(text) - 1) + 1, len(text))
    content = slice_hashes(prefix_sums(text), leftmost, ends)
    names = np.empty(len(leftmost), np.int64)
    names[order] = np.cumsum(np.append(True, content[order][1:] != content[order][:-1]))
    covered = 1
    while 2 * covered < depth and names.max() < len(names):
        follower = np.zeros(len(names), np.int64)
        follower[:-covered] = names[covered:]
        names = np.unique(names * (len(names) + 1) + follower, return_inverse=True)[1] + 1
        covered *= 2
        if covered >= len(names):
            break
    return _induce(text, smaller, leftmost[np.argsort(names, kind="stable")])


def common_prefixes(text: np.ndarray, order: np.ndarray, length: int) -> np.ndarray:
    """Whether each position's suffix shares ``length`` bytes with its predecessor in ``order``, by position."""
    previous = np.full(len(text), len(text))
    previous[order[1:]] = order[:-1]
    at = np.flatnonzero(np.maximum(np.arange(len(text)), previous) + length <= len(text))
    sums = prefix_sums(text)
    shared = np.zeros(len(text), dtype=bool)
    shared[at] = slice_hashes(sums, at, at + length) == slice_hashes(sums, previous[at], previous[at] + length)
    return shared
