"""Find texts whose sets of word n-grams are nearly the same, exactly.

Two sets of sizes x and y whose Jaccard similarity reaches the threshold differ
in at most (x + y)(1 - t)/(1 + t) elements. The hash universe is therefore cut
into segments, more than that many: by the pigeonhole principle two similar sets
agree entirely in one of them. Where a size band holds so many texts that
chance agreements would cost more, some segments are also indexed with each one
element left out; such a segment tolerates one difference and counts twice, so
fewer and larger segments are enough. ``plan_band`` weighs both costs.

Texts that share a segment are compared by parity sketches, which never
overstate a difference, then grouped, and inside the groups the full sets are
compared. No candidate is dropped. Equal sets count as one throughout, and only
links that connect texts are written, never all pairs of a group.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.bytescan import mix, slices, windows, words
from starloom.llm.components import connected_components
from starloom.llm.grouped_scan import in_blocks, map_groups, spanning_links
from starloom.llm.storage import materialize

BAND_GROWTH = 1.4
# Elements of the sets compared in one group; larger groups are split.
GROUP_SHINGLES = 4_000_000
GROUP_SKETCHES = 200_000


def shingle_sets(texts: pa.Array, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct ``length``-word shingles of every text, end to end, and where each text's begin.

    A text with fewer words has its whole sequence as its only shingle.
    """
    found = words(texts, lower=True)
    values, at = windows(found, length)
    owner = found.text[at]
    count = np.diff(found.first)
    for n in range(1, length):
        short = np.flatnonzero(count == n)
        if len(short):
            whole, start = windows(found, n)
            pick = np.isin(start, found.first[short])
            values = np.concatenate([values, whole[pick]])
            owner = np.concatenate([owner, found.text[start[pick]]])
    order = np.lexsort((values, owner))
    values, owner = values[order], owner[order]
    new = np.ones(len(values), dtype=bool)
    new[1:] = (values[1:] != values[:-1]) | (owner[1:] != owner[:-1])
    values, owner = values[new], owner[new]
    return values, np.searchsorted(owner, np.arange(len(count) + 1))


def _sums(values: np.ndarray) -> np.ndarray:
    """Running sums; the difference of two is a hash of the set between them."""
    sums = np.zeros(len(values) + 1, np.uint64)
    with np.errstate(over="ignore"):
        np.cumsum(mix(values ^ np.uint64(0x5851F42D4C957F2D)), dtype=np.uint64, out=sums[1:])
    return sums


def set_ids(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """A 64-bit id of each set; equal sets have equal ids."""
    sums = _sums(values)
    with np.errstate(over="ignore"):
        return mix(sums[first[1:]] - sums[first[:-1]] + np.diff(first).astype(np.uint64)).view(np.int64)


def sketches(values: np.ndarray, first: np.ndarray) -> list[bytes]:
    """Parity of the number of elements in each of 2**k cells, k growing with the set."""
    sizes = np.diff(first)
    bits = 1 << np.maximum(6, np.ceil(np.log2(np.maximum(sizes, 1))).astype(np.int64))
    offset = np.concatenate([[0], np.cumsum(bits)])
    cell = (values & (np.repeat(bits, sizes) - 1).astype(np.uint64)).astype(np.int64) + np.repeat(offset[:-1], sizes)
    odd = np.packbits((np.bincount(cell, minlength=offset[-1]) & 1).astype(np.uint8), bitorder="little").tobytes()
    return [odd[a // 8 : b // 8] for a, b in zip(offset[:-1].tolist(), offset[1:].tolist())]


def most_different(x: int | np.ndarray, y: int | np.ndarray, percent: int) -> int | np.ndarray:
    """How many elements similar sets of these sizes may differ in."""
    return (x + y) * (100 - percent) // (100 + percent)


@lru_cache
def band_starts() -> np.ndarray:
    starts = [1]
    while starts[-1] < 1 << 40:
        starts.append(int(starts[-1] * BAND_GROWTH) + 1)
    return np.array(starts)


def plan_band(largest: int, texts: int, percent: int) -> tuple[int, int]:
    """Number of segments that tolerate one difference, and of exact ones, for sets of up to ``largest`` elements.

    A row of the index costs 1. Comparing two texts that agree by chance costs a
    tenth. They agree when neither has an element of its own in a segment; a
    quarter of each text may be boilerplate that both share.
    """
    needed = most_different(largest, largest, percent) + 1

    def cost(loose: int) -> float:
        exact = needed - 2 * loose
        size = largest / (exact + loose)
        empty = math.exp(-0.75 * size)
        chance = exact * empty**2 + loose * (empty * (1 + 0.75 * size)) ** 2
        return exact + loose * (1 + size) + 0.1 * texts / 2 * chance

    steps = sorted({needed // 2 * k // 16 for k in range(17)})
    loose = min(steps, key=cost)
    return loose, needed - 2 * loose


def _keys(values, first, nodes, sums, band: int, plan: tuple[int, int], percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Index keys of the given sets in one band, with the id of the set each belongs to."""
    sizes = np.diff(first)
    loose, exact = plan
    segments = loose + exact
    largest = band_starts()[band + 1] - 1
    # A text needs segments only for the differences it can have itself, and all use the same first ones.
    needed = most_different(sizes, np.minimum(largest, sizes * 100 // percent), percent) + 1
    used = np.where(needed <= 2 * loose, -(-needed // 2), needed - loose)
    with np.errstate(over="ignore"):
        owner = np.repeat(np.arange(len(sizes)), sizes)
        segment = (((values >> np.uint64(32)) * np.uint64(segments)) >> np.uint64(32)).astype(np.int64)
        counts = np.bincount(owner * segments + segment, minlength=len(sizes) * segments)
        ends = np.concatenate([[0], np.cumsum(counts)])
        subset = (sums[ends[1:]] - sums[ends[:-1]]).reshape(len(sizes), segments)
        salt = mix(np.arange(segments, dtype=np.uint64) + np.uint64(band << 32))
        row, column = np.nonzero(np.arange(segments) < used[:, None])
        keys, ids = [mix(subset[row, column] + salt[column])], [nodes[row]]
        if loose:
            one = np.flatnonzero((segment < loose) & (segment < used[owner]))
            without = subset[owner[one], segment[one]] - (sums[one + 1] - sums[one])
            keys.append(mix(without + salt[segment[one]]))
            ids.append(nodes[owner[one]])
    return np.concatenate(keys).view(np.int64), np.concatenate(ids)


def _index(docs: DataFrame, length: int, percent: int, plans: dict[int, tuple[int, int]]) -> DataFrame:
    """(key, node) of every set; two similar sets share a key."""

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        starts = band_starts()
        for batch in slices(batches, "text", 4 << 20):
            values, first = shingle_sets(batch.column("text"), length)
            nodes, sizes = set_ids(values, first), np.diff(first)
            fresh = np.zeros(len(nodes), dtype=bool)
            fresh[np.unique(nodes, return_index=True)[1]] = True
            fresh &= np.array([n not in seen for n in nodes.tolist()], dtype=bool)
            seen.update(nodes[fresh].tolist())
            own = np.searchsorted(starts, sizes, side="right") - 1
            partner = np.searchsorted(starts, sizes * 100 // percent, side="right") - 1
            for band in np.unique(np.concatenate([own, partner])).tolist():
                if band not in plans:
                    continue
                pick = np.flatnonzero(fresh & (own <= band) & (partner >= band) & (sizes > 0))
                for some in np.array_split(pick, max(1, int(sizes[pick].sum()) // 1_000_000)):
                    if len(some):
                        part = np.concatenate([values[first[i] : first[i + 1]] for i in some])
                        ends = np.concatenate([[0], np.cumsum(sizes[some])])
                        keys, ids = _keys(part, ends, nodes[some], _sums(part), band, plans[band], percent)
                        yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(ids)], ["key", "node"])

    return docs.select("text").mapInArrow(index, "key long, node long")


def _shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keys that several sets have, from rows sorted by key and node.

    A bucket that lies within one batch is named by its members, so that
    buckets with the same members become one. Of a longer one, only the first
    member is held back until a second one appears.
    """
    last_key = last_node = None
    several = False
    with np.errstate(over="ignore"):
        for batch in batches:
            key, node = (batch.column(i).to_numpy() for i in (0, 1))
            new = np.ones(len(key), dtype=bool)
            new[1:] = (key[1:] != key[:-1]) | (node[1:] != node[:-1])
            if last_key is not None and len(key):
                new[0] = key[0] != last_key or node[0] != last_node
            key, node = key[new], node[new]
            if not len(key):
                continue
            goes_on = key[0] == last_key
            if goes_on and not several:
                key, node = np.concatenate([[last_key], key]), np.concatenate([[last_node], node])
            starts = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]]))
            sizes = np.diff(np.concatenate([starts, [len(key)]]))
            names = mix(np.add.reduceat(mix(node.view(np.uint64)), starts)).view(np.int64)
            if goes_on:
                names[0] = key[0]
            names[-1] = key[-1]
            wanted = sizes > 1
            wanted[0] |= goes_on and several
            keep = np.repeat(wanted, sizes)
            several = bool(wanted[-1])
            last_key, last_node = key[-1], node[-1]
            yield pa.RecordBatch.from_arrays([pa.array(np.repeat(names, sizes)[keep]), pa.array(node[keep])], ["bucket", "node"])


def _sketch_links(percent: int):
    def work(group: pa.Table) -> list[np.ndarray]:
        nodes, sizes = group.column("node").to_numpy(), group.column("n_shingles").to_numpy()
        order = np.argsort(sizes, kind="stable")
        nodes, sizes = nodes[order], sizes[order]
        raw = group.column("sketch").to_pylist()
        raw = [np.frombuffer(raw[i], dtype=np.uint64) for i in order]
        width = min(map(len, raw))
        # Halves of a sketch add up to the sketch with half as many cells.
        folded = np.stack([np.bitwise_xor.reduce(r.reshape(-1, width), axis=0) for r in raw])

        def linked(item: int, others: np.ndarray) -> np.ndarray:
            apart = np.bitwise_count(folded[others] ^ folded[item]).sum(axis=1)
            return (apart <= most_different(sizes[others], sizes[item], percent)) & (
                np.minimum(sizes[others], sizes[item]) * 100 >= np.maximum(sizes[others], sizes[item]) * percent
            )

        a, b = spanning_links(len(nodes), linked)
        return [nodes[a], nodes[b]] if a else [nodes[:0], nodes[:0]]

    return work


def _set_links(length: int, percent: int):
    def work(group: pa.Table) -> list[np.ndarray]:
        nodes = group.column("node").to_numpy()
        sets = [np.frombuffer(s, dtype=np.uint64) for s in group.column("shingles").to_pylist()]
        sizes = np.array([len(s) for s in sets])
        first = np.concatenate([[0], np.cumsum(sizes)])
        distinct, elements = np.unique(np.concatenate(sets), return_inverse=True)
        present = np.zeros(len(distinct), dtype=bool)

        def linked(item: int, others: np.ndarray) -> np.ndarray:
            possible = np.minimum(sizes[others], sizes[item]) * 100 >= np.maximum(sizes[others], sizes[item]) * percent
            near = others[possible]
            own = elements[first[item] : first[item + 1]]
            present[own] = True
            if len(near) > len(sets) // 2:
                counts = np.concatenate([[0], np.cumsum(present[elements])])
                common = counts[first[near + 1]] - counts[first[near]]
            else:
                common = np.array([np.count_nonzero(present[elements[first[i] : first[i + 1]]]) for i in near], dtype=np.int64)
            present[own] = False
            out = np.zeros(len(others), dtype=bool)
            out[possible] = 100 * common >= percent * (sizes[near] + sizes[item] - common)
            return out

        a, b = spanning_links(len(nodes), linked)
        return [nodes[a], nodes[b]] if a else [nodes[:0], nodes[:0]]

    return work


def _profiles(docs: DataFrame, length: int) -> DataFrame:
    kind = docs.schema["id"].dataType.simpleString()

    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            values, first = shingle_sets(batch.column("text"), length)
            sizes = np.diff(first)
            nodes = pa.array(set_ids(values, first), mask=sizes == 0)
            columns = [batch.column("id"), pa.array(sizes), nodes, pa.array(sketches(values, first), pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["id", "n_shingles", "node", "sketch"])

    return docs.mapInArrow(profile, f"id {kind}, n_shingles long, node long, sketch binary")


def _sets(docs: DataFrame, length: int) -> DataFrame:
    """Node and full set of every row of ``docs`` (cluster, block, text)."""

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            values, first = shingle_sets(batch.column("text"), length)
            packed = [values[a:b].tobytes() for a, b in zip(first[:-1].tolist(), first[1:].tolist())]
            columns = [batch.column("cluster"), batch.column("block"), pa.array(set_ids(values, first)), pa.array(packed, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["cluster", "block", "node", "shingles"])

    rows = docs.select("cluster", "block", "text")
    return rows.mapInArrow(gather, "cluster long, block long, node long, shingles binary")


def similar_texts(docs: DataFrame, id_column: str = "doc_id", text: str = "text", length: int = 5, percent: int = 80) -> DataFrame:
    """Id, ``n_shingles`` and ``component_id`` of every row of ``docs``.

    Words are runs free of space and 0x09-0x0D, with A-Z lower-cased. Rows link
    when 100 * shared shingles >= ``percent`` * all their shingles;
    ``component_id`` is the smallest id reachable by links. NULL, empty and blank
    texts have no shingles and stand alone. Rows that repeat an id are one row
    of the result for each.
    """
    rows = docs.select(docs[id_column].alias("id"), docs[text].alias("text"))
    profiles = materialize(_profiles(rows, length), "shingle-profiles")
    distinct = profiles.where("node is not null").groupBy("node").agg(
        F.min("id").alias("id"), F.first("n_shingles").alias("n_shingles"), F.first("sketch").alias("sketch")
    )
    distinct = materialize(distinct, "shingle-sets")

    # One count for each size band: a few dozen values, however many texts there are.
    starts = band_starts()
    band = F.floor(F.log("n_shingles") / math.log(BAND_GROWTH) * 4)
    histogram = distinct.groupBy(band.alias("b")).agg(F.max("n_shingles").alias("size"), F.count("*").alias("n")).collect()
    plans: dict[int, tuple[int, int]] = {}
    texts: dict[int, int] = {}
    for r in histogram:
        own = int(np.searchsorted(starts, r["size"], side="right")) - 1
        for b in (own - 1, own, own + 1):
            texts[b] = texts.get(b, 0) + r["n"]
    for b, n in texts.items():
        largest = int(starts[b + 1]) - 1 if b >= 0 else 0
        if b >= 0 and most_different(largest, largest, percent):
            plans[b] = plan_band(largest, n, percent)

    keys = _index(rows, length, percent, plans).repartition("key").sortWithinPartitions("key", "node")
    buckets = materialize(keys.mapInArrow(_shared, "bucket long, node long").distinct(), "shingle-buckets")
    members = in_blocks(buckets.withColumn("one", F.lit(1)), "bucket", "node", "one", GROUP_SKETCHES).drop("one")
    members = members.join(distinct.select("node", "n_shingles", "sketch"), "node")
    near = map_groups(members, ["bucket", "block"], _sketch_links(percent), ["a", "b"])
    clusters = connected_components(near)

    clusters = clusters.select("node", F.col("root").alias("cluster")).unionByName(
        clusters.select(F.col("root").alias("node"), F.col("root").alias("cluster")).distinct()
    )
    wanted = distinct.select("node", "id", "n_shingles").join(clusters, "node")
    wanted = in_blocks(wanted, "cluster", "node", "n_shingles", GROUP_SHINGLES).select("id", "cluster", "block")
    sets = _sets(rows.join(wanted, "id"), length)
    links = map_groups(sets, ["cluster", "block"], _set_links(length, percent), ["a", "b"])
    classes = connected_components(links)

    of_set = distinct.select("node", "id").join(classes, "node", "left").withColumn("root", F.coalesce("root", "node"))
    smallest = of_set.groupBy("root").agg(F.min("id").alias("component_id"))
    of_set = of_set.join(smallest, "root").select("node", "component_id")
    return profiles.drop("sketch").join(of_set, "node", "left").select(
        F.col("id").alias(id_column), "n_shingles", F.coalesce("component_id", "id").alias("component_id")
    )
