"""Remove every passage that an earlier text, or an earlier place in the same text, already holds.

A byte goes when a string of ``length`` bytes around it also starts earlier:
at a smaller id, or further left in the same text. Strings are compared exactly
and judged on the input, overlaps included.

1. Every string of that length is filed under an anchor: the smallest hash among
   its 32-byte pieces. Equal strings have equal anchors, and neighbouring strings
   mostly share theirs, so a text needs about one row per 35 bytes.
2. Where all strings of an anchor recur together, the later ones go at once.
   Anchors with differing surroundings are gathered in shards of bounded size.
3. Each shard sorts its passages with an induced suffix array; common prefixes of
   neighbours in that order show which strings recur.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.bytescan import mix, prefix_sums, slice_hashes, slices, text_bytes
from starloom.llm.grouped_scan import in_blocks, map_groups
from starloom.llm.storage import materialize
from starloom.llm.suffix_arrays import common_prefixes, suffix_array

ANCHOR = 32
SHARD_BYTES = 2_000_000
_SLAB = 1 << 20
# A run of strings is one number: where the first one starts, and how many there are.
_RUN = 1 << 10
# Stands for the content of runs already known to repeat an earlier one.
_KNOWN_COPY = 0


def anchors(data: np.ndarray, starts: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Runs of neighbouring strings with one anchor: anchor hash, content hash, text index, first start, and count."""
    found: list[tuple[np.ndarray, ...]] = []
    sizes = np.diff(starts)
    for a in range(0, len(data), _SLAB):
        part = data[a : a + _SLAB + length - 1]
        n = len(part) - length + 1
        if n <= 0:
            break
        inside = np.zeros(n + 1, np.int8)
        texts = np.arange(np.searchsorted(starts, a, side="right") - 1, np.searchsorted(starts, a + n))
        texts = texts[sizes[texts] >= length]
        np.add.at(inside, np.clip(starts[texts] - a, 0, n), 1)
        np.add.at(inside, np.clip(starts[texts + 1] - length + 1 - a, 0, n), -1)
        at = np.flatnonzero(np.cumsum(inside[:-1]))
        if not len(at):
            continue
        sums = prefix_sums(part)
        pieces = np.arange(len(part) - ANCHOR + 1)
        hashes = slice_hashes(sums, pieces, pieces + ANCHOR)
        # Of equal hashes the leftmost piece is the anchor.
        position = np.uint64(2 * _SLAB - 1)
        least = (hashes & ~position) | pieces.astype(np.uint64)
        span, width = length - ANCHOR + 1, 1
        while 2 * width <= span:
            least = np.minimum(least[:-width], least[width:])
            width *= 2
        least = np.minimum(least[: len(least) - (span - width)], least[span - width :])
        anchor = (least[at] & position).astype(np.int64)
        text = np.searchsorted(starts, at + a, side="right") - 1
        new = np.append(True, (anchor[1:] != anchor[:-1]) | (at[1:] != at[:-1] + 1) | (text[1:] != text[:-1]))
        first = np.flatnonzero(new)
        last = np.append(first[1:], len(at)) - 1
        content = slice_hashes(sums, at[first], at[last] + length)
        found.append((hashes[anchor[first]], content, text[first], at[first] + a - starts[text[first]], last - first + 1))
    if not found:
        return tuple(np.zeros(0, t) for t in (np.uint64, np.uint64, np.int64, np.int64, np.int64))
    return tuple(np.concatenate(c) for c in zip(*found))


def _anchor_rows(texts: DataFrame, length: int) -> DataFrame:
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            data, starts = text_bytes(batch.column("text"))
            anchor, content, text, start, count = anchors(data, starts, length)
            ids, run = batch.column("id").to_numpy()[text], start * _RUN + count
            # Copies of an earlier run at hand need no search; dealt by place, they spare the tasks of frequent anchors.
            order = np.lexsort((run, ids, content))
            same = content[order][1:] == content[order][:-1]
            copies = order[1:][same & (ids[order][1:] == ids[order][:-1]) & (run[order][1:] == run[order][:-1])]
            copies = np.setdiff1d(order[1:][same], copies)
            with np.errstate(over="ignore"):
                anchor[copies] = mix(mix(ids[copies].astype(np.uint64)) + run[copies].astype(np.uint64))
            content[copies] = _KNOWN_COPY
            columns = [pa.array(anchor.view(np.int64)), pa.array(content.view(np.int64)), pa.array(ids), pa.array(run)]
            yield pa.RecordBatch.from_arrays(columns, ["anchor", "content", "id", "run"])

    return texts.mapInArrow(scan, "anchor long, content long, id long, run long")


def _recurring(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From rows sorted by anchor, content, id and run: later copies (``copy``), and the first run of each content where an anchor has several."""
    held: pa.RecordBatch | None = None
    several = False
    last = (None,) * 4
    for batch in batches:
        if not batch.num_rows:
            continue
        # A row that repeats an id brings the same runs again; they are no copies of themselves.
        pairs = zip((c.to_numpy() for c in batch.columns), last)
        again = np.logical_and.reduce([np.append(c[0] == before, c[1:] == c[:-1]) for c, before in pairs])
        batch = batch.filter(pa.array(~again))
        if not batch.num_rows:
            continue
        goes_on = batch.column(0)[0].as_py() == last[0]
        same_first = goes_on and batch.column(1)[0].as_py() == last[1]
        anchor, content = batch.column(0).to_numpy(), batch.column(1).to_numpy()
        new_anchor = np.append(not goes_on, anchor[1:] != anchor[:-1])
        copy = ~new_anchor & np.append(same_first, content[1:] == content[:-1]) | (content == _KNOWN_COPY)
        # Contents by anchor; one that began in an earlier batch counts its held or written runs.
        group = np.cumsum(new_anchor) - (0 if goes_on else 1)
        contents = np.bincount(group[~copy], minlength=group[-1] + 1)
        if goes_on:
            contents[0] += 1 + several
        wanted = copy | (contents[group] > 1)
        if held is not None and goes_on and contents[0] > 1 and not several:
            yield pa.RecordBatch.from_arrays([*held.columns, pa.array([False])], ["anchor", "content", "id", "run", "copy"])
        kept = batch.filter(pa.array(wanted))
        yield pa.RecordBatch.from_arrays([*kept.columns, pa.array(copy[wanted])], ["anchor", "content", "id", "run", "copy"])
        several = bool(contents[group[-1]] > 1)
        if not (goes_on and group[-1] == 0):
            held = batch.slice(int(np.flatnonzero(new_anchor)[-1]), 1)
        last = tuple(c[-1].as_py() for c in batch.columns)


def _passages(length: int):
    """Bytes of the requested runs of every text."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", 2 << 20):
            data, starts = text_bytes(batch.column("text"))
            asked = batch.column("asked").flatten()
            counts = np.diff(batch.column("asked").offsets.to_numpy())
            owner = np.repeat(np.arange(len(counts)), counts)
            run = asked.field("run").to_numpy()
            a = starts[owner] + run // _RUN
            b = a + run % _RUN + length - 1
            raw = data.tobytes()
            cuts = pa.array([raw[x:y] for x, y in zip(a.tolist(), b.tolist())], pa.binary())
            columns = [asked.field("shard"), asked.field("block"), batch.column("id").take(pa.array(owner)), asked.field("run"), cuts]
            yield pa.RecordBatch.from_arrays(columns, ["shard", "block", "id", "run", "passage"])

    return cut


def _later_copies(length: int):
    """Strings of a shard that also start earlier, as runs."""

    def work(group: pa.Table) -> list[np.ndarray]:
        ids, runs = group.column("id").to_numpy(), group.column("run").to_numpy()
        order = np.lexsort((runs, ids))
        # Rows that repeat an id hand in each passage again.
        order = order[np.append(True, (np.diff(ids[order]) != 0) | (np.diff(runs[order]) != 0))]
        passages = group.column("passage").to_pylist()
        text = np.frombuffer(b"".join(passages[i] for i in order), dtype=np.uint8)
        # 0 ends the suffix array's input; 255 never occurs in UTF-8.
        text = np.append(np.where(text == 0, np.uint8(255), text), np.uint8(0))
        ids, first, count = ids[order], runs[order] // _RUN, runs[order] % _RUN
        begins = np.concatenate([[0], np.cumsum(count + length - 1)])[:-1]
        owner = np.repeat(np.arange(len(ids)), count)
        offset = np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count)
        starts = np.zeros(len(text), dtype=bool)
        starts[begins[owner] + offset] = True

        sorted_suffixes = suffix_array(text, length)
        shared = common_prefixes(text, sorted_suffixes, length)[sorted_suffixes]
        family = np.cumsum(~shared)[starts[sorted_suffixes]]
        at = sorted_suffixes[starts[sorted_suffixes]]
        # Passages stand in the order of their texts, so the leftmost string of a family is the earliest.
        earliest = np.full(family[-1] + 1, len(text))
        np.minimum.at(earliest, family, at)
        later = np.zeros(len(text), dtype=bool)
        later[at[at > earliest[family]]] = True
        later = later[begins[owner] + offset]

        new = later & ~np.append(False, later[:-1] & (owner[1:] == owner[:-1]))
        start = np.flatnonzero(new)
        size = np.add.reduceat(later, start, dtype=np.int64) if len(start) else start
        return [ids[owner[start]], (first[owner[start]] + offset[start]) * _RUN + size]

    return work


def _without(length: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            kept, spans = [], []
            data, starts = text_bytes(batch.column("text"))
            runs = batch.column("runs").to_pylist()
            for a, b, own in zip(starts[:-1].tolist(), starts[1:].tolist(), runs):
                if not own:
                    kept.append(data[a:b].tobytes())
                    spans.append([])
                    continue
                own = np.sort(np.array(own))
                begin, end = own // _RUN, own // _RUN + own % _RUN + length - 1
                reach = np.maximum.accumulate(end)
                new = np.append(True, begin[1:] > reach[:-1])
                begin, end = begin[new], reach[np.append(np.flatnonzero(new)[1:] - 1, len(own) - 1)]
                text = data[a:b]
                edges = zip([0, *end.tolist()], [*begin.tolist(), b - a])
                kept.append(b"".join(text[x:y].tobytes() for x, y in edges))
                spans.append([{"start": x, "end": y} for x, y in zip(begin.tolist(), end.tolist())])
            kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
            columns = [batch.column("id"), pa.array(kept, pa.binary()), pa.array(spans, kind)]
            yield pa.RecordBatch.from_arrays(columns, ["id", "kept", "removed"])

    return cut


def remove_repeated_passages(docs: DataFrame, id_column: str = "doc_id", text: str = "text", length: int = 100) -> DataFrame:
    """Id, ``kept`` bytes and ``removed`` spans (start, end) of every row.

    NULL and empty texts keep nothing and lose nothing. Ids are integers; rows
    that repeat an id are taken for the same text.
    """
    rows = docs.select(docs[id_column].cast("long").alias("id"), docs[text].alias("text"))
    order = ["anchor", "content", "id", "run"]
    sorted_rows = _anchor_rows(rows, length).repartition("anchor").sortWithinPartitions(*order)
    kinds = ", ".join(f"{c} long" for c in order)
    found = materialize(sorted_rows.mapInArrow(_recurring, f"{kinds}, copy boolean"), "anchors")

    # Anchors with several contents share shards; a shard that one of them fills is split.
    unclear = found.where("not copy").withColumn("size", F.col("run") % _RUN + length - 1)
    total = unclear.agg(F.sum("size")).first()[0] or 0
    shard = F.pmod(F.xxhash64("anchor"), F.lit(max(1, -(-total // SHARD_BYTES))))
    unclear = in_blocks(unclear.withColumn("shard", shard), "shard", "content", "size", 4 * SHARD_BYTES)
    asked = unclear.groupBy("id").agg(F.collect_list(F.struct("shard", "block", "run")).alias("asked"))
    passages = rows.join(asked, "id").mapInArrow(_passages(length), "shard long, block long, id long, run long, passage binary")
    later = map_groups(passages, ["shard", "block"], _later_copies(length), ["id", "run"])

    runs = found.where("copy").select("id", "run").unionByName(later).groupBy("id").agg(F.collect_set("run").alias("runs"))
    result = rows.join(runs, "id", "left").mapInArrow(
        _without(length), "id long, kept binary, removed array<struct<start:long,end:long>>"
    )
    return result.withColumnRenamed("id", id_column)
