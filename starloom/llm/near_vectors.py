"""Link vectors of nearly the same direction, with one small-world graph per shard.

Rows are dealt into shards by a hash of their id. One task builds the graph of
a shard, then every vector streams past it as a query, so all pairs of shards
meet. Before answering, each graph is audited with queries that only just link
with one of its vectors. No two of these vectors link, so a large group counts
no more than a pair does. The search beam is widened until the queries find
enough of their true links on average. Every reported link is verified in double
precision.

Only counts, and links that connect vectors not connected yet, are written; the
pairs inside a group of near copies never are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.components import connected_components
from starloom.llm.small_world import SmallWorld
from starloom.llm.storage import materialize

MIN_SHARDS = 8
# Components of all vectors in a shard: 100 MB in double precision, however long the vectors are.
SHARD_VALUES = 12_800_000
START_BEAM = 16
AUDITED = 256
MIN_RECALL = 0.98


def _barely_linked(vectors: np.ndarray, least: float) -> np.ndarray:
    """Up to ``AUDITED`` queries, each turned away from another vector until the two only just link."""
    rng = np.random.default_rng(0)
    apart = np.zeros((min(AUDITED, len(vectors)), vectors.shape[1]))
    n = 0
    for i in rng.permutation(len(vectors)):
        if n == len(apart):
            break
        if not (apart[:n] @ vectors[i] >= least).any():
            apart[n] = vectors[i]
            n += 1
    apart = apart[:n]
    aside = rng.normal(size=apart.shape)
    aside -= np.einsum("ij,ij->i", aside, apart)[:, None] * apart
    aside /= np.maximum(np.linalg.norm(aside, axis=1), 1e-300)[:, None]
    cosine = least + (1 - least) / 100
    turned = cosine * apart + np.sqrt(1 - cosine**2) * aside
    return turned / np.linalg.norm(turned, axis=1)[:, None]


class _Shard:
    """Graph of one shard's vectors, and which of them are known to be connected."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, least: float) -> None:
        self.ids, self.vectors, self.least = ids, vectors / np.linalg.norm(vectors, axis=1)[:, None], least
        self.graph = SmallWorld(self.vectors)
        self.group = np.arange(len(ids))
        self.beam = START_BEAM
        audited = _barely_linked(self.vectors, least)
        true = np.count_nonzero(audited @ self.vectors.T >= least, axis=1)
        while self.beam < len(ids) and self._lost(audited, true) > 1 - MIN_RECALL:
            self.beam *= 2

    def _lost(self, queries: np.ndarray, true: np.ndarray) -> float:
        """Share of its ``true`` links that a query misses, on average."""
        found = np.bincount(self._links(queries)[0], minlength=len(queries))
        return float(np.mean((true - found) / np.maximum(true, 1)))

    def _links(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        # The graph works in single precision, so it is asked for slightly more.
        query, row = self.graph.within(queries, self.least - 1e-5, self.beam)
        exact = np.einsum("ij,ij->i", queries[query], self.vectors[row]) >= self.least
        return query[exact], row[exact]

    def _root(self, i: int) -> int:
        while self.group[i] != i:
            self.group[i] = self.group[self.group[i]]
            i = self.group[i]
        return int(i)

    def answer(self, ids: np.ndarray, vectors: np.ndarray) -> list[np.ndarray]:
        """Rows (a, b, n): ``n`` links of ``a`` with this shard, or 0 for a link that connects ``a`` and ``b``."""
        query, row = self._links(vectors / np.linalg.norm(vectors, axis=1)[:, None])
        other = ids[query] != self.ids[row]
        query, row = query[other], row[other]
        order = np.argsort(query, kind="stable")
        query, row = query[order], row[order]
        first = np.flatnonzero(np.append(True, query[1:] != query[:-1])) if len(query) else query
        counts = np.diff(np.append(first, len(query)))
        lead = np.repeat(row[first], counts)
        joined = [(a, b) for a, b in zip(lead.tolist(), row.tolist()) if self._join(a, b)]
        a, b = np.array(joined, dtype=np.int64).reshape(-1, 2).T
        linked = ids[query[first]]
        return [
            np.concatenate([linked, linked, self.ids[a]]),
            np.concatenate([linked, self.ids[row[first]], self.ids[b]]),
            np.concatenate([counts, np.zeros(len(linked) + len(a), np.int64)]),
        ]

    def _join(self, a: int, b: int) -> bool:
        a, b = self._root(a), self._root(b)
        self.group[a] = b
        return a != b


def _search_shards(least: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, name, gathered = None, None, []
        for batch in batches:
            keys = np.stack([batch.column(c).to_numpy() for c in ("size", "shard", "asks")], axis=1)
            cuts = np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1
            for a, b in zip([0, *cuts.tolist()], [*cuts.tolist(), len(keys)]):
                if a == b:
                    continue
                size, _, asks = keys[a].tolist()
                ids = batch.column("id").to_numpy()[a:b]
                vectors = batch.column("vector").slice(a, b - a).flatten().to_numpy().reshape(-1, size)
                if name != (size, keys[a, 1]):
                    shard, name, gathered = None, (size, keys[a, 1]), []
                if not asks:
                    gathered.append((ids, vectors))
                    continue
                if not gathered and shard is None:
                    continue
                if shard is None:
                    shard, gathered = _Shard(*map(np.concatenate, zip(*gathered)), least), []
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in shard.answer(ids, vectors)], ["a", "b", "n"])

    return run


def link_vectors(rows: DataFrame, id_column: str = "vec_id", vector: str = "embedding", least: float = 0.9) -> DataFrame:
    """Id, ``n_links``, ``component_id`` and ``kept`` of every row of ``rows``.

    Vectors link when their cosine is at least ``least``. ``component_id`` is the
    smallest id reachable by links; ``kept`` marks the row that has it. Vectors
    that are NULL, empty or zero, or hold NULL or non-finite components, link with
    nothing, and neither do vectors of different lengths. Rows that share an id
    do not link with each other.
    """
    values = F.col(vector).cast("array<double>")
    usable = F.forall(values, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False))) & F.exists(values, lambda x: x != 0)
    vectors = rows.where(usable).select(F.col(id_column).alias("id"), values.alias("vector"), F.size(vector).alias("size"))
    values = vectors.agg(F.sum("size")).first()[0] or 0
    shards = max(MIN_SHARDS, -(-values // SHARD_VALUES))
    indexed = vectors.withColumn("shard", F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int")).withColumn("asks", F.lit(0))
    asking = vectors.withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1)))).withColumn("asks", F.lit(1))
    order = ["size", "shard", "asks"]
    both = indexed.unionByName(asking).repartition(4 * shards, "size", "shard").sortWithinPartitions(*order)
    found = materialize(both.mapInArrow(_search_shards(least), "a long, b long, n long"), "vector-links")

    counts = found.where("n > 0").groupBy(F.col("a").alias("id")).agg(F.sum("n").alias("n_links"))
    classes = connected_components(found.where("n = 0").select("a", "b")).select(F.col("node").alias("id"), "root")
    out = rows.select(F.col(id_column).alias("id")).join(counts, "id", "left").join(classes, "id", "left")
    component = F.coalesce("root", "id")
    return out.select(
        F.col("id").alias(id_column), F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"),
        (component == F.col("id")).alias("kept"),
    )
