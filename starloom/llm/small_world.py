"""Hierarchical navigable small-world graph over unit vectors, searched for many queries at once."""

from __future__ import annotations

import numpy as np

NEIGHBOURS = 16
BUILD_BEAM = 64
BATCH = 1024
_EXPANDED = 4


def _pick_diverse(near: np.ndarray, between: np.ndarray, most: int) -> np.ndarray:
    """Choose up to ``most`` of each row's candidates, sorted by nearness.

    Candidates nearer to the row than to any chosen one come first, so that links
    lead out of a cluster too; the nearest others fill what is left.
    """
    rows, width = near.shape
    chosen = np.zeros((rows, width), dtype=bool)
    for c in range(width):
        blocked = (chosen[:, :c] & (between[:, c, :c] >= near[:, c, None])).any(axis=1)
        chosen[:, c] = ~blocked & np.isfinite(near[:, c]) & (chosen.sum(axis=1) < most)
    rank = np.where(chosen, 0, 1) * width + np.arange(width)
    return np.argsort(np.where(np.isfinite(near), rank, 3 * width), axis=1)[:, :most]


class SmallWorld:
    """Graph over the rows of ``vectors``, which must have length 1."""

    def __init__(self, vectors: np.ndarray, seed: int = 0) -> None:
        self.vectors = vectors.astype(np.float32)
        n = len(vectors)
        rng = np.random.default_rng(seed)
        levels = (-np.log(1 - rng.random(n)) / np.log(NEIGHBOURS)).astype(np.int64)
        levels[:1] = max(1, int(levels.max(initial=0)))
        self.links = [np.full((n, 2 * NEIGHBOURS if k == 0 else NEIGHBOURS), -1, np.int32) for k in range(levels[:1].sum() + 1)]
        done = 0
        while done < n:
            batch = np.arange(done, min(n, done + min(BATCH, max(32, done))))
            self._insert(batch, levels)
            done = int(batch[-1]) + 1

    def _insert(self, batch: np.ndarray, levels: np.ndarray) -> None:
        own = self.vectors[batch] @ self.vectors[batch].T
        np.fill_diagonal(own, -np.inf)
        entry = np.zeros((len(batch), 1), np.int64)
        for k in reversed(range(len(self.links))):
            here = np.flatnonzero(levels[batch] >= k)
            if batch[0] > 0:
                found, near = self._search(self.vectors[batch], entry, k, BUILD_BEAM if len(here) else 1)
                entry = np.maximum(found[:, :1], 0)
                found, near = found[here], near[here]
            else:
                found, near = np.full((len(here), 1), -1), np.full((len(here), 1), -np.inf, np.float32)
            if not len(here):
                continue
            # Vectors of one batch do not see each other in the graph yet.
            mates = own[np.ix_(here, here)]
            width = min(BUILD_BEAM // 2, len(here))
            nearest = np.argpartition(-mates, width - 1, axis=1)[:, :width]
            found = np.concatenate([found, batch[here][nearest]], axis=1)
            near = np.concatenate([near, np.take_along_axis(mates, nearest, 1)], axis=1)
            chosen = self._choose(found, near, NEIGHBOURS)
            self.links[k][batch[here], :NEIGHBOURS] = chosen
            self._link_back(k, np.repeat(batch[here], NEIGHBOURS), chosen.ravel())

    def _choose(self, found: np.ndarray, near: np.ndarray, most: int) -> np.ndarray:
        order = np.argsort(-near, axis=1)[:, : BUILD_BEAM]
        found, near = np.take_along_axis(found, order, 1), np.take_along_axis(near, order, 1)
        out = np.full((len(found), most), -1, np.int64)
        for a in range(0, len(found), 256):
            some = self.vectors[found[a : a + 256]]
            between = some @ some.transpose(0, 2, 1)
            pick = _pick_diverse(near[a : a + 256], between, most)
            ids = np.take_along_axis(found[a : a + 256], pick, 1)
            ids[~np.isfinite(np.take_along_axis(near[a : a + 256], pick, 1))] = -1
            out[a : a + 256, : ids.shape[1]] = ids
        return out

    def _link_back(self, k: int, sources: np.ndarray, targets: np.ndarray) -> None:
        links = self.links[k]
        sources, targets = sources[targets >= 0], targets[targets >= 0]
        near = np.einsum("ij,ij->i", self.vectors[sources], self.vectors[targets])
        order = np.lexsort((-near, targets))
        sources, targets = sources[order], targets[order]
        first = np.flatnonzero(np.append(True, targets[1:] != targets[:-1]))
        rank = np.arange(len(targets)) - np.repeat(first, np.diff(np.append(first, len(targets))))
        keep = rank < BUILD_BEAM - links.shape[1]
        nodes, row = np.unique(targets[keep], return_inverse=True)
        wide = np.full((len(nodes), BUILD_BEAM), -1, np.int64)
        wide[:, : links.shape[1]] = links[nodes]
        wide[row, links.shape[1] + rank[keep]] = sources[keep]
        # A link may exist in both directions already.
        wide = -np.sort(-wide, axis=1)
        wide[:, 1:][wide[:, 1:] == wide[:, :-1]] = -1
        near = np.einsum("ijk,ik->ij", self.vectors[wide], self.vectors[nodes])
        near[wide < 0] = -np.inf
        links[nodes] = self._choose(wide, near, links.shape[1])

    def _search(self, queries: np.ndarray, entry: np.ndarray, k: int, beam: int) -> tuple[np.ndarray, np.ndarray]:
        links, n = self.links[k], len(self.vectors)
        all_ids, all_near = [], []
        step = max(16, min(BATCH, (1 << 21) // n))
        for a in range(0, len(queries), step):
            q, start = queries[a : a + step], entry[a : a + step]
            rows = np.arange(len(q))[:, None]
            seen = np.zeros((len(q), n + 1), dtype=bool)
            seen[:, n] = True
            ids = np.full((len(q), beam), -1, np.int64)
            near = np.full((len(q), beam), -np.inf, np.float32)
            fresh = np.zeros((len(q), beam), dtype=bool)
            ids[:, :1], fresh[:, 0] = start[:, :1], True
            near[:, 0] = np.einsum("ij,ij->i", self.vectors[start[:, 0]], q)
            seen[rows, start[:, :1]] = True
            active = np.arange(len(q))
            while len(active):
                # The beam is sorted, so the first fresh entries are the nearest ones.
                width = min(_EXPANDED, beam)
                turn = np.argsort(~fresh[active], axis=1, kind="stable")[:, :width]
                usable = np.take_along_axis(fresh[active], turn, 1)
                here = active[:, None]
                fresh[here, turn] = False
                around = np.where(usable[:, :, None], links[np.where(usable, ids[here, turn], 0)], -1).reshape(len(active), -1)
                around = np.where(around < 0, n, around)
                around = np.sort(around, axis=1)
                around[:, 1:][around[:, 1:] == around[:, :-1]] = n
                new = ~seen[here, around]
                seen[here, around] = True
                some, column = np.nonzero(new)
                value = np.full(around.shape, -np.inf, np.float32)
                value[some, column] = np.einsum("ij,ij->i", self.vectors[around[some, column]], q[active[some]])
                merged = np.concatenate([near[active], value], axis=1)
                order = np.argsort(-merged, axis=1, kind="stable")[:, :beam]
                near[active] = np.take_along_axis(merged, order, 1)
                ids[active] = np.take_along_axis(np.concatenate([ids[active], around], axis=1), order, 1)
                fresh[active] = np.take_along_axis(np.concatenate([fresh[active], new], axis=1), order, 1)
                active = active[fresh[active].any(axis=1)]
            ids[~np.isfinite(near)] = -1
            all_ids.append(ids)
            all_near.append(near)
        return np.concatenate(all_ids), np.concatenate(all_near)

    def nearest(self, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """Up to ``beam`` near rows for every query, nearest first, with their cosines; -1 where there are fewer."""
        queries = queries.astype(np.float32)
        entry = np.zeros((len(queries), 1), np.int64)
        for k in reversed(range(1, len(self.links))):
            entry = np.maximum(self._search(queries, entry, k, 4)[0][:, :1], 0)
        return self._search(queries, entry, 0, beam)

    def within(self, queries: np.ndarray, least: float, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """(query, row) pairs whose cosine is at least ``least``; a beam full of them is widened."""
        pairs: list[tuple[np.ndarray, np.ndarray]] = []
        waiting = np.arange(len(queries))
        while len(waiting):
            ids, near = self.nearest(queries[waiting], beam)
            hit = near >= least
            full = hit[:, -1] & (beam < len(self.vectors))
            row, column = np.nonzero(hit & ~full[:, None])
            pairs.append((waiting[row], ids[row, column]))
            waiting, beam = waiting[full], min(4 * beam, len(self.vectors))
        return tuple(np.concatenate(p) for p in zip(*pairs)) if pairs else (np.zeros(0, np.int64), np.zeros(0, np.int64))
