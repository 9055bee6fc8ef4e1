"""A hierarchical navigable small-world graph over unit vectors, built and searched in batches with numpy."""

from __future__ import annotations

import numpy as np

LINKS = 12
BUILD_BEAM = 48
BATCH = 256
_AT_ONCE = 4


def _diverse(vectors: np.ndarray, ids: np.ndarray, sims: np.ndarray, keep: int) -> np.ndarray:
    """Of each row's candidates, nearest first (-1 for none), up to ``keep`` that lie in different directions.

    A candidate is passed over if a chosen one is nearer to it than the row's own vector is, which
    keeps links between clusters; places left free are filled with the nearest passed over.
    """
    rows = np.arange(len(ids))
    chosen = np.full((len(ids), keep), -1, np.int64)
    count = np.zeros(len(ids), np.int64)
    spare = np.zeros(ids.shape, bool)
    picked = vectors[np.zeros((len(ids), keep), np.int64)] * 0
    for k in range(ids.shape[1]):
        valid = (ids[:, k] >= 0) & (count < keep)
        vector = vectors[np.maximum(ids[:, k], 0)]
        covered = (np.einsum("nkd,nd->nk", picked, vector) > sims[:, k, None]).any(axis=1)
        take = valid & ~covered
        chosen[rows[take], count[take]] = ids[take, k]
        picked[rows[take], count[take]] = vector[take]
        count += take
        spare[:, k] = (ids[:, k] >= 0) & ~take
    order = np.argsort(~spare, axis=1, kind="stable")
    filler = np.where(np.take_along_axis(spare, order, 1), np.take_along_axis(ids, order, 1), -1)
    for k in range(min(keep, filler.shape[1])):
        room = (count < keep) & (filler[:, k] >= 0)
        chosen[rows[room], count[room]] = filler[room, k]
        count += room
    return chosen


def _unique_rows(ids: np.ndarray) -> np.ndarray:
    """Replace repeats within a row by -1."""
    order = np.argsort(ids, axis=1, kind="stable")
    ordered = np.take_along_axis(ids, order, 1)
    ordered[:, 1:][ordered[:, 1:] == ordered[:, :-1]] = -1
    out = np.empty_like(ids)
    np.put_along_axis(out, order, ordered, 1)
    return out


class Hnsw:
    """Graph over the rows of ``vectors`` (unit length). Vectors join in batches, each linked within itself too."""

    def __init__(self, vectors: np.ndarray, seed: int = 1):
        self.vectors = vectors.astype(np.float32)
        n = len(vectors)
        level = np.floor(-np.log(1 - np.random.default_rng(seed).random(n)) / np.log(LINKS)).astype(int)
        self.layers: list[tuple[np.ndarray, np.ndarray]] = []  # (is a member, neighbours), top layer first
        for height in range(level.max(initial=0), -1, -1):
            self._add_layer(np.flatnonzero(level >= height))

    def _add_layer(self, members: np.ndarray) -> None:
        width = 2 * LINKS
        links = np.full((len(self.vectors), width), -1, np.int64)
        entry = self._descend(self.vectors[members]) if self.layers else None
        for start in range(0, len(members), BATCH):
            batch = members[start : start + BATCH]
            vectors = self.vectors[batch]
            near = vectors @ vectors.T
            np.fill_diagonal(near, -2)
            top = np.argsort(-near, axis=1)[:, :width]
            ids, sims = batch[top], np.take_along_axis(near, top, 1)
            ids = np.where(sims > -2, ids, -1)
            if start:
                first = np.full((len(batch), 1), members[0])
                if entry is not None:  # where the layer above led, if that vector has joined this layer
                    there = entry[start : start + BATCH]
                    joined = (links[there] >= 0).any(axis=1)
                    first = np.where(joined, there, members[0])[:, None]
                found, found_sims = self._beam(vectors, first, links, BUILD_BEAM)
                ids, sims = np.hstack([ids, found]), np.hstack([sims, found_sims])
            order = np.argsort(-np.where(ids >= 0, sims, -3), axis=1, kind="stable")
            links[batch, :LINKS] = _diverse(self.vectors, np.take_along_axis(ids, order, 1), np.take_along_axis(sims, order, 1), LINKS)
            self._link_back(batch, links)
        self.layers.append((members, links))

    def _link_back(self, batch: np.ndarray, links: np.ndarray) -> None:
        target, source = links[batch, :LINKS].ravel(), np.repeat(batch, LINKS)
        source, target = source[target >= 0], target[target >= 0]
        order = np.argsort(target, kind="stable")
        target, source = target[order], source[order]
        nodes, first, count = np.unique(target, return_index=True, return_counts=True)
        if not len(nodes):
            return
        incoming = np.full((len(nodes), count.max()), -1, np.int64)
        incoming[np.repeat(np.arange(len(nodes)), count), np.arange(len(target)) - np.repeat(first, count)] = source
        ids = _unique_rows(np.hstack([links[nodes], incoming]))
        sims = np.where(ids >= 0, np.einsum("nkd,nd->nk", self.vectors[np.maximum(ids, 0)], self.vectors[nodes]), -3)
        order = np.argsort(-sims, axis=1, kind="stable")
        ids, sims = np.take_along_axis(ids, order, 1), np.take_along_axis(sims, order, 1)
        full = (ids >= 0).sum(axis=1) > links.shape[1]
        links[nodes[~full]] = ids[~full, : links.shape[1]]
        if full.any():
            links[nodes[full]] = _diverse(self.vectors, ids[full], sims[full], links.shape[1])

    def _descend(self, queries: np.ndarray) -> np.ndarray:
        """The nearest vector found greedily from the top layer down to the lowest one built."""
        at = np.full(len(queries), self.layers[0][0][0])
        for _, links in self.layers:
            for start in range(0, len(queries), 4 * BATCH):
                part = slice(start, start + 4 * BATCH)
                at[part] = self._beam(queries[part], at[part, None], links, 2)[0][:, 0]
        return at

    def _beam(self, queries: np.ndarray, entry: np.ndarray, links: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and similarities of the ``beam`` nearest vectors that a search from ``entry`` meets, nearest first."""
        n = len(queries)
        ids = np.full((n, beam), -1, np.int64)
        sims = np.full((n, beam), -3, np.float32)
        done = np.ones((n, beam), bool)
        seen = np.zeros((n, len(self.vectors)), bool)
        rows = np.arange(n)
        ids[:, 0], done[:, 0] = entry[:, 0], False
        sims[:, 0] = np.einsum("nd,nd->n", self.vectors[entry[:, 0]], queries)
        seen[rows, entry[:, 0]] = True
        live = rows
        while len(live):
            open_ = np.argsort(done[live], axis=1, kind="stable")[:, :_AT_ONCE]  # the nearest not yet expanded
            fresh = ~np.take_along_axis(done[live], open_, 1)
            nodes = np.where(fresh, np.take_along_axis(ids[live], open_, 1), -1)
            done[live[:, None], open_] = True
            around = np.where(nodes[:, :, None] >= 0, links[nodes], -1).reshape(len(live), -1)
            around = _unique_rows(around)
            around[seen[live[:, None], around]] = -1
            seen[np.broadcast_to(live[:, None], around.shape)[around >= 0], around[around >= 0]] = True
            near = np.where(around >= 0, np.einsum("nkd,nd->nk", self.vectors[around], queries[live]), np.float32(-3))
            all_ids, all_sims = np.hstack([ids[live], around]), np.hstack([sims[live], near])
            all_done = np.hstack([done[live], around < 0])
            order = np.argsort(-all_sims, axis=1, kind="stable")[:, :beam]
            ids[live], sims[live], done[live] = (np.take_along_axis(x, order, 1) for x in (all_ids, all_sims, all_done))
            live = live[~done[live].all(axis=1)]
        return ids, sims

    def search(self, queries: np.ndarray, beam: int) -> np.ndarray:
        """Per query the ids of about the ``beam`` nearest vectors, nearest first; -1 where there are fewer."""
        queries = queries.astype(np.float32)
        entry = self._descend(queries)
        step = max(1, min(4 * BATCH, 50_000_000 // max(1, len(self.vectors)), 4_000_000 // beam))
        parts = [self._beam(queries[k : k + step], entry[k : k + step, None], self.layers[-1][1], beam)[0] for k in range(0, len(queries), step)]
        return np.concatenate(parts) if parts else np.zeros((0, beam), np.int64)
