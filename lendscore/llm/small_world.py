"""Hierarchical navigable small-world graphs over unit vectors, in NumPy.

All queries of a block walk the graph in step, so the work is matrix products
over whole blocks rather than one Python loop per query.
"""

from __future__ import annotations

import io

import numpy as np

#: Diverse neighbours that a node keeps, nearest candidates they are chosen
#: from, and links to far nodes that join tight groups to the rest.
NEIGHBOURS, CANDIDATES, FAR_LINKS = 16, 48, 3
#: Queries that walk together.
TOGETHER = 256


class SmallWorld:
    """Layers of ever fewer nodes; node numbers run from the highest layer down.

    ``vectors`` are unit vectors in node order, ``links[k]`` the neighbours of
    the first ``len(links[k])`` nodes in layer k, padded with -1.
    """

    def __init__(self, vectors: np.ndarray, links: list[np.ndarray]):
        self.vectors, self.links = vectors, links

    @classmethod
    def build(cls, vectors: np.ndarray, seed: int = 1) -> tuple[SmallWorld, np.ndarray]:
        """The graph, and the order in which it holds the given vectors."""
        rng = np.random.default_rng(seed)
        order = rng.permutation(len(vectors))
        graph = cls(np.ascontiguousarray(vectors[order], np.float32), [])
        size = len(vectors)
        while size > 0:
            graph.links.append(graph._layer(size, rng))
            size = size // NEIGHBOURS if size > CANDIDATES else 0
        return graph, order

    def _layer(self, size: int, rng: np.random.Generator) -> np.ndarray:
        v = self.vectors[:size]
        out = np.full((size, 2 * NEIGHBOURS + FAR_LINKS), -1, np.int32)
        k = min(CANDIDATES, size - 1)
        if k == 0:
            return out
        for a in range(0, size, TOGETHER):
            b = min(a + TOGETHER, size)
            sims = v[a:b] @ v.T
            sims[np.arange(b - a), np.arange(a, b)] = -2
            near = np.argpartition(-sims, k - 1, axis=1)[:, :k]
            near = np.take_along_axis(near, np.argsort(-np.take_along_axis(sims, near, 1), axis=1), 1)
            out[a:b, :NEIGHBOURS] = self._diverse(near, np.take_along_axis(sims, near, 1))
        # Links back, as far as there is room, make one-sided links walkable.
        node, to = np.repeat(np.arange(size), NEIGHBOURS), out[:, :NEIGHBOURS].ravel()
        node, to = node[to >= 0], to[to >= 0]
        turn = np.argsort(to, kind="stable")
        node, to = node[turn], to[turn]
        rank = np.arange(len(to)) - np.searchsorted(to, to)
        room = rank < NEIGHBOURS
        out[to[room], NEIGHBOURS + rank[room]] = node[room]
        out[:, 2 * NEIGHBOURS:] = rng.integers(0, size, (size, FAR_LINKS))
        return out

    def _diverse(self, near: np.ndarray, sims: np.ndarray) -> np.ndarray:
        """Of each row's candidates, nearest first, those closer to the node than to any chosen before."""
        v = self.vectors[near]
        between = v @ v.transpose(0, 2, 1)
        chosen = np.zeros(near.shape, bool)
        for j in range(near.shape[1]):
            shadowed = (chosen[:, :j] & (between[:, j, :j] > sims[:, j, None])).any(1)
            chosen[:, j] = ~shadowed & (chosen.sum(1) < NEIGHBOURS)
        chosen[:, 0] = True
        first = np.argsort(~chosen, axis=1, kind="stable")[:, :NEIGHBOURS]
        kept = np.where(np.take_along_axis(chosen, first, 1), np.take_along_axis(near, first, 1), -1)
        return np.pad(kept, ((0, 0), (0, NEIGHBOURS - kept.shape[1])), constant_values=-1)

    def search(self, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """The nearest nodes found for each query with a beam of that width, and their cosines."""
        ids, sims = [], []
        for a in range(0, len(queries), TOGETHER):
            q = queries[a:a + TOGETHER].astype(np.float32)
            at = np.zeros((len(q), 1), np.int64)
            for layer in reversed(range(len(self.links))):
                at, near = self._walk(self.links[layer], q, at, beam if layer == 0 else min(beam, 16))
            ids.append(at)
            sims.append(near)
        return np.vstack(ids), np.vstack(sims)

    def _walk(self, links: np.ndarray, q: np.ndarray, start: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        beam = min(beam, len(links))
        wide = max(4, beam // 8)
        ids = np.full((len(q), max(beam, start.shape[1])), -1)
        ids[:, :start.shape[1]] = start
        sims = np.where(ids >= 0, np.einsum("qd,qkd->qk", q, self.vectors[ids]), -3)
        seen = np.zeros((len(q), len(links) + 1), bool)     # the last column takes the padding
        np.put_along_axis(seen, ids, True, 1)
        spent = ids < 0
        active = np.arange(len(q))
        while len(active):
            waiting = np.where(spent[active], -3, sims[active])
            k = min(wide, waiting.shape[1])
            pick = np.argpartition(-waiting, k - 1, axis=1)[:, :k]
            real = np.take_along_axis(waiting, pick, 1) > -3
            go = real.any(1)
            active, pick, real = active[go], pick[go], real[go]
            if not len(active):
                break
            row = active[:, None]
            spent[row, pick] = True
            new = np.where(real[:, :, None], links[ids[row, pick]], -1).reshape(len(active), -1)
            new.sort(axis=1)
            new[:, 1:][new[:, 1:] == new[:, :-1]] = -1
            new[seen[row, new]] = -1
            seen[row, new] = True
            found = np.full(new.shape, -3, np.float32)
            r, c = np.nonzero(new >= 0)      # most neighbours have been seen before
            found[r, c] = np.einsum("pd,pd->p", q[active[r]], self.vectors[new[r, c]])
            all_ids, all_sims = np.hstack([ids[active], new]), np.hstack([sims[active], found])
            all_spent = np.hstack([spent[active], new < 0])
            width = ids.shape[1]
            best = np.argpartition(-all_sims, width - 1, axis=1)[:, :width]
            ids[active], sims[active], spent[active] = (np.take_along_axis(x, best, 1) for x in (all_ids, all_sims, all_spent))
        return ids, sims

    def to_bytes(self) -> bytes:
        buffer = io.BytesIO()
        np.savez(buffer, vectors=self.vectors, **{f"layer{i}": x for i, x in enumerate(self.links)})
        return buffer.getvalue()

    @classmethod
    def from_bytes(cls, data: bytes) -> SmallWorld:
        with np.load(io.BytesIO(data)) as f:
            return cls(f["vectors"], [f[f"layer{i}"] for i in range(len(f.files) - 1)])
