"""Hierarchical navigable small-world graphs as flat NumPy arrays.

Vectors are nodes of layer 0, and every ``WIDTH``-th of a layer is also a node of the next one.  As the nodes of high
layers come first, layer l is a prefix of the nodes, and its links are one array with a row for each node.  Nodes are
added, and vectors looked up, many at a time: each step of a search visits one more node for every vector of the block.
"""

from __future__ import annotations

import numpy as np

WIDTH = 16  # links that a new node makes in a layer; a node of layer 0 may hold twice as many
BUILD_BREADTH = 64
BLOCK = 512


def _distances(vectors: np.ndarray, norms: np.ndarray, points: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Squared distance of each point to the vectors ``ids`` in its row, less the point's own square."""
    return norms[ids] - 2 * np.matmul(vectors[ids], points[:, :, None])[:, :, 0]


class Graph:
    """A graph over the rows of ``vectors``, which should come in random order and be distinct."""

    def __init__(self, vectors: np.ndarray):
        self.vectors = np.ascontiguousarray(vectors, np.float32)
        self.norms = np.einsum("ij,ij->i", self.vectors, self.vectors)
        sizes = [len(vectors)]
        while sizes[-1] > WIDTH:
            sizes.append(-(-sizes[-1] // WIDTH))
        self.links = [np.full((size, WIDTH * (1 if layer else 2)), -1, np.int32) for layer, size in enumerate(sizes)]
        start = 1
        while start < len(vectors):
            top = max(layer for layer, size in enumerate(sizes) if size > start)
            end = min(2 * start, start + BLOCK, sizes[top])
            self._add(start, end, top)
            start = end

    def _add(self, start: int, end: int, top: int) -> None:
        points, rows = self.vectors[start:end], np.arange(end - start)
        entry = np.zeros((end - start, 1), np.int64)
        for layer in range(len(self.links) - 1, -1, -1):
            breadth = BUILD_BREADTH if layer <= top else 1
            ids, far = self._visit(points, entry, layer, breadth)
            entry = ids
            if layer > top:
                continue
            # The vectors of the block don't see each other in the graph yet: each also meets the nearest that come before it.
            block = self.norms[start:end] - 2 * points @ points.T
            block[rows[:, None] <= rows] = np.inf
            near = np.argsort(block, axis=1)[:, :WIDTH]
            ids, far = np.concatenate([ids, near + start], 1), np.concatenate([far, np.take_along_axis(block, near, 1)], 1)
            chosen, far = self._choose(points, ids, far, WIDTH)
            self.links[layer][start:end, :WIDTH] = chosen
            row, column = np.nonzero(chosen >= 0)
            self._link_back(chosen[row, column], row + start, layer)

    def _choose(self, points: np.ndarray, ids: np.ndarray, far: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``most`` links to keep for each point: those nearer to it than to any nearer link, then the nearest others."""
        order = np.argsort(far, axis=1)[:, : 2 * WIDTH + most]
        ids, far = np.take_along_axis(ids, order, 1), np.take_along_axis(far, order, 1)
        found = self.vectors[ids]
        own = np.einsum("ij,ij->i", points, points)[:, None]
        between = self.norms[ids][:, None, :] - 2 * np.matmul(found, found.transpose(0, 2, 1)) + self.norms[ids][:, :, None]
        hidden = np.zeros(ids.shape, bool)
        for k in range(ids.shape[1] - 1):
            hidden[:, k + 1 :] |= ~hidden[:, k, None] & (between[:, k, k + 1 :] < (far + own)[:, k + 1 :])
        order = np.argsort(np.where(np.isinf(far), 2, hidden), axis=1, kind="stable")[:, :most]
        ids, far = np.take_along_axis(ids, order, 1), np.take_along_axis(far, order, 1)
        return np.where(np.isinf(far), -1, ids), far

    def _link_back(self, targets: np.ndarray, sources: np.ndarray, layer: int) -> None:
        links = self.links[layer]
        order = np.argsort(targets, kind="stable")
        targets, sources = targets[order], sources[order]
        rank = np.arange(len(targets)) - np.searchsorted(targets, targets)
        for first in range(0, int(rank.max(initial=-1)) + 1, WIDTH):
            some = (rank >= first) & (rank < first + WIDTH)
            nodes, row = np.unique(targets[some], return_inverse=True)
            new = np.full((len(nodes), int(rank[some].max()) - first + 1), -1)
            new[row, rank[some] - first] = sources[some]
            ids = np.concatenate([links[nodes], new], 1)
            ids = np.take_along_axis(ids, np.argsort(ids < 0, axis=1, kind="stable"), 1)
            filled = (ids >= 0).sum(1)
            full = filled > links.shape[1]
            links[nodes[~full]] = ids[~full, : links.shape[1]]
            if full.any():
                nodes, ids = nodes[full], ids[full]
                far = np.where(ids < 0, np.inf, _distances(self.vectors, self.norms, self.vectors[nodes], ids))
                links[nodes] = self._choose(self.vectors[nodes], ids, far, links.shape[1])[0]

    def _visit(self, points: np.ndarray, entry: np.ndarray, layer: int, breadth: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``breadth`` nearest nodes that a best-first walk from ``entry`` meets, and their distances (infinite where there are fewer)."""
        links, n = self.links[layer], len(points)
        seen = np.zeros((n, len(links) + 1), bool)  # the last column stands for a link that isn't there
        seen[:, -1] = True
        ids = np.zeros((n, breadth), np.int64)
        far = np.full((n, breadth), np.inf, np.float32)
        entry = entry[:, :breadth]
        far[:, : entry.shape[1]] = _distances(self.vectors, self.norms, points, entry)
        # Fewer nodes than entries: the same node fills the rest, and only its first place counts.
        sorted_entry = np.sort(entry, axis=1)
        if (sorted_entry[:, 1:] == sorted_entry[:, :-1]).any():
            for row in range(n):
                again = np.setdiff1d(np.arange(entry.shape[1]), np.unique(entry[row], return_index=True)[1])
                far[row, again] = np.inf
        ids[:, : entry.shape[1]] = entry
        np.put_along_axis(seen, entry, True, 1)
        fresh = np.isfinite(far)
        active = np.arange(n)
        out_ids, out_far = ids.copy(), far.copy()
        while len(active):
            at = np.where(fresh, far, np.inf).argmin(1)
            rows = np.arange(len(active))
            going = fresh[rows, at]
            if going.sum() < 0.8 * len(active) or not going.any():
                done = active[~going]
                out_ids[done], out_far[done] = ids[~going], far[~going]
                active, ids, far, fresh, at, seen, points = active[going], ids[going], far[going], fresh[going], at[going], seen[going], points[going]
                rows = np.arange(len(active))
                if not len(active):
                    break
            fresh[rows, at] = False
            next_ids = links[ids[rows, at]].astype(np.int64)
            new = ~np.take_along_axis(seen, next_ids, 1)
            np.put_along_axis(seen, next_ids, True, 1)
            away = np.where(new, _distances(self.vectors, self.norms, points, next_ids), np.inf)
            ids, far, fresh = np.concatenate([ids, next_ids], 1), np.concatenate([far, away], 1), np.concatenate([fresh, new], 1)
            best = np.argpartition(far, breadth - 1, axis=1)[:, :breadth]
            ids, far, fresh = np.take_along_axis(ids, best, 1), np.take_along_axis(far, best, 1), np.take_along_axis(fresh, best, 1)
            fresh &= np.isfinite(far)
        return out_ids, out_far

    def nearest(self, points: np.ndarray, breadth: int) -> np.ndarray:
        """The up to ``breadth`` nearest nodes that a search finds for each point; -1 where there are fewer."""
        out = []
        for at in range(0, len(points) if len(self.vectors) else 0, BLOCK):
            block = np.asarray(points[at : at + BLOCK], np.float32)
            ids = np.zeros((len(block), 1), np.int64)
            for layer in range(len(self.links) - 1, -1, -1):
                ids, far = self._visit(block, ids, layer, breadth if layer == 0 else 8)
            out.append(np.where(np.isinf(far), -1, ids))
        return np.concatenate(out) if out else np.full((len(points), breadth), -1)
