"""A forest of random-projection trees over vectors, searched through one priority queue."""

from __future__ import annotations

import heapq

import numpy as np


class Tree:
    """Splits space by planes halfway between two random vectors, down to leaves of a few.

    Inner nodes have a normal, an offset and two children; leaves are numbered, and a child
    below 0 stands for leaf ``-child - 1``.
    """

    def __init__(self, vectors: np.ndarray, leaf_size: int, random: np.random.Generator):
        self.normals, self.offsets, self.children, self.leaf_sizes = [], [], [], []
        self.root = self._grow(vectors, leaf_size, random)
        self.normals = np.array(self.normals).reshape(-1, vectors.shape[1])

    def _grow(self, vectors: np.ndarray, leaf_size: int, random: np.random.Generator) -> int:
        side = None
        if len(vectors) > leaf_size:
            first = vectors[random.integers(len(vectors))]
            others = np.flatnonzero((vectors != first).any(axis=1))
            if len(others):
                normal = first - vectors[random.choice(others)]
                normal = normal / np.linalg.norm(normal)
                heights = vectors @ normal
                offset = float(np.median(heights))
                if not (heights > offset).any():  # copies of one vector may be more than half of all
                    offset = float(heights[heights < offset].max(initial=-np.inf))
                side = heights > offset
        if side is None or side.all() or not side.any():
            self.leaf_sizes.append(len(vectors))
            return -len(self.leaf_sizes)
        node = len(self.children)
        self.normals.append(normal)
        self.offsets.append(offset)
        self.children.append((0, 0))
        self.children[node] = (
            self._grow(vectors[~side], leaf_size, random),
            self._grow(vectors[side], leaf_size, random),
        )
        return node

    def leaves(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf of each vector."""
        found = np.zeros(len(vectors), np.int64)
        waiting = [(self.root, np.arange(len(vectors)))]
        while waiting:
            node, rows = waiting.pop()
            if node < 0:
                found[rows] = -node - 1
            elif len(rows):
                above = vectors[rows] @ self.normals[node] > self.offsets[node]
                waiting += [(self.children[node][0], rows[~above]), (self.children[node][1], rows[above])]
        return found


class Forest:
    """Trees grown on a sample; every other vector finds its leaf in each."""

    def __init__(self, sample: np.ndarray, trees: int = 16, leaf_size: int = 32, seed: int = 0):
        random = np.random.default_rng(seed)
        self.trees = [Tree(sample, leaf_size, random) for _ in range(trees)]

    def search(self, query: np.ndarray, wanted: int) -> list[tuple[int, int]]:
        """The (tree, leaf) pairs to look into: nearest planes first over all trees together,
        until their leaves held ``wanted`` vectors of the sample, repeats included."""
        heights = [tree.normals @ query - tree.offsets if len(tree.children) else None for tree in self.trees]
        queue = [(0.0, number, tree.root) for number, tree in enumerate(self.trees)]
        heapq.heapify(queue)
        found, held = [], 0
        while queue and held < wanted:
            distance, number, node = heapq.heappop(queue)
            tree = self.trees[number]
            while node >= 0:
                height = heights[number][node]
                near, far = tree.children[node][:: -1 if height > 0 else 1]
                heapq.heappush(queue, (max(distance, abs(height)), number, far))
                node = near
            found.append((number, -node - 1))
            held += tree.leaf_sizes[-node - 1]
        return found
