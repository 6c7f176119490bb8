"""Learned partitions of a vector space.

A sample of vectors is joined to its nearest neighbours, the neighbour graph is cut into parts of equal
size that few links cross, and a linear softmax learns from each vector where its neighbours lie. Later
it tells any vector's part, and in which parts to look for its neighbours.
"""

from __future__ import annotations

import numpy as np


def neighbour_graph(vectors: np.ndarray, count: int) -> np.ndarray:
    """For each vector the numbers of the ``count`` others with the largest inner product."""
    near = np.empty((len(vectors), count), np.int64)
    for i in range(0, len(vectors), 1024):
        products = vectors[i:i + 1024] @ vectors.T
        products[range(len(products)), range(i, i + len(products))] = -np.inf
        near[i:i + 1024] = np.argpartition(-products, count - 1, 1)[:, :count]
    return near


def _halves(near: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Cut a graph into two sides of equal size; ``near`` holds -1 where a neighbour lies outside.

    The first cut is the median along the slowest mode of a random walk. Then those pairs of vectors
    change sides that have more neighbours across than on their own side.
    """
    n = len(near)
    start, end = np.nonzero(near >= 0)[0], near[near >= 0]
    degree = np.bincount(start, minlength=n) + np.bincount(end, minlength=n) + 1.0

    def spread(values: np.ndarray) -> np.ndarray:
        return np.bincount(start, values[end], n) + np.bincount(end, values[start], n)

    mode = rng.normal(size=n)
    for _ in range(60):
        mode -= mode @ degree / degree.sum()
        mode = (mode + spread(mode) / degree) / 2
        mode /= np.abs(mode).max() or 1
    side = np.zeros(n, bool)
    side[np.argsort(mode, kind="stable")[n // 2:]] = True
    for _ in range(30):
        gain = spread(np.where(side, 1.0, -1.0)) * np.where(side, -1, 1)
        one, other = (np.nonzero(s)[0] for s in (side, ~side))
        one, other = (s[np.argsort(-gain[s], kind="stable")][:n // 2] for s in (one, other))
        better = int((gain[one] + gain[other] > 0).sum()) // 4
        if not better:
            break
        side[one[:better]], side[other[:better]] = False, True
    return side


def balanced_parts(near: np.ndarray, parts: int, seed: int = 0) -> np.ndarray:
    """Part of each vector after halving the graph until there are ``parts`` (a power of two)."""
    rng, part = np.random.default_rng(seed), np.zeros(len(near), np.int64)
    while part.max(initial=0) + 1 < parts:
        finer = 2 * part
        for p in range(part.max() + 1):
            own = np.nonzero(part == p)[0]
            place = np.full(len(near), -1)
            place[own] = range(len(own))
            finer[own] += _halves(place[near[own]], rng)
        part = finer
    return part


class Router:
    """Linear softmax over parts, and how many of the likeliest parts a search should visit."""

    def __init__(self, size: int, parts: int):
        self.weights, self.parts, self.visits = np.zeros((size + 1, parts)), parts, 1

    def scores(self, vectors: np.ndarray) -> np.ndarray:
        """Larger for likelier parts. Vectors are scaled to length one first, which changes no ranking of their neighbours."""
        units = vectors / np.abs(vectors).max(1, keepdims=True)
        return units / np.linalg.norm(units, axis=1, keepdims=True) @ self.weights[:-1] + self.weights[-1]

    def learn(self, vectors: np.ndarray, shares: np.ndarray, rounds: int = 30, rate: float = 0.05) -> None:
        """Fit to the share of each vector's neighbours in every part, by gradient steps on small batches."""
        units = np.hstack([vectors / np.linalg.norm(vectors, axis=1, keepdims=True), np.ones((len(vectors), 1))])
        rng, step = np.random.default_rng(0), 0
        mean, square = np.zeros_like(self.weights), np.zeros_like(self.weights)
        for _ in range(rounds):
            order = rng.permutation(len(units))
            for rows in np.array_split(order, max(1, len(units) // 256)):
                logits = units[rows] @ self.weights
                chance = np.exp(logits - logits.max(1, keepdims=True))
                chance /= chance.sum(1, keepdims=True)
                slope = units[rows].T @ (chance - shares[rows]) / len(rows) + 1e-4 * self.weights
                step += 1
                mean, square = 0.9 * mean + 0.1 * slope, 0.999 * square + 0.001 * slope ** 2
                self.weights -= rate * mean / (1 - 0.9 ** step) / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-8)


def fit_router(sample: np.ndarray, parts: int, neighbours: int, recall: float) -> Router:
    """Learn ``parts`` partitions; on a held-out fifth of the sample, searches find ``recall`` of their neighbours."""
    router = Router(sample.shape[1], parts)
    if parts == 1:
        return router
    near = neighbour_graph(sample, neighbours)
    part = balanced_parts(near, parts)
    shares = np.zeros((len(sample), parts))
    np.add.at(shares, (np.repeat(range(len(sample)), neighbours), part[near].ravel()), 1 / (neighbours + 1))
    shares[range(len(sample)), part] += 1 / (neighbours + 1)
    held_out = np.arange(len(sample)) % 5 == 0
    router.learn(sample[~held_out], shares[~held_out])
    scores = router.scores(sample)
    rank = np.argsort(np.argsort(-scores[held_out], 1), 1)
    visit = np.take_along_axis(rank, scores.argmax(1)[near[held_out]], 1)
    found = np.bincount(visit.ravel(), minlength=parts).cumsum() / visit.size
    router.visits = int(np.searchsorted(found, recall)) + 1
    return router
