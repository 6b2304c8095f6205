"""Hashing of unit vectors into cells of the E8 lattice."""

from __future__ import annotations

import numpy as np


def _nearest_even(points: np.ndarray) -> np.ndarray:
    """The nearest integer points with an even sum (lattice D8)."""
    out = np.rint(points)
    rest = points - out
    odd = np.flatnonzero(out.sum(axis=1) % 2)
    worst = np.abs(rest[odd]).argmax(axis=1)
    out[odd, worst] += np.where(rest[odd, worst] < 0, -1, 1)
    return out


def nearest_cells(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest E8 point of each 8-dimensional point, and a close neighbour of it; both doubled to integers.

    E8 is D8 together with D8 moved by one half, so the nearest point of either half is found, and the further
    of the two is the neighbour.
    """
    whole, half = _nearest_even(points), _nearest_even(points - 0.5) + 0.5
    first = ((points - whole) ** 2).sum(axis=1) <= ((points - half) ** 2).sum(axis=1)
    first = first[:, None]
    return (2 * np.where(first, whole, half)).astype(np.int64), (2 * np.where(first, half, whole)).astype(np.int64)


def cell_keys(vectors: np.ndarray, tables: int, parts: int, width: float, seed: int) -> np.ndarray:
    """Keys of the cells of each unit vector: in each table the home cell and ``parts`` neighbouring ones.

    A table projects a vector at random into ``parts`` 8-dimensional spaces and decodes each to a lattice
    point, ``width`` being the unit there.  A neighbouring cell swaps one of these points for its neighbour.
    """
    random = np.random.default_rng(seed)
    keys = []
    for _ in range(tables):
        projection = random.standard_normal((vectors.shape[1], 8 * parts)) / width
        weights = random.integers(1, 2**62, (parts, 8)) * 2 + 1
        points = vectors @ projection
        hashes = []
        for part in range(parts):
            home, other = nearest_cells(points[:, 8 * part : 8 * part + 8])
            hashes.append([(cell * weights[part]).sum(axis=1) for cell in (home, other)])
        home = sum(h[0] for h in hashes)
        keys += [home] + [home - h[0] + h[1] for h in hashes]
    return np.stack(keys, axis=1)
