"""Content-defined anchors: places that two equal passages choose alike."""

from __future__ import annotations

import numpy as np

GRAM = 32
"""Bytes in the hash of an anchor."""
SPREAD = np.uint64(0x9E3779B97F4A7C15)


def string_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """A 64-bit hash of the ``length`` bytes from each place on, by doubling."""
    h, size = data.astype(np.uint64) + np.uint64(1), 1
    while size < length:
        step = min(size, length - size)
        h = (h[: len(h) - step] * SPREAD) ^ (h[step:] + (h[step:] >> np.uint64(29)))
        h *= np.uint64(0xBF58476D1CE4E5B9)
        size += step
    return h ^ (h >> np.uint64(32))


def regions(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every string of ``length`` bytes belongs to the anchor with the least hash in it.

    Returns the anchors' hashes and the first and last start of the strings
    that belong to each; equal strings belong to anchors of equal hash.
    """
    if len(data) < length:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    hashes, window = string_hashes(data, GRAM), length - GRAM + 1
    least = hashes >> np.uint64(32) << np.uint64(32) | np.arange(len(hashes), dtype=np.uint64)
    size = 1
    while 2 * size <= window:
        least = np.minimum(least[:-size], least[size:])
        size *= 2
    if size < window:
        least = np.minimum(least[: len(least) - (window - size)], least[window - size :])
    anchor = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
    first = np.flatnonzero(np.concatenate([[True], anchor[1:] != anchor[:-1]]))
    return hashes[anchor[first]], first, np.append(first[1:], len(anchor)) - 1
