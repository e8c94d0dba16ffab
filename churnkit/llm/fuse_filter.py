"""Static binary-fuse filters over 64-bit keys.

A filter keeps one byte for about every 0.8 keys.  Each key owns three slots in
neighbouring segments, and the XOR of their bytes equals the key's fingerprint, so
every stored key is found and another key passes with a chance of 1 in 256.
"""

from __future__ import annotations

import struct

import numpy as np

HEADER = struct.Struct("<QII")


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def _slots(keys: np.ndarray, seed: int, segment: int, segments: int) -> tuple[np.ndarray, np.ndarray]:
    """The three slots (n x 3) and the fingerprint of each key."""
    h = _mix(keys + np.uint64(seed))
    first = ((h >> np.uint64(32)) * np.uint64(segments) >> np.uint64(32)).astype(np.int64)
    again = _mix(h)
    within = np.stack([again, again >> np.uint64(21), again >> np.uint64(42)], 1) % np.uint64(segment)
    return (first[:, None] + np.arange(3)) * segment + within.astype(np.int64), (h & np.uint64(255)).astype(np.uint8)


def build_filter(keys: np.ndarray) -> bytes:
    """Filter of the distinct 64-bit ``keys``, as bytes."""
    keys = np.unique(np.asarray(keys).astype(np.uint64))
    segment = int(2 ** min(18, max(2, np.log2(max(len(keys), 1)) // 1.7 + 2)))
    seed = 1
    while True:
        # A failed peeling is repeated with another seed and a little more room.
        segments = int(np.ceil(len(keys) * (1.18 + 0.04 * seed) / segment)) + 1
        slots, marks = _slots(keys, seed, segment, segments)
        size = (segments + 2) * segment
        order = _peel(slots, size)
        if order is not None:
            break
        seed += 1
    table = np.zeros(size, np.uint8)
    for own, rows in reversed(order):
        # A slot peeled alone belongs to no other key of its round.
        table[own] = marks[rows] ^ np.bitwise_xor.reduce(table[slots[rows]], axis=1)
    return HEADER.pack(seed, segment, segments) + table.tobytes()


def _peel(slots: np.ndarray, size: int) -> list[tuple[np.ndarray, np.ndarray]] | None:
    """Rounds of (slot, key) in which each slot holds one remaining key; None if some keys stay."""
    n = len(slots)
    count = np.bincount(slots.ravel(), minlength=size)
    mixed = np.zeros(size, np.int64)
    for j in range(3):
        np.bitwise_xor.at(mixed, slots[:, j], np.arange(n))
    rounds, left = [], n
    free = np.flatnonzero(count == 1)
    while len(free):
        rows, first = np.unique(mixed[free], return_index=True)
        rounds.append((free[first], rows))
        left -= len(rows)
        touched = slots[rows]
        np.subtract.at(count, touched.ravel(), 1)
        np.bitwise_xor.at(mixed, touched.ravel(), np.repeat(rows, 3))
        touched = np.unique(touched)
        free = touched[count[touched] == 1]
    return rounds if left == 0 else None


def may_contain(data: bytes, keys: np.ndarray) -> np.ndarray:
    """For each key whether the filter may hold it; never False for a stored key."""
    seed, segment, segments = HEADER.unpack_from(data)
    table = np.frombuffer(data, np.uint8, offset=HEADER.size)
    slots, marks = _slots(np.asarray(keys).astype(np.uint64), seed, segment, segments)
    return np.bitwise_xor.reduce(table[slots], axis=1) == marks
