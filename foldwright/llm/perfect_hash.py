"""Minimal perfect hashing by hash-and-displace: map n keys to slots 0 to n - 1 with no gaps or collisions.

Keys are grouped into buckets of about two. Each bucket stores a pilot: the first seed that hashes all its keys to free
slots. The largest buckets are placed first, while most slots are free; a singleton bucket stores a free slot directly.
"""

from __future__ import annotations

import numpy as np

KEYS_PER_BUCKET = 2
PILOT_DTYPE = np.dtype("<i4")
_UINT64_MASK = 2**64 - 1
# The increment and multipliers of the SplitMix64 generator.
_INCREMENT = 0x9E3779B97F4A7C15
_FIRST_MULTIPLIER = 0xBF58476D1CE4E5B9
_SECOND_MULTIPLIER = 0x94D049BB133111EB


def bucket_count(n_keys: int) -> int:
    """Return the number of buckets, and therefore pilots, for ``n_keys`` keys."""
    return n_keys // KEYS_PER_BUCKET + 1


def compute_slot(
    fingerprint: np.ndarray | int, pilot: int, n_keys: int
) -> np.ndarray | int:
    """Return the slot of a key, or array of keys, given its bucket's pilot. A negative pilot encodes ``~slot``."""
    return ~pilot if pilot < 0 else _hash_to_slot(fingerprint, pilot, n_keys)


def compute_slots(
    fingerprints: np.ndarray, pilots: np.ndarray, n_keys: int
) -> np.ndarray:
    """Vectorized :func:`compute_slot`, with a separate pilot for each key."""
    hashed_slots = _hash_to_slot(
        fingerprints.astype(np.uint64), pilots.astype(np.uint64), n_keys
    )
    return np.where(pilots < 0, ~pilots, hashed_slots.astype(np.intp))


def _hash_to_slot(
    fingerprint: np.ndarray | int, pilot: np.ndarray | int, n_keys: int
) -> np.ndarray | int:
    mixed = (fingerprint + (pilot * _INCREMENT & _UINT64_MASK)) & _UINT64_MASK
    mixed = (mixed ^ mixed >> 30) * _FIRST_MULTIPLIER & _UINT64_MASK
    mixed = (mixed ^ mixed >> 27) * _SECOND_MULTIPLIER & _UINT64_MASK
    return (mixed ^ mixed >> 31) % n_keys


def find_pilots(
    buckets: np.ndarray, fingerprints: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the pilot of every bucket and the slot of every key, testing each pilot on all same-size buckets at once.

    Values in ``buckets`` must be less than :func:`bucket_count`. Raises ValueError if two keys in the same bucket have
    the same fingerprint, since they cannot be distinguished.
    """
    n_keys = len(fingerprints)
    order = np.lexsort((fingerprints, buckets))
    if np.any((np.diff(buckets[order]) == 0) & (np.diff(fingerprints[order]) == 0)):
        raise ValueError("two keys have the same hash")
    sizes = np.bincount(buckets, minlength=bucket_count(n_keys))
    offsets = np.cumsum(sizes) - sizes
    pilots = np.zeros(len(sizes), PILOT_DTYPE)
    slots = np.zeros(n_keys, np.intp)
    is_taken = np.zeros(n_keys, bool)

    for size in range(sizes.max(), 1, -1):
        pending, pilot = np.flatnonzero(sizes == size), 0
        while len(pending):
            key_indices = order[offsets[pending, None] + np.arange(size)]
            candidates = compute_slot(fingerprints[key_indices], pilot, n_keys).astype(
                np.intp
            )
            fits = ~is_taken[candidates].any(axis=1)
            _, inverse, slot_counts = np.unique(
                candidates[fits], return_inverse=True, return_counts=True
            )
            fits[fits] = (slot_counts[inverse].reshape(-1, size) == 1).all(axis=1)
            (
                pilots[pending[fits]],
                slots[key_indices[fits]],
                is_taken[candidates[fits]],
            ) = (pilot, candidates[fits], True)
            pending, pilot = pending[~fits], pilot + 1

    singletons = np.flatnonzero(sizes == 1)
    free_slots = np.flatnonzero(~is_taken)
    pilots[singletons], slots[order[offsets[singletons]]] = ~free_slots, free_slots
    return pilots, slots
