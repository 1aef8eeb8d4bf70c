"""A cuckoo filter (Fan, Andersen, Kaminsky and Mitzenmacher, 2014) over arrays of 64-bit keys."""

import numpy as np
from numpy.typing import ArrayLike

_BUCKET_SIZE = 4
_MAX_KICKS = 250
_MIN_BUCKETS = 16


class CuckooFilter:
    """An approximate membership filter that supports deletion and has no false negatives.

    A key's 16-bit fingerprint is stored in one of two buckets of four two-byte slots. Either bucket
    can be derived from the other and the fingerprint, so fingerprints can be relocated without
    their keys. The false positive rate is about 1 in 10,000. `nests` is the number of buckets.
    """

    def __init__(self, slots: bytes = bytes(2 * _BUCKET_SIZE * _MIN_BUCKETS)):
        self._slots = np.frombuffer(slots, "<u2").reshape(-1, _BUCKET_SIZE).copy()
        self.nests = len(self._slots)

    @classmethod
    def of(cls, keys: ArrayLike, num_buckets: int = _MIN_BUCKETS) -> "CuckooFilter":
        """Build a filter from `keys`, doubling `num_buckets` (a power of two) until all fit."""
        while not (cuckoo_filter := cls(bytes(2 * _BUCKET_SIZE * num_buckets))).add(
            keys
        ):
            num_buckets *= 2
        return cuckoo_filter

    def __bytes__(self) -> bytes:
        return self._slots.tobytes()

    def __contains__(self, key: int) -> bool:
        return bool(self.holds(key)[0])

    def holds(self, keys: ArrayLike) -> np.ndarray:
        """Return a boolean mask of the keys that may be in the filter."""
        return self._find(*self._place(keys)) >= 0

    def add(self, keys: ArrayLike) -> bool:
        """Insert keys. Return False on overflow: a key was lost and the filter must be rebuilt.

        Each iteration inserts at most one fingerprint per bucket. A full bucket evicts an existing
        fingerprint to its alternate bucket.
        """
        fingerprints, buckets = self._place(keys)
        if len(fingerprints) > np.count_nonzero(self._slots == 0):
            return False
        for kick in range(_MAX_KICKS):
            if not len(fingerprints):
                break
            alt_buckets = self._other(buckets, fingerprints)
            use_alt = self._slots[buckets].all(axis=1) & ~self._slots[alt_buckets].all(
                axis=1
            )
            buckets = np.where(use_alt, alt_buckets, buckets)
            targets, first_idx = np.unique(buckets, return_index=True)
            contents = self._slots[targets]
            slots = np.where(
                contents.all(axis=1),
                (fingerprints[first_idx] + kick) % _BUCKET_SIZE,
                contents.argmin(axis=1),
            )
            fingerprints[first_idx], self._slots[targets, slots] = (
                self._slots[targets, slots],
                fingerprints[first_idx],
            )
            buckets[first_idx] = self._other(targets, fingerprints[first_idx])
            fingerprints, buckets = (
                fingerprints[fingerprints > 0],
                buckets[fingerprints > 0],
            )
        return not len(fingerprints)

    def remove(self, keys: ArrayLike) -> None:
        """Remove keys, which must have been added previously."""
        fingerprints, buckets = self._place(keys)
        while len(fingerprints):
            slots, first_idx = np.unique(
                self._find(fingerprints, buckets), return_index=True
            )
            if slots[0] < 0:
                raise KeyError("a key that was never added cannot be removed")
            self._slots.flat[slots] = 0
            fingerprints = np.delete(fingerprints, first_idx)
            buckets = np.delete(buckets, first_idx)

    def _place(self, keys: ArrayLike) -> tuple[np.ndarray, np.ndarray]:
        keys = np.array(keys, np.uint64, ndmin=1)
        return (keys >> 40).view(np.int64) % 0xFFFF + 1, (keys % self.nests).view(
            np.int64
        )

    def _other(self, buckets: np.ndarray, fingerprints: np.ndarray) -> np.ndarray:
        return (buckets ^ (fingerprints * 0x5BD1E995 >> 8)) % self.nests

    def _find(self, fingerprints: np.ndarray, buckets: np.ndarray) -> np.ndarray:
        """Return each fingerprint's flat slot index in either candidate bucket, or -1 if absent."""
        candidates = np.stack([buckets, self._other(buckets, fingerprints)], axis=1)
        slots = candidates[:, :, None] * _BUCKET_SIZE + np.arange(_BUCKET_SIZE)
        return np.where(
            self._slots[candidates] == fingerprints[:, None, None], slots, -1
        ).max(axis=(1, 2))
