"""One shard of a cuckoo filter (Fan et al., 2014): a compact approximate set of 64-bit hashes with deletion support."""

import random

import numpy as np

_SLOTS = 4
_MAX_KICKS = 500
_EMPTY = 0


class CuckooFilter:
    """Stores a 16-bit fingerprint of each key in one of two candidate buckets.

    Lookups have no false negatives and a false positive rate of about 1 in 10,000.
    """

    def __init__(self, slots: np.ndarray):
        self.slots = slots

    @classmethod
    def holding(cls, keys: np.ndarray) -> "CuckooFilter":
        """Build a filter from distinct ``keys`` with a load factor of at most 0.5, leaving room for later inserts."""
        num_buckets = 1 << (2 * len(keys) // _SLOTS).bit_length()
        while not (cuckoo_filter := cls(np.zeros((num_buckets, _SLOTS), "<u2"))).insert(
            keys
        ):
            num_buckets *= 2
        return cuckoo_filter

    @classmethod
    def from_bytes(cls, data: bytes | bytearray) -> "CuckooFilter":
        """Deserialize the output of ``to_bytes`` without copying. The filter is writable only if ``data`` is."""
        return cls(np.frombuffer(data, "<u2").reshape(-1, _SLOTS))

    def to_bytes(self) -> bytes:
        """Serialize the slots to bytes."""
        return self.slots.tobytes()

    def may_hold(self, keys: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the keys that the filter might contain."""
        fingerprints, primary, alternate = self._places(keys)
        expected = fingerprints[:, None]
        return (
            (self.slots[primary] == expected) | (self.slots[alternate] == expected)
        ).any(axis=1)

    def insert(self, keys: np.ndarray) -> bool:
        """Insert keys. Return False on overflow, in which case a key was lost and the filter must be rebuilt."""
        rng = random.Random(0)
        for fingerprint, primary, alternate in zip(
            *(values.tolist() for values in self._places(keys))
        ):
            if not (
                self._swap(primary, _EMPTY, fingerprint)
                or self._push_in(alternate, fingerprint, rng)
            ):
                return False
        return True

    def delete(self, keys: np.ndarray) -> None:
        """Delete keys. Each must have been inserted, or a colliding key's fingerprint could be removed instead."""
        for fingerprint, primary, alternate in zip(
            *(values.tolist() for values in self._places(keys))
        ):
            if not (
                self._swap(primary, fingerprint, _EMPTY)
                or self._swap(alternate, fingerprint, _EMPTY)
            ):
                raise KeyError("A key to be deleted is not in the filter.")

    def _push_in(self, bucket: int, fingerprint: int, rng: random.Random) -> bool:
        """Insert a fingerprint, evicting others to their alternate buckets up to ``_MAX_KICKS`` times."""
        for _ in range(_MAX_KICKS):
            if self._swap(bucket, _EMPTY, fingerprint):
                return True
            slot = rng.randrange(_SLOTS)
            fingerprint, self.slots[bucket, slot] = (
                int(self.slots[bucket, slot]),
                fingerprint,
            )
            bucket = self._other_bucket(bucket, fingerprint)
        return False

    def _swap(self, bucket: int, old: int, new: int) -> bool:
        entries = self.slots[bucket].tolist()
        if old in entries:
            self.slots[bucket, entries.index(old)] = new
        return old in entries

    def _places(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        fingerprints = np.maximum((keys >> 48) & 0xFFFF, 1)
        primary = keys & (len(self.slots) - 1)
        return fingerprints, primary, self._other_bucket(primary, fingerprints)

    def _other_bucket(self, bucket, fingerprint):
        """Return the other candidate bucket, derived from the fingerprint because slots do not store the key."""
        return bucket ^ ((fingerprint * 0x9E3779B1 >> 7) & (len(self.slots) - 1))
