"""A cuckoo filter over SHA-256 digests (Fan, Andersen, Kaminsky and Mitzenmacher, 2014)."""

from array import array
from collections.abc import Collection
from random import Random

_SLOTS_PER_BUCKET = 4
_MAX_EVICTIONS = 500


class CuckooFilter:
    """Approximate digest set with two-byte fingerprints, no false negatives and about 1 in 8,000 false positives."""

    def __init__(self, slots: bytes):
        self._slots = array("H", slots)
        self._mask = len(self._slots) // _SLOTS_PER_BUCKET - 1

    @classmethod
    def holding(cls, digests: Collection[bytes]) -> "CuckooFilter":
        """Build a filter from distinct digests, with a load factor of at most 75%."""
        n_buckets = 2 ** max((len(digests) // 3).bit_length(), 2)
        while True:
            cuckoo_filter = cls(bytes(2 * _SLOTS_PER_BUCKET * n_buckets))
            if all(map(cuckoo_filter.add, digests)):
                return cuckoo_filter
            n_buckets *= 2

    def __bytes__(self) -> bytes:
        return self._slots.tobytes()

    def __contains__(self, digest: bytes) -> bool:
        fingerprint, buckets = self._locate(digest)
        return any(fingerprint in self._bucket(bucket) for bucket in buckets)

    def add(self, digest: bytes) -> bool:
        """Insert a new digest. Return False if the filter overflowed and must be rebuilt from its keys."""
        fingerprint, buckets = self._locate(digest)
        if any(self._replace(bucket, 0, fingerprint) for bucket in buckets):
            return True
        bucket, rng = buckets[0], Random(digest)
        for _ in range(_MAX_EVICTIONS):
            slot = bucket * _SLOTS_PER_BUCKET + rng.randrange(_SLOTS_PER_BUCKET)
            fingerprint, self._slots[slot] = self._slots[slot], fingerprint
            bucket = self._other(bucket, fingerprint)
            if self._replace(bucket, 0, fingerprint):
                return True
        return False

    def remove(self, digest: bytes) -> bool:
        """Delete a digest. It must have been added before, or a colliding digest's fingerprint may be removed."""
        fingerprint, buckets = self._locate(digest)
        return any(self._replace(bucket, fingerprint, 0) for bucket in buckets)

    def _locate(self, digest: bytes) -> tuple[int, tuple[int, int]]:
        """Return the digest's nonzero fingerprint (0 marks an empty slot) and its two candidate buckets."""
        fingerprint = int.from_bytes(digest[:4]) % 0xFFFF + 1
        primary_bucket = int.from_bytes(digest[4:12]) & self._mask
        return fingerprint, (primary_bucket, self._other(primary_bucket, fingerprint))

    def _other(self, bucket: int, fingerprint: int) -> int:
        return (bucket ^ (fingerprint * 0x9E3779B97F4A7C15 >> 32)) & self._mask

    def _bucket(self, bucket: int) -> array:
        return self._slots[
            bucket * _SLOTS_PER_BUCKET : (bucket + 1) * _SLOTS_PER_BUCKET
        ]

    def _replace(self, bucket: int, old: int, new: int) -> bool:
        fingerprints = self._bucket(bucket)
        if old in fingerprints:
            self._slots[bucket * _SLOTS_PER_BUCKET + fingerprints.index(old)] = new
        return old in fingerprints
