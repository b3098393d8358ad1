"""A cuckoo filter (Fan et al., 2014) with vectorized operations on arrays of 64-bit keys."""

from __future__ import annotations

import numpy as np

from furrow.llm.kernels.arrays import mix64, count_prior_occurrences

SLOTS_PER_BUCKET = 4
INITIAL_BUCKETS = 64
MAX_EVICTIONS = 100

_KEYS_PER_BATCH = 1024


class CuckooFilter:
    """A cuckoo filter of 16-bit fingerprints, where zero marks an empty slot. Keys are stored for rebuilds.

    There are no false negatives, and the false positive rate is about 1 in 10,000.
    """

    def __init__(
        self, slots: bytes | None = None, keys: np.ndarray | None = None
    ) -> None:
        flat_slots = (
            np.frombuffer(slots, "<u2").copy()
            if slots
            else np.zeros(INITIAL_BUCKETS * SLOTS_PER_BUCKET, "<u2")
        )
        self.buckets = flat_slots.reshape(-1, SLOTS_PER_BUCKET)
        self._stored = [np.empty(0, np.int64) if keys is None else keys]

    @property
    def keys(self) -> np.ndarray:
        """The keys currently in the filter."""
        return np.concatenate(self._stored)

    def contains(self, keys: np.ndarray) -> np.ndarray:
        """Return whether each key's fingerprint is in either of its buckets, without reading the stored keys."""
        bucket_ids, fingerprints = self._locate(keys)
        candidate_slots = np.hstack(
            (
                self.buckets[bucket_ids],
                self.buckets[self._other(bucket_ids, fingerprints)],
            )
        )
        return (candidate_slots == fingerprints[:, None]).any(axis=1)

    def insert(self, keys: np.ndarray) -> None:
        """Insert keys, which must be distinct and new. On overflow, double the bucket count and rebuild."""
        self._stored.append(keys)
        while not self._place(keys):
            self.buckets = np.zeros((2 * len(self.buckets), SLOTS_PER_BUCKET), "<u2")
            keys = self.keys

    def admit(self, keys: np.ndarray) -> np.ndarray:
        """Look up each key and insert it if missing. Return the keys already seen, including false positives."""
        hits = [keys[:0]]
        for start in range(0, len(keys), _KEYS_PER_BATCH):
            batch = keys[start : start + _KEYS_PER_BATCH]
            is_hit = self.contains(batch) | (count_prior_occurrences(batch) > 0)
            self.insert(batch[~is_hit])
            hits.append(batch[is_hit])
        unique_hits = np.unique(np.concatenate(hits))
        # A false positive needs its own fingerprint, or deleting the colliding key would cause a false negative.
        self.insert(unique_hits[~np.isin(unique_hits, self.keys)])
        return unique_hits

    def delete(self, keys: np.ndarray) -> None:
        """Delete the given keys, clearing one fingerprint per key. Keys not in the filter are ignored."""
        stored_keys = self.keys
        should_delete = np.isin(stored_keys, keys)
        self._stored = [stored_keys[~should_delete]]
        bucket_ids, fingerprints = self._locate(stored_keys[should_delete])
        while len(fingerprints):
            matches = self.buckets[bucket_ids] == fingerprints[:, None]
            present = np.flatnonzero(matches.any(axis=1))
            selected = present[count_prior_occurrences(bucket_ids[present]) == 0]
            self.buckets[bucket_ids[selected], matches[selected].argmax(axis=1)] = 0
            bucket_ids = np.delete(self._other(bucket_ids, fingerprints), selected)
            fingerprints = np.delete(fingerprints, selected)

    def _locate(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hashes = mix64(keys.view(np.uint64))
        fingerprints = (hashes >> np.uint64(32)) % np.uint64(2**16 - 1) + np.uint64(1)
        return hashes.view(np.int64) & (len(self.buckets) - 1), fingerprints.astype(
            np.uint16
        )

    def _other(self, bucket_ids: np.ndarray, fingerprints: np.ndarray) -> np.ndarray:
        return bucket_ids ^ (
            mix64(fingerprints.astype(np.uint64)).view(np.int64)
            & (len(self.buckets) - 1)
        )

    def _place(self, keys: np.ndarray) -> bool:
        """Insert one fingerprint per bucket per round. Evicted and pending ones retry in their alternate buckets."""
        if len(keys) > self.buckets.size:
            return False
        bucket_ids, fingerprints = self._locate(keys)
        for attempt in range(MAX_EVICTIONS):
            if not len(fingerprints):
                break
            target_buckets, selected = np.unique(bucket_ids, return_index=True)
            is_free = self.buckets[target_buckets] == 0
            slot_ids = np.where(
                is_free.any(axis=1),
                is_free.argmax(axis=1),
                (fingerprints[selected] ^ attempt) % SLOTS_PER_BUCKET,
            )
            self.buckets[target_buckets, slot_ids], fingerprints[selected] = (
                fingerprints[selected],
                self.buckets[target_buckets, slot_ids],
            )
            bucket_ids = self._other(bucket_ids, fingerprints)[fingerprints != 0]
            fingerprints = fingerprints[fingerprints != 0]
        return not len(fingerprints)
