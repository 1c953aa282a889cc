"""A cuckoo filter that stores full entries alongside their fingerprints, so lookups have no false positives.

See Fan, Andersen, Kaminsky and Mitzenmacher, "Cuckoo filter: practically better than Bloom", CoNEXT 2014.
"""

import random
from array import array
from collections.abc import Iterator
from dataclasses import dataclass

SLOTS_PER_BUCKET = 4
MAX_EVICTIONS = 64
FREE = 0
# An odd multiplier that hashes a fingerprint to the XOR offset between its two candidate buckets.
FINGERPRINT_MULTIPLIER = 0x5BD1E995


@dataclass
class Entry:
    """An indexed text with its digest, content, largest document id and row count."""

    digest: bytes
    content: bytes
    keep_id: int | None
    copies: int


class CuckooFilter:
    """An in-memory index of the entries in one shard.

    Each digest maps to a 16-bit fingerprint (tag) and two candidate buckets. Fingerprints can collide,
    so a match is verified against the digest and content stored in that slot.
    """

    def __init__(self, buckets: int = 1024):
        if buckets < 1 or buckets & (buckets - 1):
            raise ValueError("the number of buckets must be a power of two")
        self._random = random.Random(0)
        self._clear(buckets)

    def __iter__(self) -> Iterator[Entry]:
        return (entry for entry in self._entries if entry is not None)

    def find(self, digest: bytes, content: bytes) -> Entry | None:
        slot = self._slot_of(digest, content)
        return None if slot is None else self._entries[slot]

    def insert(self, entry: Entry) -> None:
        """Insert an entry, or merge it into the existing entry with the same content."""
        if existing := self.find(entry.digest, entry.content):
            existing.copies += entry.copies
            existing.keep_id = max(
                (e.keep_id for e in (existing, entry) if e.keep_id is not None),
                default=None,
            )
        elif evicted := self._place(entry):
            self._grow([*self, evicted])

    def delete(self, digest: bytes, content: bytes) -> bool:
        """Remove an entry and return whether it existed. Other entries with the same fingerprint are unaffected."""
        slot = self._slot_of(digest, content)
        if slot is not None:
            self._tags[slot], self._entries[slot] = FREE, None
        return slot is not None

    def _clear(self, buckets: int) -> None:
        self.buckets = buckets
        self._tags = array("H", [FREE]) * (buckets * SLOTS_PER_BUCKET)
        self._entries: list[Entry | None] = [None] * len(self._tags)

    def _locate(self, digest: bytes) -> tuple[int, int]:
        """Return the fingerprint and primary bucket for a digest."""
        return (
            int.from_bytes(digest[8:10]) or 1,
            int.from_bytes(digest[:8]) % self.buckets,
        )

    def _other_bucket(self, fingerprint: int, bucket: int) -> int:
        return bucket ^ (fingerprint * FINGERPRINT_MULTIPLIER % self.buckets)

    def _slots(self, fingerprint: int, bucket: int) -> list[int]:
        """Return a fingerprint's candidate slots: those in ``bucket``, then those in its alternate bucket."""
        start = bucket * SLOTS_PER_BUCKET
        alt_start = self._other_bucket(fingerprint, bucket) * SLOTS_PER_BUCKET
        return [
            *range(start, start + SLOTS_PER_BUCKET),
            *range(alt_start, alt_start + SLOTS_PER_BUCKET),
        ]

    def _slot_of(self, digest: bytes, content: bytes) -> int | None:
        fingerprint, bucket = self._locate(digest)
        for slot in self._slots(fingerprint, bucket):
            if self._tags[slot] == fingerprint and self._entries[slot].digest == digest:
                if self._entries[slot].content != content:
                    raise ValueError(
                        f"different contents have the digest {digest.hex()}"
                    )
                return slot
        return None

    def _place(self, entry: Entry) -> Entry | None:
        """Store an entry, evicting others to their alternate buckets. On overflow, return the last evicted entry."""
        fingerprint, bucket = self._locate(entry.digest)
        for _ in range(MAX_EVICTIONS):
            slots = self._slots(fingerprint, bucket)
            free_slots = [slot for slot in slots if self._tags[slot] == FREE]
            slot = (
                free_slots[0]
                if free_slots
                else slots[self._random.randrange(SLOTS_PER_BUCKET)]
            )
            fingerprint, self._tags[slot] = self._tags[slot], fingerprint
            entry, self._entries[slot] = self._entries[slot], entry
            if free_slots:
                return None
            bucket = self._other_bucket(fingerprint, bucket)
        return entry

    def _grow(self, entries: list[Entry]) -> None:
        """Double the bucket count until all entries fit. Rehashing needs the stored digests, not just fingerprints."""
        self._clear(2 * self.buckets)
        while any(map(self._place, entries)):
            self._clear(2 * self.buckets)
