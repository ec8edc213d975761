"""Compressed bitmaps over a block of documents, with bit planes for occurrence counts.

A bitmap stores only its nonzero 64-bit words, so a rare key costs one word and a key present in
every document costs about one bit per document. Plane k marks the documents whose count has bit k
set, forming a bit-sliced index (O'Neil and Quass, SIGMOD 1997).
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from watchledger.llm.batches import run_start_mask

# A block has 2 ** BLOCK_BITS documents.
BLOCK_BITS = 12

_WORD_BITS = 6
_INDEX_BITS = BLOCK_BITS - _WORD_BITS
_PLANE_BITS = 5
_STORED_WORD_DTYPE = np.dtype([("plane", "u1"), ("index", "u1"), ("bits", "<u8")])


@dataclass(frozen=True)
class Bitmaps:
    """Bit-sliced bitmaps for keys numbered from 0, stored as their nonzero words.

    Attributes:
        key, plane: The key and bit plane that each word belongs to.
        index: The word's position in its plane. It covers 64 members starting at ``64 * index``.
    """

    key: np.ndarray
    plane: np.ndarray
    index: np.ndarray
    bits: np.ndarray
    n_keys: int

    @classmethod
    def of(
        cls, key: np.ndarray, member: np.ndarray, counts: np.ndarray, n_keys: int
    ) -> Bitmaps:
        """Build bitmaps from ``(key, member)`` pairs and their ``counts``. Pairs must be unique."""
        base_positions = key.astype(np.int64) << (_PLANE_BITS + BLOCK_BITS) | member
        planes = range(int(counts.max(initial=1)).bit_length())
        bit_positions = [
            base_positions[counts >> plane & 1 > 0] | plane << BLOCK_BITS
            for plane in planes
        ]
        bit_positions = np.sort(np.concatenate(bit_positions))
        bits = np.uint64(1) << _low_bits(bit_positions, _WORD_BITS).astype(np.uint64)
        return cls._from_sorted(bit_positions >> _WORD_BITS, bits, n_keys)

    @classmethod
    def from_arrow(cls, serialized: pa.Array, key: np.ndarray, n_keys: int) -> Bitmaps:
        """Deserialize :meth:`to_arrow` values, given the key of each. Keys may repeat."""
        words = np.frombuffer(b"".join(serialized.to_pylist()), _STORED_WORD_DTYPE)
        word_counts = (
            pc.binary_length(serialized).to_numpy() // _STORED_WORD_DTYPE.itemsize
        )
        plane, index = (words[name].astype(np.int64) for name in ("plane", "index"))
        return cls(
            np.repeat(key, word_counts), plane, index, words["bits"].copy(), n_keys
        )

    @classmethod
    def _from_sorted(
        cls, word_ids: np.ndarray, bits: np.ndarray, n_keys: int
    ) -> Bitmaps:
        run_starts = np.flatnonzero(run_start_mask(word_ids))
        word_ids = word_ids[run_starts]
        bits = np.bitwise_or.reduceat(bits, run_starts)
        key = word_ids >> (_PLANE_BITS + _INDEX_BITS)
        plane = _low_bits(word_ids >> _INDEX_BITS, _PLANE_BITS)
        return cls(key, plane, _low_bits(word_ids, _INDEX_BITS), bits, n_keys)

    def merged(self) -> Bitmaps:
        """Return a sorted copy, merging words with the same key, plane and index by bitwise OR."""
        word_ids = (self.key << _PLANE_BITS | self.plane) << _INDEX_BITS | self.index
        order = np.argsort(word_ids, kind="stable")
        return self._from_sorted(word_ids[order], self.bits[order], self.n_keys)

    def members(self) -> Bitmaps:
        """Return each key's membership bitmap, the bitwise OR of its planes."""
        return replace(self, plane=np.zeros_like(self.plane)).merged()

    def totals(self) -> np.ndarray:
        """Return each key's total count, the weighted sum of its planes' popcounts."""
        totals = np.zeros(self.n_keys, np.int64)
        np.add.at(
            totals, self.key, np.bitwise_count(self.bits).astype(np.int64) << self.plane
        )
        return totals

    def postings(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the key, member and weight of each set bit. A pair's weights sum to its count."""
        is_set = np.unpackbits(self.bits.view(np.uint8), bitorder="little").view(bool)
        bit_positions = np.flatnonzero(is_set)
        word_indices = bit_positions >> _WORD_BITS
        member = self.index[word_indices] << _WORD_BITS | _low_bits(
            bit_positions, _WORD_BITS
        )
        return self.key[word_indices], member, 1 << self.plane[word_indices]

    def to_arrow(self) -> pa.BinaryArray:
        """Serialize to one binary value per key. The words must be sorted by key."""
        words = np.rec.fromarrays(
            [self.plane, self.index, self.bits], dtype=_STORED_WORD_DTYPE
        )
        offsets = (
            np.searchsorted(self.key, np.arange(self.n_keys + 1))
            * _STORED_WORD_DTYPE.itemsize
        )
        buffers = [
            None,
            pa.py_buffer(offsets.astype(np.int32)),
            pa.py_buffer(words.tobytes()),
        ]
        return pa.Array.from_buffers(pa.binary(), self.n_keys, buffers)


def _low_bits(values: np.ndarray, n_bits: int) -> np.ndarray:
    return values & (1 << n_bits) - 1
