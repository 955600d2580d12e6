"""A bounded cache that memoizes an expensive per-word function, with vectorized batch lookups."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from clickwake.llm.texts import Texts, sizes_to_offsets, concat_ranges

# A key is the word's zero-padded bytes followed by its length, so cached words never share a key.
_KEY_BYTES = 24
_KEY_MASKS = np.tri(_KEY_BYTES + 1, _KEY_BYTES, -1, np.uint8) * 255
_HASH_MULTIPLIERS = (
    np.random.default_rng(0).integers(0, 2**64, _KEY_BYTES // 8, np.uint64) | 1
)
_VALUES_PER_SLOT = 4
_WORDS_PER_BATCH = 20_000


class WordCache:
    """An array-backed hash table that is cleared when 70% full. Words of 24 bytes or more are not cached.

    Args:
        compute: Maps each word in a list to a sequence of 32-bit integers. Returns the concatenated
            sequences and their lengths.
        slot_bits: The table has ``2 ** slot_bits`` slots of 48 bytes each.
    """

    def __init__(
        self,
        compute: Callable[[list[bytes]], tuple[np.ndarray, np.ndarray]],
        slot_bits: int = 20,
    ):
        self._compute = compute
        self._slot_bits = slot_bits
        self._forget()

    def look_up(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the result of ``compute`` for the words, computing only cache misses. No word may be empty."""
        if not len(words):
            return np.empty(0, np.int32), np.empty(0, np.int64)
        if self._free_slots <= 0 or self._used >= _VALUES_PER_SLOT << self._slot_bits:
            self._forget()
        encoded = words.dictionary_encode()
        keys, is_cacheable = _build_cache_keys(encoded.dictionary)
        slots, value_refs = self._find(keys)
        misses = np.flatnonzero(value_refs == 0)
        for start in range(0, len(misses), _WORDS_PER_BATCH):
            batch = misses[start : start + _WORDS_PER_BATCH]
            value_refs[batch] = self._store(
                *self._compute(encoded.dictionary.take(batch).to_pylist())
            )

        # If several new words collide on the same free slot, insert only one of them.
        to_insert = misses[is_cacheable[misses]][: self._free_slots]
        to_insert = to_insert[np.unique(slots[to_insert], return_index=True)[1]]
        self._table[slots[to_insert]] = np.column_stack(
            [keys[to_insert], value_refs[to_insert]]
        )
        self._free_slots -= len(to_insert)

        value_refs = value_refs.view(np.int64)[encoded.indices.to_numpy()]
        sizes = value_refs & 0xFFFFFFFF
        return self._values[concat_ranges(value_refs >> 32, sizes)], sizes

    def _forget(self) -> None:
        self._table = np.zeros((1 << self._slot_bits, _KEY_BYTES // 8 + 1), np.uint64)
        self._values = np.empty(_VALUES_PER_SLOT << self._slot_bits, np.int32)
        self._free_slots, self._used = len(self._table) * 7 // 10, 1

    def _find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Find each key's slot and value reference by linear probing. The reference is 0 for a free slot."""
        hashes = (keys ^ (keys >> 29)) @ _HASH_MULTIPLIERS
        slots = (hashes >> (64 - self._slot_bits)).astype(np.int64)
        value_refs = np.empty(len(keys), np.uint64)
        pending = np.arange(len(keys))
        while len(pending):
            entries = self._table.take(slots[pending], axis=0)
            value_refs[pending] = entries[:, -1]
            key_mismatch = np.logical_or.reduce(
                [entries[:, i] != keys[:, i] for i in range(keys.shape[1])]
            )
            collisions = np.flatnonzero(key_mismatch & (entries[:, -1] != 0))
            pending, keys = pending[collisions], keys[collisions]
            slots[pending] = (slots[pending] + 1) % len(self._table)
        return slots, value_refs

    def _store(self, values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Append sequences to the value buffer and return their references, packed as ``offset << 32 | size``."""
        start, self._used = self._used, self._used + len(values)
        if self._used > len(self._values):
            self._values = np.resize(self._values, self._used + self._used // 8)
        self._values[start : self._used] = values
        return (start + sizes_to_offsets(sizes)[:-1]) << 32 | sizes


def _build_cache_keys(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's key and whether the word fits in it. Keys of longer words never match a cached key."""
    data, offsets = Texts.of(words)
    lengths = np.minimum(np.diff(offsets), _KEY_BYTES)
    keys = sliding_window_view(
        np.frombuffer(data + bytes(_KEY_BYTES), np.uint8), _KEY_BYTES
    )[offsets[:-1]]
    keys &= _KEY_MASKS.take(lengths, axis=0)
    keys[:, -1] = lengths
    return keys.view(np.uint64), lengths < _KEY_BYTES
