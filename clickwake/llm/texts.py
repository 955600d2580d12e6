"""Text batches stored as one contiguous UTF-8 buffer for vectorized processing."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

WHITESPACE = b" \t\n\x0b\x0c\r"


def build_byte_lookup(members: bytes) -> bytes:
    """Build a 256-entry membership lookup table for :meth:`Texts.among`."""
    return bytes(value in members for value in range(256))


NON_WHITESPACE = build_byte_lookup(
    bytes(value for value in range(256) if value not in WHITESPACE)
)
# ASCII letters and digits, plus all non-ASCII characters.
ALPHANUMERIC = build_byte_lookup(
    bytes(value for value in range(256) if value > 127 or bytes([value]).isalnum())
)


class Words(NamedTuple):
    """The words in a batch of texts. Text ``i`` contains ``values[offsets[i]:offsets[i + 1]]``.

    ``starts`` and ``ends`` are each word's byte offsets in the batch, and ``text_offsets`` are each text's.
    """

    values: pa.Array
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    text_offsets: np.ndarray


class Texts(NamedTuple):
    """A batch of concatenated texts. Text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: bytes
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Texts":
        """Build a batch from an Arrow string array, which must not contain nulls."""
        texts = texts.cast(pa.large_binary())
        _, offsets, data = texts.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
        return cls(data[offsets[0] : offsets[-1]].to_pybytes(), offsets - offsets[0])

    def lower(self) -> "Texts":
        """Lowercase ASCII letters, preserving byte offsets."""
        return Texts(self.data.lower(), self.offsets)

    def among(self, lookup: bytes) -> np.ndarray:
        """Return a boolean mask of the bytes that belong to a :func:`build_byte_lookup` table."""
        return np.frombuffer(self.data.translate(lookup), bool)

    def words(self, lookup: bytes, cuts: np.ndarray | None = None) -> Words:
        """Tokenize into maximal runs of bytes in ``lookup``, also splitting before each byte offset in ``cuts``."""
        starts, ends = find_true_runs(
            self.among(lookup),
            self.offsets if cuts is None else np.append(self.offsets, cuts),
        )
        buffers = [
            None,
            pa.py_buffer(sizes_to_offsets(ends - starts)),
            pa.py_buffer(self._only(lookup)),
        ]
        values = pa.Array.from_buffers(pa.large_binary(), len(starts), buffers)
        return Words(
            values, np.searchsorted(starts, self.offsets), starts, ends, self.offsets
        )

    def _only(self, lookup: bytes) -> bytes:
        return self.data.translate(
            None, bytes(value for value in range(256) if not lookup[value])
        )


def find_true_runs(mask: np.ndarray, cuts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and exclusive ends of the runs of true values, splitting before each index in ``cuts``."""
    continues_run = np.zeros(len(mask) + 1, bool)
    continues_run[1:-1] = mask[1:] & mask[:-1]
    continues_run[cuts] = False
    return (
        np.flatnonzero(mask & ~continues_run[:-1]),
        np.flatnonzero(mask & ~continues_run[1:]) + 1,
    )


def join_with_spaces(words: Words) -> tuple[bytes, np.ndarray]:
    """Join words with spaces, including a leading and a trailing one, and return the bytes and space offsets."""
    space_offsets = sizes_to_offsets(words.ends - words.starts + 1)
    is_word_byte = np.ones(space_offsets[-1] + 1, bool)
    is_word_byte[space_offsets] = False
    joined = np.full(len(is_word_byte), ord(" "), np.uint8)
    joined[is_word_byte] = np.frombuffer(words.values.buffers()[2], np.uint8)
    return joined.tobytes(), space_offsets


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the prefix sums of ``sizes``: each segment's start offset, followed by the total size."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def owners(sizes: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, given the sizes of consecutive segments."""
    return np.repeat(np.arange(len(sizes)), sizes)


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and sizes."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield slices of consecutive items whose sizes sum to at most ``limit``. An oversized item gets its own slice."""
    offsets, start = sizes_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop
