"""A static range asymmetric numeral system (rANS) codec with interleaved lanes.

See Duda, "Asymmetric numeral systems" (2013) and Giesen, "Interleaved entropy coders" (2014). Each
lane has a 64-bit state, and all lanes of a block share one stream of 32-bit words. Each step encodes
one symbol per lane. A checkpoint stores the lane states and the stream offset at the start of a
segment of steps, so the segments of a block can be decoded in parallel.
"""

import zlib
from functools import cached_property
from typing import NamedTuple

import numpy as np

from clickwake.llm.texts import sizes_to_offsets

_PRECISION_BITS = 20
_NUM_SLOTS = 1 << _PRECISION_BITS
_WORD_BITS = 32
_MIN_STATE = 1 << 31
_WORD, _STATE = np.dtype("<u4"), np.dtype("<u8")

_MAX_LANES = 512
_STEPS_PER_CHECKPOINT = 512


class CorruptBlockError(ValueError):
    """Raised when a block or its frequency table is corrupt."""


class EncodedBlock(NamedTuple):
    """A block of encoded symbols that can be decoded given only its frequency table."""

    n_tokens: int
    lanes: int
    checkpoints: bytes
    words: bytes
    crc32: int


class FrequencyTable:
    """Symbol frequencies quantized to 2**20 slots. Symbols that never occur get no slots."""

    def __init__(self, frequencies: np.ndarray):
        self.frequencies = frequencies.astype(_STATE)
        self.first_slots = sizes_to_offsets(frequencies)[:-1].astype(_STATE)

    @classmethod
    def from_counts(cls, counts: np.ndarray) -> "FrequencyTable":
        """Assign one slot to each observed symbol and distribute the rest in proportion to the counts."""
        remaining_slots = _NUM_SLOTS - np.count_nonzero(counts)
        if remaining_slots < 0:
            raise ValueError(f"a table holds at most {_NUM_SLOTS} different symbols")
        return cls(
            (counts > 0)
            + np.diff(sizes_to_offsets(counts) * remaining_slots // counts.sum())
        )

    @classmethod
    def from_bytes(cls, data: bytes) -> "FrequencyTable":
        try:
            return cls(np.frombuffer(zlib.decompress(data), _WORD))
        except zlib.error as error:
            raise CorruptBlockError("the frequency table is damaged") from error

    def to_bytes(self) -> bytes:
        return zlib.compress(self.frequencies.astype(_WORD).tobytes())

    @cached_property
    def slot_symbols(self) -> np.ndarray:
        symbols = np.arange(
            len(self.frequencies), dtype=np.min_scalar_type(len(self.frequencies))
        )
        return np.repeat(symbols, self.frequencies.astype(np.int64))


def encode(symbols: np.ndarray, table: FrequencyTable) -> EncodedBlock:
    """Encode a non-empty array of symbols. Every symbol must have a nonzero frequency in the table."""
    lanes = min(_MAX_LANES, -(-len(symbols) // _STEPS_PER_CHECKPOINT))
    num_segments, num_steps = _segment_shape(len(symbols), lanes)
    padding = np.full(
        num_segments * num_steps * lanes - len(symbols), table.frequencies.argmax()
    )
    grid = np.concatenate([symbols, padding]).reshape(num_segments, num_steps, lanes)

    # Encode in reverse so that the decoder emits symbols in their original order.
    states = np.full(lanes, _MIN_STATE, _STATE)
    checkpoints = np.empty((num_segments, 1 + lanes), _STATE)
    words = []
    for segment in reversed(range(num_segments)):
        rows = grid[segment, ::-1]
        frequencies = table.frequencies[rows]
        limits = frequencies << (63 - _PRECISION_BITS)
        for frequency, first_slot, limit in zip(
            frequencies, table.first_slots[rows], limits
        ):
            renorm_lanes = (states >= limit).nonzero()[0]
            renorm_states = states[renorm_lanes]
            words.append(renorm_states)
            states[renorm_lanes] = renorm_states >> _WORD_BITS
            quotient, remainder = np.divmod(states, frequency)
            states = (quotient << _PRECISION_BITS) + remainder + first_slot
        checkpoints[segment, 0], checkpoints[segment, 1:] = sum(map(len, words)), states
    stream = np.concatenate(words[::-1]).astype(_WORD)
    checkpoints[:, 0] = len(stream) - checkpoints[:, 0]
    return EncodedBlock(
        len(symbols), lanes, checkpoints.tobytes(), stream.tobytes(), _checksum(symbols)
    )


def decode(block: EncodedBlock, table: FrequencyTable) -> np.ndarray:
    """Decode a block's symbols. Raises :class:`CorruptBlockError` instead of returning corrupt data."""
    num_segments, num_steps = _segment_shape(block.n_tokens, block.lanes)
    grid = np.empty((num_segments, num_steps, block.lanes), _WORD)
    try:
        checkpoints = np.frombuffer(block.checkpoints, _STATE).reshape(
            num_segments, 1 + block.lanes
        )
        stream = np.frombuffer(block.words, _WORD)
        stream_offsets, states = (
            checkpoints[:, 0].astype(np.int64),
            checkpoints[:, 1:].flatten(),
        )
        segment_bounds = np.arange(num_segments + 1) * block.lanes
        for step in range(num_steps):
            slots = states & (_NUM_SLOTS - 1)
            symbols = table.slot_symbols[slots.view(np.int64)].astype(np.int64)
            grid[:, step] = symbols.reshape(num_segments, -1)
            states = (
                table.frequencies[symbols] * (states >> _PRECISION_BITS)
                + slots
                - table.first_slots[symbols]
            )
            renorm_lanes = (states < _MIN_STATE).nonzero()[0]
            renorm_offsets = renorm_lanes.searchsorted(segment_bounds)
            read_counts = renorm_offsets[1:] - renorm_offsets[:-1]
            words = stream[
                (stream_offsets - renorm_offsets[:-1]).repeat(read_counts)
                + np.arange(len(renorm_lanes))
            ]
            states[renorm_lanes] = (states[renorm_lanes] << _WORD_BITS) | words
            stream_offsets += read_counts
    except (IndexError, ValueError) as error:
        raise CorruptBlockError("the block's parts do not fit together") from error
    symbols = grid.reshape(-1)[: block.n_tokens]
    if _checksum(symbols) != block.crc32:
        raise CorruptBlockError("the decoded tokens fail their checksum")
    return symbols


def _segment_shape(num_symbols: int, lanes: int) -> tuple[int, int]:
    """Return the number of segments and steps per segment needed to hold ``num_symbols``."""
    num_segments = -(-num_symbols // (lanes * _STEPS_PER_CHECKPOINT))
    return num_segments, -(-num_symbols // (lanes * num_segments))


def _checksum(symbols: np.ndarray) -> int:
    return zlib.crc32(np.ascontiguousarray(symbols, _WORD))
