"""Text tokenization using a tokenizer file from the ``tokenizers`` library."""

import json
import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from clickwake.llm.memo import WordCache
from clickwake.llm.texts import (
    NON_WHITESPACE,
    WHITESPACE,
    Texts,
    build_byte_lookup,
    sizes_to_offsets,
    concat_ranges,
)
from clickwake.llm.workers import slice_text_batch

# Binary columns store token ids as little-endian unsigned 32-bit integers.
TOKEN_ID_DTYPE = np.dtype("<u4")

_DEFAULT_TOKENIZER_FILE = "word_bpe_49k.json"
_WORDS_PER_TEXT = 64

_PUNCTUATION = b".,"
_IS_PUNCTUATION = build_byte_lookup(_PUNCTUATION)
_IS_LETTER = build_byte_lookup(
    bytes(value for value in range(128) if chr(value).isalpha())
)

# With these normalizers and pre-tokenizers, case and whitespace are discarded, and no token spans
# whitespace or the boundary between a letter and a following period or comma.
_WORD_LEVEL_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_LEVEL_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]


class TokenizedBatch(NamedTuple):
    """A batch of documents with their concatenated token ids and per-document token counts."""

    doc_ids: pa.Array
    ids: np.ndarray
    sizes: np.ndarray


def broadcast_tokenizer(spark: SparkSession, path: str | None) -> Broadcast:
    """Broadcast the contents of a tokenizer file. Defaults to the word BPE in ``$TOKENIZER_DIR``."""
    file = (
        Path(path)
        if path
        else Path(os.environ["TOKENIZER_DIR"], _DEFAULT_TOKENIZER_FILE)
    )
    return spark.sparkContext.broadcast(file.read_bytes())


def tokenize(
    batches: Iterator[pa.RecordBatch], definition: bytes, end_id: int
) -> Iterator[TokenizedBatch]:
    """Tokenize batches of ``doc_id`` and ``text``, appending ``end_id`` to each document."""
    encoder = _get_encoder(definition)
    for batch in batches:
        for row_slice in slice_text_batch(batch["text"]):
            ids, sizes = encoder.encode(batch["text"][row_slice])
            # take() copies the doc ids. A zero-copy slice would keep the batch's texts in memory too.
            doc_ids = batch["doc_id"].take(np.arange(row_slice.start, row_slice.stop))
            yield TokenizedBatch(
                doc_ids, np.insert(ids, np.cumsum(sizes), end_id), sizes + 1
            )


def ids_to_binary(ids: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Convert concatenated token ids to a binary array with one value per entry in ``sizes``."""
    offsets = sizes_to_offsets(sizes) * TOKEN_ID_DTYPE.itemsize
    buffers = [
        None,
        pa.py_buffer(offsets),
        pa.py_buffer(np.ascontiguousarray(ids, TOKEN_ID_DTYPE)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(sizes), buffers).cast(
        pa.binary()
    )


class CachingEncoder:
    """Produces the same ids as ``Tokenizer.encode(text, add_special_tokens=False)``, without truncation.

    Most words in a corpus are repeats. If the tokenizer encodes words independently, only cache misses
    are passed to it, which is about ten times faster. Other tokenizers fall back to encoding whole texts.
    """

    def __init__(self, definition: bytes):
        self._tokenizer = Tokenizer.from_buffer(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        config = json.loads(definition)
        self._added = [
            token["content"].lower().encode() for token in config["added_tokens"]
        ]
        self._memo = (
            WordCache(self._encode_words)
            if _encodes_words_independently(config)
            else None
        )
        if self._memo:
            vocabulary = config["model"]["vocab"]
            suffix = config["model"]["end_of_word_suffix"]
            self._ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
            self._ends_word[
                [
                    token_id
                    for token, token_id in vocabulary.items()
                    if token.endswith(suffix)
                ]
            ] = True

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the token count of each text."""
        if not self._memo:
            return self._encode_texts(texts.to_pylist())
        batch = Texts.of(texts)
        lowercased = batch.lower()
        # Only added tokens are case-sensitive.
        if not any(token in lowercased.data for token in self._added):
            batch = lowercased
        split_points = (
            np.flatnonzero(
                batch.among(_IS_LETTER)[:-1] & batch.among(_IS_PUNCTUATION)[1:]
            )
            + 1
        )
        words = batch.words(NON_WHITESPACE, cuts=split_points)
        ids, sizes = self._memo.look_up(words.values)
        return ids.view(TOKEN_ID_DTYPE), np.diff(sizes_to_offsets(sizes)[words.offsets])

    def _encode_texts(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ids = np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings), TOKEN_ID_DTYPE
        )
        return ids, np.fromiter(map(len, encodings), np.int64)

    def _encode_words(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Encode alphabetic words in space-joined groups, which halves their cost, and the rest individually."""
        texts = np.array([word.decode() for word in words], object)
        is_alpha = np.fromiter(map(str.isalpha, texts), bool)
        groups = np.array_split(
            np.flatnonzero(is_alpha), is_alpha.sum() // _WORDS_PER_TEXT + 1
        )
        encoded_groups = [
            self._encode_together(texts[group].tolist()) for group in groups
        ]
        ids, sizes = map(
            np.concatenate,
            zip(*encoded_groups, self._encode_texts(texts[~is_alpha].tolist())),
        )
        inverse_order = np.argsort(np.argsort(~is_alpha, kind="stable"))
        return (
            ids[
                concat_ranges(
                    sizes_to_offsets(sizes)[inverse_order], sizes[inverse_order]
                )
            ],
            sizes[inverse_order],
        )

    def _encode_together(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        ids, _ = self._encode_texts([" ".join(words)])
        word_ends = np.flatnonzero(self._ends_word[ids]) + 1
        # Every word has at least one end-of-word token. If each has exactly one, they mark the word boundaries.
        return (
            (ids, np.diff(word_ends, prepend=0))
            if len(word_ends) == len(words)
            else self._encode_texts(words)
        )


@lru_cache(maxsize=1)
def _get_encoder(definition: bytes) -> CachingEncoder:
    """Return the worker's encoder, cached across tasks. Parallelism defaults to off, as a task has one core."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return CachingEncoder(definition)


def _encodes_words_independently(config: dict) -> bool:
    added_tokens = [token["content"] for token in config["added_tokens"]]
    return bool(
        (config["normalizer"] or {}).get("normalizers") == _WORD_LEVEL_NORMALIZERS
        and (config["pre_tokenizer"] or {}).get("pretokenizers")
        == _WORD_LEVEL_PRE_TOKENIZERS
        and config["model"].get("end_of_word_suffix")
        and not config["model"].get("dropout")
        and not any(
            token.isalpha() or set(token.encode()) & set(WHITESPACE + _PUNCTUATION)
            for token in added_tokens
        )
    )
