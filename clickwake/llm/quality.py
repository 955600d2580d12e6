"""A document quality classifier that uses attention-based multiple-instance learning over passages."""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from clickwake.llm import attention
from clickwake.llm.attention import Bags, Network
from clickwake.llm.labels import sample_labelled_texts
from clickwake.llm.texts import (
    NON_WHITESPACE,
    Texts,
    sizes_to_offsets,
    owners,
    concat_ranges,
)
from clickwake.llm.workers import map_text_batches
from clickwake.scratch import temporary_tables

# Byte classes, numbered from 1. Unlisted bytes, such as symbols, fall into class 0.
_BYTE_CLASSES = (
    string.ascii_lowercase.encode(),
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    b" \t",
    b"\n\r",
    b".",
    b",;:",
    b"!?",
    b"'\"()-",
    bytes(range(0x80, 0xC0)),
    bytes(range(0xC0, 0x100)),
)
_BYTE_CLASS_LOOKUP = bytes(
    sum(
        class_id
        for class_id, members in enumerate(_BYTE_CLASSES, 1)
        if value in members
    )
    for value in range(256)
)
_NUM_BYTE_CLASSES = len(_BYTE_CLASSES) + 1
_BIGRAM_BUCKETS = 128
_WORD_LENGTH_BUCKETS = 16
_PASSAGES_PER_BATCH = 1024


@dataclass(frozen=True)
class QualityModel:
    """A gated-attention network over passages of at most ``passage_bytes`` bytes."""

    network: Network
    passage_bytes: int

    def score(self, text: Column | str = "text") -> Column:
        """Return the probability that a text is high quality.

        Duplicate texts get the same score. A null or empty text is treated as one empty passage.
        """
        return map_text_batches(self._scores, text, "double")

    def attention(self, text: Column | str = "text") -> Column:
        """Return the attention weight of each of a text's equal-length passages."""
        return map_text_batches(self._weights, text, "array<float>")

    def _scores(self, texts: pa.Array) -> pa.Array:
        # Round away floating-point noise, which depends on which texts share a batch.
        return pa.array(
            self.network.forward(
                encode_passages(texts, self.passage_bytes)
            ).score.round(9)
        )

    def _weights(self, texts: pa.Array) -> pa.Array:
        bags = encode_passages(texts, self.passage_bytes)
        weights = self.network.forward(bags).attention.astype(np.float32)
        return pa.ListArray.from_arrays(
            sizes_to_offsets(bags.sizes).astype(np.int32), weights
        )


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    max_documents: int = 6_000,
    max_bytes: int = 16 << 20,
    passage_bytes: int = 512,
    steps: int = 1_000,
) -> QualityModel:
    """Train a quality model on document-level ``labels`` (1 means high quality).

    The network is fitted on a deduplicated sample of whole texts, capped at ``max_documents`` and
    ``max_bytes``. If the sample has no negative examples, the model scores every text near 1. If it
    has only negative examples, the model scores every text near 0.
    """
    with temporary_tables(documents.sparkSession):
        sample = (
            sample_labelled_texts(documents, labels, max_documents, max_bytes)
            .toArrow()
            .sort_by("draw")
        )
    texts = sample["text"].combine_chunks()
    targets = sample["label"].to_numpy()
    if targets.all() or not targets.any():
        network = _build_constant_network(10 if targets.all() else -10)
    else:
        network = attention.train(encode_passages(texts, passage_bytes), targets, steps)
    return QualityModel(
        Network(*(layer.astype(np.float64) for layer in network)), passage_bytes
    )


def encode_passages(texts: pa.Array, passage_bytes: int) -> Bags:
    """Split each text into equal-length passages and extract their features.

    Passages are processed in batches of bounded size, regardless of text length.
    """
    data, text_offsets = Texts.of(texts)
    passage_counts = np.maximum(1, -(-np.diff(text_offsets) // passage_bytes))
    base_sizes, remainders = np.divmod(np.diff(text_offsets), passage_counts)
    offsets = sizes_to_offsets(
        np.repeat(base_sizes, passage_counts)
        + (concat_ranges(0, passage_counts) < np.repeat(remainders, passage_counts))
    )
    batches = (
        offsets[start : start + _PASSAGES_PER_BATCH + 1]
        for start in range(0, passage_counts.sum(), _PASSAGES_PER_BATCH)
    )
    features = [
        _extract_features(
            Texts(data[batch[0] : batch[-1]], batch - batch[0]), passage_bytes
        )
        for batch in batches
    ]
    return Bags(np.concatenate(features), passage_counts)


def _extract_features(passages: Texts, passage_bytes: int) -> np.ndarray:
    """Extract language-agnostic features for each passage.

    The features are normalized histograms of byte-class bigrams, hashed byte bigrams and word
    lengths, plus word repetition rates and the passage length.
    """
    lengths = np.diff(passages.offsets)
    byte_passage_ids = owners(lengths)

    def histogram(
        passage_ids: np.ndarray, values: np.ndarray, num_buckets: int
    ) -> np.ndarray:
        counts = np.bincount(
            passage_ids * num_buckets + values, minlength=len(lengths) * num_buckets
        ).reshape(-1, num_buckets)
        return np.sqrt(
            counts / np.maximum(1, counts.sum(axis=1, keepdims=True)), dtype=np.float32
        )

    def lag(values: np.ndarray) -> np.ndarray:
        shifted = np.insert(values, 0, 0)
        shifted[passages.offsets] = 0
        return shifted[:-1]

    lowered = passages.lower()
    byte_classes = np.frombuffer(passages.data.translate(_BYTE_CLASS_LOOKUP), np.uint8)
    lower_bytes = np.frombuffer(lowered.data, np.uint8)
    words = lowered.words(NON_WHITESPACE)
    word_passage_ids = byte_passage_ids[words.starts]
    word_keys = (
        word_passage_ids * len(words.starts)
        + words.values.dictionary_encode().indices.to_numpy()
    )
    features = [
        histogram(
            byte_passage_ids,
            lag(byte_classes) * _NUM_BYTE_CLASSES + byte_classes,
            _NUM_BYTE_CLASSES**2,
        ),
        histogram(
            byte_passage_ids,
            (lag(lower_bytes) * 37 + lower_bytes) % _BIGRAM_BUCKETS,
            _BIGRAM_BUCKETS,
        ),
        histogram(
            word_passage_ids,
            np.minimum(words.ends - words.starts, _WORD_LENGTH_BUCKETS) - 1,
            _WORD_LENGTH_BUCKETS,
        ),
        histogram(word_passage_ids, np.diff(word_keys, prepend=-1) == 0, 2),
        histogram(word_passage_ids, np.diff(np.sort(word_keys), prepend=-1) == 0, 2),
        (lengths[:, None] / passage_bytes).astype(np.float32),
    ]
    return np.hstack(features)


def _build_constant_network(log_odds: float) -> Network:
    feature_count = encode_passages(pa.array([""]), 1).features.shape[1]
    network = Network.untrained(feature_count, np.random.default_rng(0))
    network.classifier[:-1], network.classifier[-1] = 0, log_odds
    return network
