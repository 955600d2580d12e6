"""Toxicity scoring by compression distance: toxic text compresses better with a toxic dictionary.

Toxic and non-toxic documents share nearly all their vocabulary, so dictionaries trained on whole
documents differ mostly by noise. Each zstandard dictionary is therefore trained only on the windows
that discriminate its class. A window is as short as the typical signal: one word, with a space on
either side. Compression also rewards partial matches, so inflections and compounds of known words count.
"""

from dataclasses import dataclass
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickwake.llm.labels import sampling_hash, sample_labelled_texts, join_labels
from clickwake.llm.memo import WordCache
from clickwake.llm.texts import ALPHANUMERIC, Texts, sizes_to_offsets, owners
from clickwake.llm.workers import map_text_batches
from clickwake.operators.ranking import top_n_per_group
from clickwake.scratch import materialize, materialize_with_metric, temporary_tables

_DICTIONARY_TRAIN_FRACTION = 0.75
# A word counts as toxic if it reaches these log odds that 90% of the texts containing it are toxic.
_TOXIC_PRECISION = 0.9
_MIN_LOG_ODDS = 6.0
_WORDS_PER_TOXIC_TEXT = 4
_MAX_ENTRY_BYTES = 64

# Minimum bytes a window must save with the toxic dictionary. Calibration fits a weight per threshold.
_GAIN_THRESHOLDS = (1, 2, 3, 4, 5, 6)
_WINDOWS_PER_SEGMENT = 256

# Without compressible padding, zstandard would store a short window uncompressed.
_WINDOW_PADDING = bytes(24)
_COMPRESSION_PARAMS = {
    "format": zstandard.FORMAT_ZSTD1_MAGICLESS,
    "strategy": zstandard.STRATEGY_LAZY,
    "window_log": 17,
    "hash_log": 15,
    "chain_log": 15,
    "search_log": 4,
    "min_match": 4,
}


@dataclass(frozen=True)
class CompressionDictionaries:
    """The raw content of the toxic and non-toxic zstandard dictionaries."""

    toxic: bytes
    ordinary: bytes

    def evidence(self, text: Column | str = "text") -> Column:
        """Return the feature vector of a text: a peak count per gain threshold, then the total window count.

        A peak count is the maximum number of windows reaching the threshold among any 256 consecutive
        windows, so a long text does not dilute a toxic passage. Each count is encoded as its bit length.
        """
        return map_text_batches(self._evidence_of, text, "array<int>")

    def _evidence_of(self, texts: pa.Array) -> pa.Array:
        words = Texts.of(texts).lower().words(ALPHANUMERIC)
        gains, _ = _get_gain_cache(self).look_up(words.values)
        counts = np.zeros((len(_GAIN_THRESHOLDS) + 1, len(texts)), np.int64)
        counts[-1] = np.diff(words.offsets)
        text_index = owners(counts[-1])
        for peaks, threshold in zip(counts, _GAIN_THRESHOLDS):
            matches = np.flatnonzero(gains >= threshold)
            segment_ends = np.minimum(
                matches + _WINDOWS_PER_SEGMENT, words.offsets[text_index[matches] + 1]
            )
            np.maximum.at(
                peaks,
                text_index[matches],
                np.searchsorted(matches, segment_ends) - np.arange(len(matches)),
            )
        bit_lengths = np.frexp(counts.T)[1].reshape(-1)
        return pa.ListArray.from_arrays(
            np.arange(len(texts) + 1, dtype=np.int32) * len(counts), bit_lengths
        )


@dataclass(frozen=True)
class ToxicityModel:
    """Compression dictionaries and the logistic calibration that maps their features to a probability."""

    dictionaries: CompressionDictionaries
    weights: tuple[float, ...]
    bias: float

    def score(self, text: Column | str = "text") -> Column:
        """Return the probability that a text is toxic."""
        return self.probability(self.dictionaries.evidence(text))

    def probability(self, features: Column) -> Column:
        terms = F.zip_with(
            features, F.lit(list(self.weights)), lambda count, weight: count * weight
        )
        return 1 / (
            1
            + F.exp(-F.aggregate(terms, F.lit(self.bias), lambda acc, term: acc + term))
        )


class ToxicityScores(NamedTuple):
    scores: DataFrame
    model: ToxicityModel


def score_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    max_documents: int = 12_000,
    max_bytes: int = 32 << 20,
    dictionary_bytes: int = 100_000,
) -> ToxicityScores:
    """Train on ``labels`` (1 is toxic) and return each row's ``doc_id`` and ``score``, plus the model.

    The dictionaries are trained on a sample capped at ``max_documents``, ``max_bytes`` and 75% of the
    labelled texts. The remaining labelled documents are held out to calibrate the thresholds. The
    corpus is compressed once for both calibration and scoring, and its text is never shuffled.

    A score depends only on the text, so duplicate rows get the same score. A null or empty text has no
    windows and scores like the shortest texts with no toxic signal. If the calibration set has no toxic
    documents, every score is near 0.
    """
    with temporary_tables(documents.sparkSession) as keep:
        sample = sample_labelled_texts(
            documents, labels, max_documents, max_bytes, _DICTIONARY_TRAIN_FRACTION
        )
        dictionaries = train_dictionaries(sample, dictionary_bytes)
        held_out = (
            sampling_hash()
            > sample.agg(F.coalesce(F.max("draw"), F.lit(-1.0))).first()[0]
        )
        features = keep(
            documents.select(
                "doc_id",
                held_out.alias("unseen"),
                dictionaries.evidence().alias("evidence"),
            )
        )
    model = ToxicityModel(
        dictionaries, *_fit_calibration(join_labels(features.filter("unseen"), labels))
    )
    return ToxicityScores(
        features.select("doc_id", model.probability(F.col("evidence")).alias("score")),
        model,
    )


def train_dictionaries(
    sample: DataFrame, dictionary_bytes: int
) -> CompressionDictionaries:
    """Train the toxic and non-toxic dictionaries on the output of :func:`sample_labelled_texts`.

    Each toxic text contributes only its most predictive windows, which excludes incidental words from
    texts with many near-duplicates. Non-toxic texts contribute false positives, most frequent first:
    windows that the toxic dictionary compresses only because they resemble its entries.
    """
    exploded_word = F.explode(
        map_text_batches(_distinct_words, "text", "array<string>")
    ).alias("word")
    smoothed_rate = (F.count_if(F.col("label") == 1) + 1) / (F.count("*") + 2)
    words, toxic_rate = materialize_with_metric(
        sample.select("draw", "label", exploded_word), smoothed_rate
    )
    toxic_weight = float(np.log(_TOXIC_PRECISION / toxic_rate))
    non_toxic_weight = float(np.log((1 - _TOXIC_PRECISION) / (1 - toxic_rate)))
    log_odds = (
        F.sum("label") * toxic_weight + F.sum(1 - F.col("label")) * non_toxic_weight
    )
    word_odds = materialize(words.groupBy("word").agg(log_odds.alias("log_odds")))

    toxic_words = words.filter("label = 1").join(
        word_odds.filter(F.col("log_odds") >= _MIN_LOG_ODDS), "word"
    )
    top_words = top_n_per_group(
        toxic_words, ["draw"], [F.desc("log_odds"), "word"], _WORDS_PER_TOXIC_TEXT
    )
    toxic = _build_dictionary_content(
        top_words.select("word", "log_odds").distinct(), dictionary_bytes
    )

    def resembles_toxic(candidates: pa.Array) -> pa.Array:
        return pa.array(
            compute_window_gains(
                CompressionDictionaries(toxic, b""),
                candidates.cast(pa.binary()).to_pylist(),
            )
            > 0
        )

    false_positives = word_odds.filter("log_odds < 0").filter(
        map_text_batches(resembles_toxic, "word", "boolean")
    )
    return CompressionDictionaries(
        toxic, _build_dictionary_content(false_positives, dictionary_bytes)
    )


def compute_window_gains(
    dictionaries: CompressionDictionaries, words: list[bytes]
) -> np.ndarray:
    """Return the bytes saved on each word's window by the toxic dictionary relative to the non-toxic one."""
    windows = [b" " + word + b" " + _WINDOW_PADDING for word in words]
    non_toxic_sizes, toxic_sizes = (
        np.fromiter(
            map(len, map(_build_compressor(content).compress, windows)),
            np.int32,
            len(windows),
        )
        for content in (dictionaries.ordinary, dictionaries.toxic)
    )
    return non_toxic_sizes - toxic_sizes


@lru_cache(maxsize=2)
def _build_compressor(content: bytes) -> zstandard.ZstdCompressor:
    parameters = zstandard.ZstdCompressionParameters(**_COMPRESSION_PARAMS)
    # zstandard does not search a dictionary's last bytes for matches, so pad the content.
    dictionary = zstandard.ZstdCompressionDict(
        content + b"\x01" * 16, zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(compression_params=parameters)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=parameters)


@lru_cache(maxsize=1)
def _get_gain_cache(dictionaries: CompressionDictionaries) -> WordCache:
    """Return the worker's cache of per-word compression gains."""
    return WordCache(
        lambda words: (
            compute_window_gains(dictionaries, words),
            np.ones(len(words), np.int64),
        )
    )


def _distinct_words(texts: pa.Array) -> pa.Array:
    words = Texts.of(texts).lower().words(ALPHANUMERIC)
    text_index = owners(np.diff(words.offsets))
    text_word_keys = (
        text_index * len(text_index)
        + words.values.dictionary_encode().indices.to_numpy()
    )
    _, first_indices = np.unique(text_word_keys, return_index=True)
    offsets = sizes_to_offsets(
        np.bincount(text_index[first_indices], minlength=len(texts))
    )
    return pa.ListArray.from_arrays(
        offsets.astype(np.int32), words.values.take(first_indices).cast(pa.string())
    )


def _build_dictionary_content(words: DataFrame, max_bytes: int) -> bytes:
    """Concatenate the windows of the most predictive words, up to ``max_bytes``.

    The highest-ranked words go last, where matches are cheapest to encode.
    """
    eligible = words.filter(F.octet_length("word") <= _MAX_ENTRY_BYTES)
    ranked = (
        eligible.orderBy(F.desc(F.abs("log_odds")), "word")
        .limit(max_bytes // 4)
        .select("word")
        .toArrow()["word"]
    )
    return "".join(f" {word} " for word in reversed(ranked.to_pylist())).encode()[
        -max_bytes:
    ]


def _fit_calibration(examples: DataFrame) -> tuple[tuple[float, ...], float]:
    """Fit a logistic regression of ``label`` on ``evidence`` with Newton's method; return the weights and bias.

    ``evidence`` has low cardinality, so grouping by it is lossless and bounds the data collected to the driver.
    """
    counts = (
        examples.groupBy("evidence")
        .agg(F.count("*").alias("rows"), F.sum("label").alias("toxic"))
        .toArrow()
    )
    n_rows = counts["rows"].to_numpy()
    n_toxic = counts["toxic"].to_numpy()
    if n_toxic.sum() in (0, n_rows.sum()):
        return (0.0,) * (len(_GAIN_THRESHOLDS) + 1), 10.0 if n_toxic.sum() else -10.0
    features = np.column_stack([counts["evidence"].to_pylist(), np.ones(len(counts))])
    ridge = np.diag([0.3] * (features.shape[1] - 1) + [1e-3])
    weights = np.zeros(features.shape[1])
    for _ in range(200):
        probabilities = (1 + np.tanh(features @ weights / 2)) / 2
        hessian = (
            features.T * (n_rows * probabilities * (1 - probabilities)) @ features
            + ridge
        )
        step = np.linalg.solve(
            hessian, features.T @ (n_toxic - n_rows * probabilities) - ridge @ weights
        )
        weights += step / max(1, np.abs(step).max())
        if np.abs(step).max() < 1e-10:
            break
    return tuple(weights[:-1].round(8).tolist()), float(weights[-1].round(8))
