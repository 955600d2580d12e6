"""Regex- and entropy-based credential detection using only built-in Spark functions."""

import math
import re
import string
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickwake.llm.expressions import let, running, sanitize_text


class SecretRule(NamedTuple):
    """A regex rule that flags matches whose capture ``group`` has at least ``min_length`` characters.

    The group must end where the match ends.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


class CharacterClass(NamedTuple):
    """An ASCII alphabet for entropy detection.

    A run of its characters is flagged if any ``window`` has at least ``min_bits`` of entropy per character.
    """

    kind: str
    alphabet: str
    window: int
    min_bits: float


_ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""

RULES = (
    SecretRule("assign", _ASSIGNMENT_PATTERN, group=2, min_length=6),
    SecretRule("access", "AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", "[0-9a-f]{24,}"),
)

CHARACTER_CLASSES = (
    CharacterClass("entropy_hex", string.hexdigits, 20, 3.0),
    CharacterClass(
        "entropy_base64", string.ascii_letters + string.digits + "+/_-", 24, 4.0
    ),
)

# Known high-entropy false positives: words and paths, numbers, UUIDs, alphabets and placeholders.
ALLOWLIST_PATTERNS = (
    r"^(?:[/_-]*+(?:[A-Z]?[a-z]{2,}+|[A-Z]{2,}+(?![a-z])|[0-9]{1,4}+(?=[/_-]|$)))++[/_-]*$",
    r"^[0-9+/_-]+$",
    r"^\p{XDigit}{8}(?:-\p{XDigit}{4}){3}-\p{XDigit}{12}$",
    r"(?i)abcdefghij|0123456789",
    r"(?i)example|sample|placeholder|changeme|dummy",
)

# Entropy is summed in fixed point (units of 1e-9 bits) so rounding errors don't accumulate along a candidate.
_ENTROPY_SCALE = 10**9
_WINDOWS_PER_CHUNK = 4096
_SPAN_ARRAY_DDL = (
    "array<struct<start int, rank int, end int, kind string, secret_start int>>"
)


def scan_secrets(documents: DataFrame, **settings: Sequence) -> DataFrame:
    """Return the ``doc_id`` and :func:`find_secret_spans` of every row, including duplicates, without a shuffle."""
    return documents.select(
        "doc_id", find_secret_spans("text", **settings).alias("spans")
    )


def find_secret_spans(
    text: Column | str,
    rules: Sequence[SecretRule] = RULES,
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allowed: Sequence[str] = ALLOWLIST_PATTERNS,
) -> Column:
    """Return the secrets in a text as structs of ``kind``, ``start``, ``end`` and ``secret_start``.

    ``secret_start`` is the start of a rule's capture group. Offsets are zero-based code point indices,
    and ends are exclusive. Spans are sorted by start, then by the order in which their kinds are listed.
    Spans of the same kind never overlap, but spans of different kinds may. Null or empty text has no spans.

    Each rule contributes its leftmost matches. Each character class contributes the runs of its alphabet
    that contain a high-entropy window, unless a pattern in ``allowed`` is found in the run. The allowlist
    never suppresses rule matches.
    """

    def collect_spans(content: Column) -> Column:
        span_arrays = [
            _find_rule_spans(content, rule, rank) for rank, rule in enumerate(rules)
        ]
        span_arrays += [
            _find_entropy_spans(content, char_class, allowed, rank)
            for rank, char_class in enumerate(classes, len(rules))
        ]
        return F.sort_array(F.concat(F.array().cast(_SPAN_ARRAY_DDL), *span_arrays))

    fields = ("kind", "start", "end", "secret_start")
    return F.transform(
        let(sanitize_text(text), collect_spans),
        lambda span: F.struct(*(span[f].alias(f) for f in fields)),
    )


def max_window_entropy(candidate: Column, alphabet: str, window: int) -> Column:
    """Return the maximum Shannon entropy, in bits per character, over all sliding windows of a string.

    The string must be at least ``window`` characters long. A window's entropy is
    ``log2(w) - sum(c * log2(c)) / w`` over its character counts. Advancing the window changes two
    counts, so only two terms of the sum need updating.
    """
    terms = [
        round(count * math.log2(count) * _ENTROPY_SCALE) if count else 0
        for count in range(window + 1)
    ]
    # deltas[n] is the increase in the sum when a count goes from n to n + 1.
    deltas = F.lit(
        [next_term - term for term, next_term in zip(terms, terms[1:])]
    ).cast("array<bigint>")

    def min_window_sum(symbols: Column) -> Column:
        def advance_window(state: Column, index: Column) -> Column:
            incoming = symbols[index]
            outgoing = F.get(symbols, index - window)

            def update_count(count: Column, symbol: Column) -> Column:
                return (
                    F.when(symbol == incoming, count + 1)
                    .when(symbol == outgoing, count - 1)
                    .otherwise(count)
                )

            total = (
                state.total
                + deltas[state.counts[incoming]]
                - F.coalesce(deltas[state.counts[outgoing] - 1], F.lit(0))
            )
            min_total = F.when(index < window, total).otherwise(
                F.least(state.least, total)
            )
            next_state = _entropy_state(
                F.transform(state.counts, update_count), total, min_total
            )
            return F.when(incoming == outgoing, state).otherwise(next_state)

        zero = F.lit(0).cast("bigint")
        initial_state = _entropy_state(
            F.array_repeat(F.lit(0), len(alphabet)), zero, zero
        )
        return F.aggregate(
            F.sequence(F.lit(0), F.size(symbols) - 1), initial_state, advance_window
        ).least

    min_total = let(
        F.transform(
            F.split(candidate, ""),
            lambda character: F.instr(F.lit(alphabet), character) - 1,
        ),
        min_window_sum,
    )
    return F.round(math.log2(window) - min_total / (window * _ENTROPY_SCALE), 6)


def _entropy_state(counts: Column, total: Column, min_total: Column) -> Column:
    return F.struct(
        counts.alias("counts"), total.alias("total"), min_total.alias("least")
    )


def _find_rule_spans(text: Column, rule: SecretRule, rank: int) -> Column:
    def to_span(match: Column) -> Column:
        return _build_span(match, rule.kind, rank, match.end - F.length(match.value))

    valid_matches = F.filter(
        _find_regex_matches(text, rule.pattern, rule.group),
        lambda m: F.length(m.value) >= rule.min_length,
    )
    return F.transform(valid_matches, to_span)


def _find_entropy_spans(
    text: Column, char_class: CharacterClass, allowed: Sequence[str], rank: int
) -> Column:
    def is_secret(match: Column) -> Column:
        is_allowed = (
            match.value.rlike("|".join(f"(?:{pattern})" for pattern in allowed))
            if allowed
            else F.lit(False)
        )
        return ~is_allowed & let(
            match.value.cast("binary"),
            lambda candidate: _has_high_entropy(candidate, char_class),
        )

    candidates = _find_regex_matches(
        text, f"[{re.escape(char_class.alphabet)}]{{{char_class.window},}}", 0
    )
    return F.transform(
        F.filter(candidates, is_secret),
        lambda match: _build_span(match, char_class.kind, rank, match.start),
    )


def _has_high_entropy(candidate: Column, char_class: CharacterClass) -> Column:
    """Return whether any window meets the entropy threshold.

    Long candidates are scanned in overlapping chunks, stopping at the first chunk that qualifies.
    """
    _, alphabet, window, min_bits = char_class

    def chunk_meets_threshold(start: Column) -> Column:
        chunk = F.substring(candidate, start, _WINDOWS_PER_CHUNK + window - 1).cast(
            "string"
        )
        return max_window_entropy(chunk, alphabet, window) >= min_bits

    return F.exists(
        F.sequence(
            F.lit(1), F.length(candidate) - window + 1, F.lit(_WINDOWS_PER_CHUNK)
        ),
        chunk_meets_threshold,
    )


def _build_span(match: Column, kind: str, rank: int, secret_start: Column) -> Column:
    fields = {
        "start": match.start,
        "rank": F.lit(rank),
        "end": match.end,
        "kind": F.lit(kind),
    }
    return F.struct(
        *(value.alias(name) for name, value in fields.items()),
        secret_start.alias("secret_start"),
    )


def _find_regex_matches(text: Column, pattern: str, group: int) -> Column:
    """Return the ``start``, ``end`` and captured ``value`` of each leftmost match of a pattern.

    Spark only reports the position of the first match, so offsets are computed as a cumulative sum of
    the match lengths and the gaps between matches. Text with no matches is scanned only once.
    """

    def locate_matches(values: Column) -> Column:
        def compute_offsets(lengths: Column) -> Column:
            def build_match(end: Column, index: Column) -> Column:
                return F.struct(
                    (end - lengths[index]).alias("start"),
                    end.alias("end"),
                    values[index].alias("value"),
                )

            gaps = F.slice(F.split(text, pattern), 1, F.size(lengths))
            return F.transform(
                running(
                    F.zip_with(
                        gaps, lengths, lambda gap, length: F.length(gap) + length
                    )
                ),
                build_match,
            )

        full_matches = (
            F.regexp_extract_all(text, F.lit(pattern), 0) if group else values
        )
        matches = let(
            F.transform(full_matches, lambda full_match: F.length(full_match)),
            compute_offsets,
        )
        return F.when(F.size(values) > 0, matches).otherwise(F.array())

    return let(F.regexp_extract_all(text, F.lit(pattern), group), locate_matches)
