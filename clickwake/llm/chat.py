"""Convert chat logs to training text using only Spark built-in functions.

A service that logs the full history with every request stores a conversation of n exchanges as n
snapshots, each a prefix of the next. Training on all of them would repeat the first turns n times,
so only conversations that are not a proper prefix of another are kept and rendered.

The input columns are ``conv_id``, ``turn``, ``role`` and ``text``. Rows with a null ``conv_id`` are
dropped and duplicate rows are removed. Turns are ordered by ``turn``, nulls first, with ties broken by
digest; turn numbers are otherwise ignored when comparing conversations. A null role becomes
``unknown`` and null text is treated as empty.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickwake.llm.expressions import running, sanitize_text
from clickwake.operators.running import (
    MergeableAggregate,
    with_ordered_chunks,
    row_count,
    with_preceding_aggregates,
)
from clickwake.scratch import materialize, temporary_tables

_HASH_HALVES = ("high", "low")
_TURN_COLUMNS = ("conv_id", "turn", "digest")


class ChatTemplate(NamedTuple):
    """A turn is rendered as ``opening``, its role, ``separator``, its text and ``closing``."""

    opening: str = "<|im_start|>"
    separator: str = "\n"
    closing: str = "<|im_end|>\n"


CHAT_ML = ChatTemplate()


def format_conversations(
    conversations_df: DataFrame,
    template: ChatTemplate = CHAT_ML,
    turns_per_part: int = 512,
) -> DataFrame:
    """Render conversations that are not a proper prefix of another, keeping the smallest ID among duplicates.

    Returns ``conv_id``, ``part``, ``n_turns``, ``text``, the ``assistant_spans`` to compute the loss on
    (end-exclusive code point offsets that include the closing marker), and the number of ``copies``.
    A conversation with more than ``turns_per_part`` turns is split into several rows, numbered by
    ``part`` from 0, which bounds how much of it a task holds. Conversations are compared by 128-bit hash.
    """
    turns_df = _select_turns(conversations_df)
    with temporary_tables(conversations_df.sparkSession) as persist:
        hashed_df = _with_prefix_hashes(turns_df).withColumn(
            "part", F.floor(F.col("position") / turns_per_part)
        )
        part_numbers = F.sequence(
            F.lit(0), F.floor((F.col("length") - 1) / turns_per_part)
        )
        selected_parts_df = persist(
            _find_maximal_conversations(hashed_df).select(
                "conv_id", "copies", F.explode(part_numbers).alias("part")
            )
        )
        # Few turns fall beyond the first part, so joining this table rarely adds a shuffle of the text.
        overflow_turns_df = persist(
            hashed_df.filter("part > 0").select(*_TURN_COLUMNS, "part")
        )

    turns_by_part = (
        turns_df.join(overflow_turns_df, list(_TURN_COLUMNS), "left")
        .fillna(0, ["part"])
        .groupBy("conv_id", "part")
    )
    parts_df = turns_by_part.agg(
        F.sort_array(F.collect_set(F.struct("turn", "digest", "role", "text"))).alias(
            "turns"
        )
    )
    return parts_df.join(selected_parts_df, ["conv_id", "part"]).select(
        "conv_id",
        "part",
        F.size("turns").cast("bigint").alias("n_turns"),
        F.array_join(
            F.transform("turns", lambda turn: _render_turn(turn, template)), ""
        ).alias("text"),
        _assistant_spans(F.col("turns"), template).alias("assistant_spans"),
        "copies",
    )


def _select_turns(conversations_df: DataFrame) -> DataFrame:
    role = F.coalesce("role", F.lit("unknown"))
    text = sanitize_text()
    digest = F.unhex(
        F.substring(
            F.sha2(F.concat_ws(":", F.octet_length(role), role, text), 256), 1, 32
        )
    )
    # Wrap the turn number in a struct to make it a null-safe join key.
    columns = (
        F.struct("turn").alias("turn"),
        digest.alias("digest"),
        role.alias("role"),
        text.alias("text"),
    )
    return conversations_df.filter("conv_id IS NOT NULL").select("conv_id", *columns)


def _with_prefix_hashes(turns_df: DataFrame) -> DataFrame:
    """Add each turn's ``position``, both halves of its hash, and both halves of the hash of all preceding turns.

    A turn's hash includes its position, and a prefix hash is the XOR of its turns' hashes.
    XOR is associative, so hashing a conversation of any length can be distributed across tasks.
    """
    chunked_df = with_ordered_chunks(
        turns_df.select(*_TURN_COLUMNS).distinct(), ["conv_id"], ["turn", "digest"]
    )
    numbered_df = materialize(
        with_preceding_aggregates(chunked_df, ["conv_id"], position=row_count())
    )
    salted_digest = F.sha2(F.concat_ws(":", "position", F.hex("digest")), 256)
    turn_hashes = {
        half: F.xxhash64(F.substring(salted_digest, 1 + 32 * index, 32))
        for index, half in enumerate(_HASH_HALVES)
    }
    prefix_aggregates = {
        f"{half}_before": _xor_aggregate(half) for half in _HASH_HALVES
    }
    return materialize(
        with_preceding_aggregates(
            numbered_df.withColumns(turn_hashes), ["conv_id"], **prefix_aggregates
        )
    )


def _xor_aggregate(column: str) -> MergeableAggregate:
    def combine(later: Column, earlier: Column) -> Column:
        return F.zeroifnull(later).bitwiseXOR(F.zeroifnull(earlier))

    return MergeableAggregate(column, F.bit_xor, F.bit_xor(column), combine)


def _find_maximal_conversations(hashed_df: DataFrame) -> DataFrame:
    """Return ``conv_id``, ``length`` and ``copies`` for distinct conversations that are not a proper prefix of another."""
    key_columns = ["length", *_HASH_HALVES]
    conversation_hashes_df = hashed_df.groupBy("conv_id").agg(
        F.count("*").alias("length"), *(F.bit_xor(h).alias(h) for h in _HASH_HALVES)
    )
    deduplicated_df = conversation_hashes_df.groupBy(*key_columns).agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("copies")
    )
    prefixes_df = (
        hashed_df.filter("position > 0")
        .select("position", *(f"{half}_before" for half in _HASH_HALVES))
        .toDF(*key_columns)
    )
    return materialize(deduplicated_df).join(
        prefixes_df.distinct(), key_columns, "left_anti"
    )


def _render_turn(turn: Column, template: ChatTemplate) -> Column:
    return F.concat(
        F.lit(template.opening),
        turn.role,
        F.lit(template.separator),
        turn.text,
        F.lit(template.closing),
    )


def _assistant_spans(turns: Column, template: ChatTemplate) -> Column:
    def build_span(turn: Column, end: Column) -> Column:
        start = end - F.length(turn.text) - len(template.closing)
        return F.when(
            turn.role == "assistant", F.struct(start.alias("start"), end.alias("end"))
        )

    end_offsets = running(
        F.transform(turns, lambda turn: F.length(_render_turn(turn, template)))
    )
    return F.array_compact(F.zip_with(turns, end_offsets, build_span))
