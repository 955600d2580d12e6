"""Test tokenization against the tokenizers library, and lossless round trips through the rANS codec and token files."""

import os
import zlib
from collections import Counter
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from clickwake.llm import queries, rans
from clickwake.llm.memo import WordCache
from clickwake.llm.token_files import read_token_files, write_token_files
from clickwake.llm.tokens import CachingEncoder
from tests.llm.corpus import EDGE_CASE_ROWS, generate_text, read_documents
from tests.support import collect_sorted_rows

FRAGMENTS = [*"aZ9.,' \n\x1c\x85İΣé\u0301\u00a0\u1100\u1161😀", "'s", "'LL"]
FRAGMENTS += ["<|endoftext|>", "<|EndOfText|>", "long" * 9]


@pytest.mark.parametrize("file", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encoder_matches_reference_tokenizer(file):
    tokenizer_json = Path(os.environ["TOKENIZER_DIR"], file).read_bytes()
    encoder = CachingEncoder(tokenizer_json)
    reference_tokenizer = Tokenizer.from_buffer(tokenizer_json)

    @settings(max_examples=300, deadline=None, database=None)
    @given(
        st.lists(
            st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3)).map("".join),
            min_size=1,
            max_size=4,
        )
    )
    def check(texts):
        ids, lengths = encoder.encode(pa.array(texts, pa.string()))
        expected = [
            reference_tokenizer.encode(text, add_special_tokens=False).ids
            for text in texts
        ]
        assert [
            part.tolist() for part in np.split(ids, np.cumsum(lengths)[:-1])
        ] == expected

    check()


def test_small_word_cache_stays_correct_under_eviction():
    def encode_as_bytes(words):
        return np.frombuffer(b"".join(words), np.uint8), np.array(
            [len(word) for word in words]
        )

    cache = WordCache(encode_as_bytes, slot_bits=8)
    rng = np.random.default_rng(4)
    vocabulary = [
        bytes([byte]) * length for byte in range(20) for length in (1, 2, 3, 23, 24, 25)
    ]
    for _ in range(300):
        words = [
            vocabulary[i] for i in rng.integers(0, len(vocabulary), rng.integers(1, 9))
        ]
        assert [part.tolist() for part in cache.look_up(pa.array(words))] == [
            part.tolist() for part in encode_as_bytes(words)
        ]


@pytest.mark.parametrize("size", [1, 2, 511, 513, 262_144, 600_001])
@pytest.mark.parametrize("symbols", [1, 3, 200_000])
def test_block_round_trips_and_compresses_near_entropy_bound(size, symbols):
    ids = (np.random.default_rng(size).zipf(1.2, size) % symbols).astype(np.uint32)
    counts = np.bincount(ids)
    block = rans.encode(ids, freq_table := rans.FrequencyTable.from_counts(counts))
    assert np.array_equal(
        rans.decode(block, rans.FrequencyTable.from_bytes(freq_table.to_bytes())), ids
    )
    assert 8 * len(block.words) <= 1.02 * -np.log2(counts[ids] / size).sum() + 64


@pytest.mark.parametrize("part", ["words", "checkpoints"])
def test_decode_detects_corruption(part):
    ids = np.random.default_rng(0).integers(0, 999, 5_000).astype(np.uint32)
    block = rans.encode(
        ids, freq_table := rans.FrequencyTable.from_counts(np.bincount(ids))
    )
    # Simulate corruption by flipping one byte or truncating the data.
    content = getattr(block, part)
    for corrupted in (
        content[:9] + bytes([content[9] ^ 255]) + content[10:],
        content[:-8],
    ):
        with pytest.raises(rans.CorruptBlockError):
            rans.decode(block._replace(**{part: corrupted}), freq_table)


def test_edge_cases_round_trip_in_doc_id_order_across_blocks_and_frequency_tables(
    spark, documents, ids_of, tmp_path
):
    rows = [
        *EDGE_CASE_ROWS,
        *((doc_id, generate_text(doc_id)) for doc_id in range(300, 100, -1)),
    ]
    write_token_files(
        documents(rows),
        f"{tmp_path}/tokens",
        end_id=7,
        block_tokens=1_000,
        blocks_per_table=3,
    )
    stored_rows = read_token_files(spark, f"{tmp_path}/tokens").sort("start").collect()

    decoded = [
        (row.doc_id, tuple(np.frombuffer(row.ids, "<u4").tolist()))
        for row in stored_rows
    ]
    assert Counter(decoded) == Counter(
        (doc_id, (*ids_of(text), 7)) for doc_id, text in rows
    )
    assert [row.doc_id for row in stored_rows] == [
        None,
        None,
        *sorted(row[0] for row in rows if row[0] is not None),
    ]
    assert [row.start + row.n_tokens for row in stored_rows] == list(
        accumulate(len(ids) for _, ids in decoded)
    )
    blocks_df = spark.read.parquet(f"{tmp_path}/tokens/blocks")
    assert (
        1 < blocks_df.select("frequencies").distinct().count() < blocks_df.count() / 2
    )


def test_empty_input(spark, documents, tmp_path):
    write_token_files(documents([]), f"{tmp_path}/tokens", end_id=7)
    assert read_token_files(spark, f"{tmp_path}/tokens").collect() == []


def test_query_matches_reference_tokenizer(spark, sample_data, ids_of):
    expected, start = [], 0
    for doc_id, text in sorted(read_documents(sample_data)):
        ids = np.array([*ids_of(text), 2], "<u4")
        expected.append((doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert (
        collect_sorted_rows(queries.token_file_contents(spark, sample_data)) == expected
    )
