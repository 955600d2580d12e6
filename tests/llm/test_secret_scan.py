"""Test secret scanning against a Python regex reference implementation. All credentials are fake."""

import hashlib
import math
import random
import re
import string
from collections import Counter

import pytest
from pyspark.sql import functions as F

from clickwake.llm import queries
from clickwake.llm.secret_scan import max_window_entropy, scan_secrets
from tests.llm.corpus import EDGE_CASE_ROWS, read_documents
from tests.support import collect_sorted_rows

ASSIGNMENT_PATTERN = (
    r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
)
RANDOM_KEY = "q7Zp2LmX9vRt4Kc8WbN3yHs6Dj"


def find_expected_spans(text: str | None) -> list[tuple]:
    text = text or ""
    spans = [
        ("assign", *m.span())
        for m in re.finditer(ASSIGNMENT_PATTERN, text, re.I | re.A)
        if len(m[2]) >= 6
    ]
    spans += [
        ("access", *m.span())
        for m in re.finditer("AKIA[A-Z0-9]+", text)
        if len(m[0]) >= 20
    ]
    spans += [
        ("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24
    ]
    return sorted(spans, key=lambda span: span[1])


def collect_secret_spans(df, **scan_options) -> list[tuple]:
    rows = scan_secrets(df, **scan_options).collect()
    return [
        (row.doc_id, tuple((span.kind, span.start, span.end) for span in row.spans))
        for row in rows
    ]


def test_rules_match_brute_force_on_random_fragments_and_edge_cases(documents):
    rng = random.Random(2)
    fragments = [
        "token",
        "ToKeN=",
        "API_KEY : '",
        'secret"=',
        "ſecret=",
        *"= 😀\n",
        "AKIA",
        "Z" * 8,
        "0a" * 6,
    ]
    texts = ["".join(rng.choices(fragments, k=30)) for _ in range(300)]
    rows = [
        *EDGE_CASE_ROWS,
        *enumerate([*texts, "token=token = abcdefg", f"é {'1f' * 12} " * 20_000], 100),
    ]
    assert Counter(collect_secret_spans(documents(rows), classes=[])) == Counter(
        (doc_id, tuple(find_expected_spans(text))) for doc_id, text in rows
    )


@pytest.mark.parametrize("alphabet, window", [("ab", 4), (string.hexdigits, 20)])
def test_incremental_entropy_matches_per_window_recomputation(
    documents, alphabet, window
):
    rng = random.Random(3)
    texts = [
        "".join(
            rng.choices(alphabet[: rng.randint(1, 22)], k=window + rng.randrange(60))
        )
        for _ in range(100)
    ]

    def entropy(substring):
        return -sum(
            count / window * math.log2(count / window)
            for count in Counter(substring).values()
        )

    expected = [
        max(entropy(text[i : i + window]) for i in range(len(text) - window + 1))
        for text in texts
    ]
    result_df = documents(enumerate(texts)).select(
        "doc_id", max_window_entropy(F.col("text"), alphabet, window)
    )
    assert [bits for _, bits in collect_sorted_rows(result_df)] == pytest.approx(
        expected, abs=1e-5
    )


def test_flags_high_entropy_strings_unless_allowlisted(documents):
    expected_kinds = {
        f"😀 {RANDOM_KEY}.": ["entropy_base64"],
        "A" * 8_180 + RANDOM_KEY + "A" * 500: ["entropy_base64"],
        "9F3A1C7E5B2D8046FA31": ["entropy_hex"],
        "a" * 30: ["hex"],
        "TheQuickBrownFoxJumpsOverLazyDogs": [],
        "src/main/quickly_jumping/boxes-2024/view": [],
        "9f3a1c7e-5b2d-8046-fa31-0c9e7d5b3a18": [],
        "31415926535897932384626": [],
        f"{RANDOM_KEY}EXAMPLE": [],
        "password: changeme": ["assign"],
        "word_" * 100_000: [],
    }
    df = documents(enumerate(expected_kinds))
    spans_by_doc = dict(collect_secret_spans(df))
    assert [
        [span[0] for span in spans_by_doc[doc_id]]
        for doc_id in range(len(expected_kinds))
    ] == list(expected_kinds.values())
    assert spans_by_doc[0] == (("entropy_base64", 2, 2 + len(RANDOM_KEY)),)
    assert (
        dict(collect_secret_spans(df.filter("doc_id < 9"), allowed=[]))[8][0][0]
        == "entropy_base64"
    )


def test_empty_input(documents):
    assert collect_secret_spans(documents([])) == []


def test_query_matches_brute_force(spark, sample_data):
    def build_expected_row(doc_id, text):
        spans = find_expected_spans(text)
        counts = Counter(span[0] for span in spans)
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        return (
            doc_id,
            counts["assign"],
            counts["access"],
            counts["hex"],
            hashlib.sha256(serialized_spans.encode()).hexdigest(),
        )

    result = collect_sorted_rows(queries.secret_findings(spark, sample_data))
    assert [row[:5] for row in result] == sorted(
        build_expected_row(*row) for row in read_documents(sample_data)
    )
    assert any("entropy_hex" in row.spans for row in result)
