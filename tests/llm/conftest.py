"""Fixtures for the corpus operator tests."""

import os
from functools import cache
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from clickwake import scratch
from tests.llm.corpus import write_documents


@pytest.fixture(scope="session")
def documents(spark, tmp_path_factory):
    """Return a factory for ``(doc_id, text)`` DataFrames backed by three files, with conflicting extra columns."""

    def create_df(rows):
        table_dir = tmp_path_factory.mktemp("documents")
        rows = list(rows)
        for part in range(3):
            write_documents(table_dir / f"{part}.parquet", rows[part::3])
        return spark.read.parquet(str(table_dir))

    return create_df


@pytest.fixture(scope="session")
def ids_of():
    """Return a function that gets reference token IDs by encoding a whole text with the tokenizers library."""
    tokenizer = Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    )
    return cache(
        lambda text: tuple(tokenizer.encode(text or "", add_special_tokens=False).ids)
    )


@pytest.fixture
def plans_of(monkeypatch, capsys):
    """Return a function that captures the physical plans of a DataFrame and its materialized intermediate tables."""
    original_store = scratch._store

    def explain_and_store(df, *args):
        df.explain()
        return original_store(df, *args)

    def capture_plans(result_df) -> str:
        result_df.explain()
        return capsys.readouterr().out

    monkeypatch.setattr(scratch, "_store", explain_and_store)
    return capture_plans
