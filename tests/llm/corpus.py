"""Small test corpora. All texts are synthetic."""

import random
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

# Column names that the operators use internally.
CONFLICTING_COLUMNS = """
    locator row file block bitmap digest variant original found more spans n_words n_hit item_ids score label draw
    fingerprint component size ids start length origin shard license scope version content _metadata _chunk _packed
""".split()

_SYLLABLES = "ka lo mi ren to shi va ul en dra po qui zé ñu".split()


def generate_text(seed: int, num_words: int = 120) -> str:
    """Generate sentences of random pseudo-words, deterministically for a given seed."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    )
    return " ".join(word + rng.choice(["", "", "", "", ",", "."]) for word in words)


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "one",
    "Two  WORDS",
    "İstanbul ΣΊΣΥΦΟΣ 中文 😀 e\u0301 \u0301x a\u00a0b\u3000c \x00 it's 3.14, <|endoftext|> <|ENDOFTEXT|>",
    "x" * 5_000,
    generate_text(1),
    generate_text(1),
    generate_text(1).upper(),
    generate_text(2, 200_000),
]

# Includes null and duplicate IDs, with both identical and different texts.
EDGE_CASE_ROWS = [
    *enumerate(EDGE_CASE_TEXTS, -2),
    (None, generate_text(3)),
    (None, "one"),
    (50, generate_text(4)),
    (50, generate_text(4)),
    (50, generate_text(5)),
]


def write_documents(path: Path, rows: list[tuple]) -> str:
    """Write ``(doc_id, text)`` rows to one Parquet file, adding ``n_chars`` and the ``CONFLICTING_COLUMNS``."""
    ids = [row[0] for row in rows]
    texts = [row[1] for row in rows]
    columns = {
        "doc_id": pa.array(ids, pa.int64()),
        "text": pa.array(texts, pa.string()),
        "n_chars": pa.array([text and len(text) or None for text in texts], pa.int64()),
    }
    extra_columns = {
        name: pa.array([None if n % 2 else name for n in range(len(rows))], pa.string())
        for name in CONFLICTING_COLUMNS
    }
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.table(columns | extra_columns), path)
    return str(path)


def read_documents(data_dir: str) -> list[tuple]:
    table = pq.read_table(f"{data_dir}/documents.parquet")
    return list(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


def run_in_duckdb(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as conn:
        for table in ("documents", "benchmark"):
            conn.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        return pa.table(conn.sql(sql))
