"""Tests for atomic table sinks and the scratch directory."""

import random
import uuid
from pathlib import Path
from urllib.parse import urlparse

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from clickwake import schemas
from clickwake.scratch import materialize, get_shared_dir, temporary_tables
from clickwake.sinks.batch_table import BatchTable
from clickwake.sinks.folder_table import FolderTable
from clickwake.sinks.jdbc_table import JdbcTable
from clickwake.streaming.options import DRAIN
from tests.support import collect_sorted_rows, count_shuffled_rows

SCHEMA = "dt string, userid string, note string"
KEYS = ["dt", "userid"]


@pytest.fixture
def rows(spark):
    return lambda *values: spark.createDataFrame(values, SCHEMA)


@pytest.fixture
def table(spark, tmp_path):
    return FolderTable(spark, str(tmp_path), SCHEMA, KEYS, partition_by="dt")


def with_failing_column(df):
    return df.withColumn(
        "note", F.when(F.col("dt") == "tue", F.raise_error("broken")).otherwise("new")
    )


def test_upsert_replaces_all_rows_for_matching_keys_only(table, rows):
    unchanged_rows = [("mon", "a", "old"), ("tue", "b", "twice"), ("tue", "b", "twice")]
    table.replace(rows(*unchanged_rows, ("tue", "a", "one"), ("tue", "a", "two")))
    monday_files = table.read(["mon"]).inputFiles()
    for _ in range(2):
        assert table.upsert(rows(("tue", "a", None), ("a/b %=", "c", "odd"))) == {
            "tue",
            "a/b %=",
        }
        assert collect_sorted_rows(table.read()) == [
            ("a/b %=", "c", "odd"),
            unchanged_rows[0],
            ("tue", "a", None),
            *unchanged_rows[1:],
        ]
    assert table.read(["mon"]).inputFiles() == monday_files


def test_failed_write_leaves_folder_table_unchanged(table, rows):
    table.replace(rows(("mon", "a", "old")))
    for write in (table.upsert, table.replace):
        with pytest.raises(PySparkException, match="broken"):
            write(with_failing_column(rows(("mon", "a", ""), ("tue", "a", ""))))
        assert collect_sorted_rows(table.read()) == [("mon", "a", "old")]


def test_repeated_upserts_and_deletes_match_dict_with_bounded_storage(
    spark, tmp_path, table, rows
):
    table.replace(rows(("mon", "z", "from an earlier run")))
    previous_run_paths = set(tmp_path.rglob("*"))
    table = FolderTable(
        spark,
        str(tmp_path),
        SCHEMA,
        KEYS,
        partition_by="dt",
        max_layers=3,
        versions_kept=2,
    )
    rng, expected = random.Random(3), {("mon", "z"): "from an earlier run"}
    for iteration in range(12):
        changes = {
            (day, rng.choice("abc")): rng.choice([None, str(iteration)])
            for day in ("mon", "mon", "tue")
        }
        table.upsert(
            rows(*((*key, note) for key, note in changes.items())),
            removed=F.col("note").isNull(),
        )
        expected |= changes
        assert collect_sorted_rows(table.read()) == sorted(
            (*key, note) for key, note in expected.items() if note
        )
    assert len(list(tmp_path.glob("rows-*"))) <= 7
    assert all(path.exists() for path in previous_run_paths)


def test_key_lookup_shuffle_size_is_independent_of_table_size(spark, tmp_path, rows):
    keys = materialize(rows(("mon", "7", None), ("mon", "8", None)).select(*KEYS))

    def measure_shuffled_rows(table_size: int) -> int:
        table = FolderTable(
            spark, f"{tmp_path}/{table_size}", SCHEMA, KEYS, partition_by="dt"
        )
        for note in "abc":
            table.upsert(
                spark.range(table_size).selectExpr(
                    "'mon' AS dt", "string(id) AS userid", f"'{note}' AS note"
                )
            )
        matched = table.read(keys=keys)
        assert sorted(matched.collect()) == [("mon", "7", "c"), ("mon", "8", "c")]
        return count_shuffled_rows(matched)

    assert measure_shuffled_rows(100_000) == measure_shuffled_rows(1_000) <= 4


def test_folder_table_rejects_unrelated_files_and_mismatched_schema(
    spark, tmp_path, rows
):
    rows(("mon", "a", "plain")).write.parquet(f"{tmp_path}/plain")
    with pytest.raises(ValueError, match="other files"):
        FolderTable(spark, f"{tmp_path}/plain", SCHEMA, KEYS)
    FolderTable(spark, f"{tmp_path}/notes", SCHEMA, KEYS).replace(rows())
    with pytest.raises(ValueError, match="different table"):
        FolderTable(spark, f"{tmp_path}/notes", schemas.PRESENCE, KEYS)


def test_batch_append_is_atomic_and_idempotent(spark, tmp_path, rows):
    table = BatchTable(spark, str(tmp_path), SCHEMA)
    with pytest.raises(PySparkException, match="broken"):
        table.append(with_failing_column(rows(("mon", "a", ""), ("tue", "a", ""))), 0)
    for batch_id, note in [(0, "first"), (0, "replayed"), (1, "second")]:
        table.append(rows(("mon", "a", note)), batch_id)
    assert [row.note for row in collect_sorted_rows(table.read())] == [
        "first",
        "second",
    ]


def test_temporary_tables_are_deleted_and_retained_results_persist(spark):
    def first_input_file(df):
        return Path(urlparse(df.inputFiles()[0]).path)

    with temporary_tables(spark) as retain:
        temp_df = materialize(spark.range(3))
        retained_df = retain(temp_df)
    assert not first_input_file(temp_df).exists()
    assert first_input_file(retained_df).is_relative_to(
        urlparse(get_shared_dir(spark)).path
    )
    assert retained_df.count() == 3


@pytest.fixture
def database(spark, tmp_path):
    """Return a factory that builds an in-memory Derby database in the test JVM from SQL and returns its JDBC URL."""
    java = spark._jvm.java
    java.lang.System.setProperty("derby.stream.error.file", str(tmp_path / "derby.log"))

    def create_database(*statements: str) -> str:
        url = f"jdbc:derby:memory:{uuid.uuid4().hex}"
        connection = java.sql.DriverManager.getConnection(f"{url};create=true")
        for statement in statements:
            connection.createStatement().executeUpdate(statement)
        connection.close()
        return url

    return create_database


def test_jdbc_upsert_runs_in_single_transaction(spark, database, rows):
    url = database(
        "CREATE TABLE notes (dt VARCHAR(9), userid VARCHAR(9), note VARCHAR(9) CHECK (note <> 'refused'))",
        "INSERT INTO notes VALUES ('mon', 'a', 'one'), ('mon', 'a', 'two'), ('tue', 'a', 'kept')",
    )
    table = JdbcTable(spark, url, "notes", KEYS)
    expected = [("mon", "a", None), ("mon", "b", "new"), ("tue", "a", "kept")]

    # The second iteration stages every row twice to simulate a task retry.
    for copies in (1, 2):
        table.upsert(rows(*expected[:2] * copies))
        assert collect_sorted_rows(table.read()) == expected
    with pytest.raises(Py4JJavaError, match="constraint"):
        table.upsert(rows(("tue", "a", "refused"), ("mon", "b", "lost")))
    assert collect_sorted_rows(table.read()) == expected
    assert (
        spark.read.jdbc(
            url, "(SELECT tablename FROM sys.systables WHERE tabletype = 'T') names"
        ).count()
        == 1
    )


def test_staging_table_uses_target_column_types(spark, database, rows, monkeypatch):
    url = database(
        "CREATE TABLE notes (dt CHAR(3), userid VARCHAR(9), note VARCHAR(8000))"
    )
    statements = []
    original_transact = JdbcTable._transact
    monkeypatch.setattr(
        JdbcTable,
        "_transact",
        lambda table, *sql: statements.extend(sql) or original_transact(table, *sql),
    )
    table = JdbcTable(spark, url, "notes", KEYS)
    expected = [("m'n", "a", "x" * 7_000), ("tue", "a", "")]
    table.upsert(rows(*expected))
    assert "(dt CHAR(3), userid VARCHAR(9), note VARCHAR(8000), " in statements[0]
    assert collect_sorted_rows(table.read()) == expected
