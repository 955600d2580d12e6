"""A relational database table with atomic upserts."""

import re
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_COPY_ID_COLUMN = "copy_id"


class JdbcTable:
    """An existing table accessed over JDBC.

    Spark's JDBC writer cannot upsert and commits each task separately, so the executors load a staging
    table in parallel and a single transaction then merges it into the target.

    Args:
        url: JDBC URL of a database that supports standard SQL.
        keys: Non-null string key columns that :meth:`upsert` matches on.
        properties: Connection properties, such as the user and password.
        max_connections: Maximum number of tasks reading or writing concurrently.
    """

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        table: str,
        keys: Sequence[str],
        properties: Mapping[str, str] | None = None,
        max_connections: int = 16,
    ):
        self._spark = spark
        self._url = url
        self._table = table
        self._keys = list(keys)
        self._properties = dict(properties or {})
        self._max_connections = max_connections

    def read(self) -> DataFrame:
        """Read the table with one query per distinct value of the first key column, such as a day."""
        key = self._keys[0]
        read_jdbc = partial(
            self._spark.read.jdbc, self._url, properties=self._properties
        )
        key_values = (
            read_jdbc(f"(SELECT DISTINCT {key} FROM {self._table}) k")
            .dropna()
            .collect()
        )
        df = read_jdbc(
            self._table,
            predicates=[
                *(f"{key} = '{_escape_sql_string(row[0])}'" for row in key_values),
                f"{key} IS NULL",
            ],
        )
        return df.toDF(*(name.lower() for name in df.columns)).coalesce(
            self._max_connections
        )

    def upsert(self, df: DataFrame) -> None:
        """Upsert rows, replacing all existing rows with the same key. Keys must be unique in ``df``."""
        # Spark binds null strings with its own JDBC text type, which some databases reject if the column's
        # type differs. Nulls are therefore staged as '' along with a not-null flag column.
        string_cols = [
            name
            for name, dtype in df.dtypes
            if dtype == "string" and name not in self._keys
        ]
        flag_cols = {
            name: f"has_value_{index}" for index, name in enumerate(string_cols)
        }
        with self._staged(df, flag_cols) as staging_table:
            self._transact(
                self._delete_replaced(staging_table),
                self._insert_staged(staging_table, df.columns, flag_cols),
            )

    def column_types(self) -> dict[str, str]:
        """Return each column's native database type. Staging tables use the same types."""
        with self._connection() as connection:
            result_set = connection.createStatement().executeQuery(
                f"SELECT * FROM {self._table} WHERE 1 = 0"
            )
            metadata = result_set.getMetaData()
            indexes = range(1, metadata.getColumnCount() + 1)
            return {
                metadata.getColumnName(index).lower(): _get_column_type(metadata, index)
                for index in indexes
            }

    def _delete_replaced(self, staging_table: str) -> str:
        join_condition = " AND ".join(
            f"s.{key} = {self._table}.{key}" for key in self._keys
        )
        return f"DELETE FROM {self._table} WHERE EXISTS (SELECT 1 FROM {staging_table} s WHERE {join_condition})"

    def _insert_staged(
        self, staging_table: str, columns: Sequence[str], flag_cols: Mapping[str, str]
    ) -> str:
        select_exprs = (
            (
                f"CASE WHEN s.{flag_cols[c]} = 1 THEN s.{c} END"
                if c in flag_cols
                else f"s.{c}"
            )
            for c in columns
        )
        return (
            f"INSERT INTO {self._table} ({', '.join(columns)}) SELECT {', '.join(select_exprs)} FROM {staging_table} s "
            f"WHERE s.{_COPY_ID_COLUMN} IN (SELECT MIN({_COPY_ID_COLUMN}) FROM {staging_table} GROUP BY {', '.join(self._keys)})"
        )

    @contextmanager
    def _staged(self, df: DataFrame, flag_cols: Mapping[str, str]) -> Iterator[str]:
        staging_table = f"staging_{uuid.uuid4().hex[:20]}"
        # A task retried after committing stages its rows twice. Spark's uuid() would return the same
        # values on retry, so use Java's randomUUID to give each copy a distinct ID for deduplication.
        copy_id = F.java_method(F.lit("java.util.UUID"), F.lit("randomUUID"))
        extra_cols = {
            flag: F.isnotnull(name).cast("int") for name, flag in flag_cols.items()
        } | {_COPY_ID_COLUMN: copy_id}
        staging_df = df.withColumns(extra_cols).fillna("", list(flag_cols))

        target_types = self.column_types()
        staging_types = {
            name: target_types[name] for name in df.columns
        } | dict.fromkeys(flag_cols.values(), "INTEGER")
        columns_ddl = "".join(
            f"{name} {sql_type}, " for name, sql_type in staging_types.items()
        )
        self._transact(
            f"CREATE TABLE {staging_table} ({columns_ddl}{_COPY_ID_COLUMN} VARCHAR(36))"
        )
        try:
            writer = staging_df.write.option("numPartitions", self._max_connections)
            writer.jdbc(
                self._url, staging_table, mode="append", properties=self._properties
            )
            yield staging_table
        finally:
            self._transact(f"DROP TABLE {staging_table}")

    def _transact(self, *statements: str) -> None:
        with self._connection() as connection:
            for statement in statements:
                connection.createStatement().executeUpdate(statement)

    @contextmanager
    def _connection(self) -> Iterator[Any]:
        """Yield a connection for a single transaction, committing on success and rolling back on error."""
        java = self._spark._jvm.java
        properties = java.util.Properties()
        for name, value in self._properties.items():
            properties.setProperty(name, value)
        connection = java.sql.DriverManager.getConnection(self._url, properties)
        try:
            connection.setAutoCommit(False)
            yield connection
            connection.commit()
        except Exception:
            connection.rollback()
            raise
        finally:
            connection.close()


def _get_column_type(metadata: Any, index: int) -> str:
    type_name = metadata.getColumnTypeName(index)
    precision = metadata.getPrecision(index)
    if precision and re.fullmatch(r"(?i)n?(var)?char(acter)?2?", type_name):
        return f"{type_name}({precision})"
    if precision and re.fullmatch(r"(?i)decimal|numeric|number", type_name):
        return f"{type_name}({precision}, {metadata.getScale(index)})"
    return type_name


def _escape_sql_string(text: str) -> str:
    return text.replace("'", "''")
