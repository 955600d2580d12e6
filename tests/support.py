"""Test helpers for building small tables and comparing results."""

import json
import math
from collections import namedtuple
from datetime import UTC, datetime, timedelta
from itertools import count
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from clickwake import schemas
from clickwake.plans.sql import load_sql
from clickwake.sources.feeds import TableFeed

START = datetime(2024, 5, 17, 12)
START_MS = int(START.replace(tzinfo=UTC).timestamp()) * 1000
MEMBER_ID = "7000000001"

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
}
_id_counter = count()


def at(seconds: float) -> datetime:
    """Return the naive UTC datetime ``seconds`` after :data:`START`."""
    return START + timedelta(seconds=seconds)


def make_message(seconds: float, payload: str | None) -> dict:
    """Build a tracker message that arrives ``seconds`` after :data:`START`."""
    return {
        "partition_id": 0,
        "msg_offset": next(_id_counter),
        "arrived_at": at(seconds),
        "payload": payload,
    }


def make_event(seconds: float, client_ms: int | None = None, **fields) -> dict:
    """Build a valid event. ``client_ms`` is relative to :data:`START` and defaults to the arrival time."""
    defaults = {
        "servertime": f"{at(seconds):%Y-%m-%d %H:%M:%S}",
        "fronttime": START_MS
        + (int(seconds * 1000) if client_ms is None else client_ms),
        "appid": "1",
    }
    return make_message(seconds, json.dumps(defaults | fields))


def line(seconds: float, text: str | None) -> dict:
    return {"line_id": next(_id_counter), "arrived_at": at(seconds), "line": text}


def write_table(path: Path, table: str, rows: list[dict]) -> str:
    columns = (column.split() for column in schemas.TABLES[table].split(","))
    schema = pa.schema([(name, _ARROW_TYPES[type_name]) for name, type_name in columns])
    pq.write_table(pa.Table.from_pylist(rows, schema), path)
    return str(path)


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Write every table to a data directory. Omitted tables are written empty."""
    folder.mkdir(exist_ok=True)
    for name in schemas.TABLES:
        write_table(folder / f"{name}.parquet", name, tables.get(name, []))
    return str(folder)


def read_table(data_dir: str, table: str, *columns: str) -> list[dict]:
    return pq.read_table(
        f"{data_dir}/{table}.parquet", columns=list(columns) or None
    ).to_pylist()


class Inbox:
    """A streaming source directory that tests append rows to, one file at a time."""

    def __init__(self, folder: Path, table: str = "tracker_messages", **feed_options):
        self.folder = folder / f"{table}_inbox"
        self.folder.mkdir()
        self.feed = TableFeed(
            str(self.folder),
            schemas.TABLES[table],
            **{"disorder_seconds": 0} | feed_options,
        )
        self._table = table

    def deliver(self, *rows: dict) -> None:
        staging_file = Path(
            write_table(self.folder / "_draft", self._table, list(rows))
        )
        staging_file.rename(self.folder / f"{next(_id_counter)}.parquet")


def collect_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect the rows as deterministically sorted named tuples, with timestamps as naive UTC datetimes."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    columns = [
        (
            column.cast(pa.timestamp("us"))
            if pa.types.is_timestamp(column.type)
            else column
        ).to_pylist()
        for column in table.columns
    ]
    row_type = namedtuple("Row", table.column_names, rename=True)
    return sorted(map(row_type._make, zip(*columns)), key=_sort_key)


def count_shuffled_rows(collected_df: DataFrame) -> int:
    """Return the number of shuffle records written when the DataFrame was collected."""
    return _sum_plan_metric(collected_df, "shuffleRecordsWritten")


def count_shuffled_bytes(collected_df: DataFrame) -> int:
    """Return the number of compressed shuffle bytes written when the DataFrame was collected."""
    return _sum_plan_metric(collected_df, "shuffleBytesWritten")


def _sum_plan_metric(collected_df: DataFrame, metric_name: str) -> int:
    def sum_subtree(node) -> int:
        if node.nodeName() == "AdaptiveSparkPlan":
            return sum_subtree(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return sum_subtree(node.plan())
        metric = node.metrics().get(metric_name)
        children = node.children()
        node_value = metric.get().value() if metric.isDefined() else 0
        return node_value + sum(
            sum_subtree(children.apply(i)) for i in range(children.size())
        )

    return sum_subtree(collected_df._jdf.queryExecution().executedPlan())


def run_reference_sql(name: str, data_dir: str) -> pa.Table:
    """Run one of the library's SQL statements in DuckDB and return the result."""
    with duckdb.connect() as conn:
        for table in schemas.TABLES:
            conn.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        return pa.table(conn.sql(load_sql(name)))


def collect_reference_rows(name: str, data_dir: str) -> list[tuple]:
    return collect_sorted_rows(run_reference_sql(name, data_dir))


def assert_same_table(actual: DataFrame, expected: pa.Table) -> None:
    """Assert that columns and rows match, ignoring row order and comparing floats with a 1e-9 tolerance."""
    assert actual.columns == expected.column_names
    actual_rows = collect_sorted_rows(actual)
    expected_rows = collect_sorted_rows(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual_rows) == len(expected_rows)


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted


def _sort_key(row: tuple) -> list:
    """Return a sort key that compares floats last, so rounding errors do not determine row order."""
    non_float_keys = [
        (value is None, value) for value in row if not isinstance(value, float)
    ]
    return [non_float_keys, [value for value in row if isinstance(value, float)]]
