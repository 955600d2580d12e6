"""Parse a hit's raw string fields into typed columns, for both the streaming topic and the archive."""

from collections.abc import Callable, Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickwake.functions.geo import parse_position
from clickwake.functions.identities import member_id, parse_app, platform_code
from clickwake.functions.scalars import non_empty
from clickwake.functions.times import parse_client_millis, parse_server_time
from clickwake.operators.projection import with_columns_evaluated_once


class TypedField(NamedTuple):
    """The source field and parser of a typed column. The parser returns null for missing or invalid input."""

    field: str
    parse: Callable[[Column], Column]


TYPED_FIELDS = {
    "server_time": TypedField("servertime", parse_server_time),
    "client_ms": TypedField("fronttime", parse_client_millis),
    "app": TypedField("appid", parse_app),
    "platform_code": TypedField("platform", platform_code),
    "member": TypedField("userid", member_id),
    "device": TypedField("guid", non_empty),
    "address": TypedField("ip", non_empty),
    "position": TypedField("coordinate", parse_position),
}


def parse_hits(
    hits: DataFrame, *required: str, optional: Sequence[str] = ()
) -> DataFrame:
    """Add the named :data:`TYPED_FIELDS` as columns and drop hits where any required one is null."""
    specs = {name: TYPED_FIELDS[name] for name in (*required, *optional)}
    if not specs:
        return hits
    parsed = with_columns_evaluated_once(
        hits, {name: spec.parse(F.col(spec.field)) for name, spec in specs.items()}
    )
    # Also check the raw field, so that the predicate can be pushed down to the scan.
    predicates = [
        f"{column} IS NOT NULL"
        for name in required
        for column in (TYPED_FIELDS[name].field, name)
    ]
    return parsed.filter(" AND ".join(predicates)) if predicates else parsed


def filter_by_server_date(
    hits: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Filter hits to an inclusive server date range. Compares the raw string to allow predicate pushdown."""
    return hits.filter(
        F.col("servertime").between(f"{start_date} 00:00:00", f"{end_date} 23:59:59")
    )
