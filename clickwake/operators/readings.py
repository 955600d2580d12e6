"""Parsing of ``room,temperature`` sensor lines, for batch and streaming DataFrames."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickwake.functions.scalars import parse_number
from clickwake.operators.projection import with_columns_evaluated_once


def decode_readings(lines_df: DataFrame) -> DataFrame:
    """Add a ``status`` to every line, and ``room`` and ``temperature`` where it is 'ok'.

    The other statuses are 'empty', 'no_comma' and 'bad_temperature'. Extra fields are ignored.
    """
    line = F.col("line")
    parsed_df = with_columns_evaluated_once(
        lines_df, {"temperature": parse_number(F.get(F.split(line, ",", 3), 1))}
    )
    is_valid = F.col("temperature").isNotNull()
    status = (
        F.when(is_valid, "ok")
        .when(line.contains(","), "bad_temperature")
        .when(line != "", "no_comma")
        .otherwise("empty")
    )
    return parsed_df.withColumns(
        {"status": status, "room": F.when(is_valid, F.substring_index(line, ",", 1))}
    )


def parse_sensor_readings(lines_df: DataFrame) -> DataFrame:
    """Return the valid readings, with ``room`` and ``temperature`` in place of the raw line."""
    return (
        decode_readings(lines_df)
        .filter("temperature IS NOT NULL")
        .drop("line", "status")
    )


def rejected_lines(lines_df: DataFrame) -> DataFrame:
    """Return the lines without a valid temperature, unchanged, with their ``status``."""
    return (
        decode_readings(lines_df)
        .filter("temperature IS NULL")
        .drop("room", "temperature")
    )
