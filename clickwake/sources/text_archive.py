"""The text archive: one tab-delimited line per hit, partitioned as ``days=/hours=/ten_min=``.

The format has no quoting or escaping and distinguishes '' from null. Spark's CSV reader drops empty
lines and treats quotes specially, so files are read as plain text and split here.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwake.files import SharedPath
from clickwake.schemas import ARCHIVE_LINES, ARCHIVE_PARTITION_COLUMNS, TRACKER_FIELDS
from clickwake.sinks.deliveries import write_idempotently

_DELIMITER = "\t"
_NULL_MARKER = "\\N"
_SEPARATOR_PATTERN = r"[\t\n\r]"


def format_line() -> Column:
    """Serialize the tracker fields as an archive line, replacing tabs and line breaks in values with spaces."""
    values = F.array(*TRACKER_FIELDS)
    # Few hits contain separators, and one regex search per row is much cheaper than a replacement per field.
    has_separators = F.concat_ws("", *TRACKER_FIELDS).rlike(_SEPARATOR_PATTERN)
    sanitized = F.transform(
        values, lambda value: F.regexp_replace(value, _SEPARATOR_PATTERN, " ")
    )
    return F.array_join(
        F.when(has_separators, sanitized).otherwise(values), _DELIMITER, _NULL_MARKER
    )


def has_all_fields(line: Column) -> Column:
    """Check that the line has exactly one value per tracker field."""
    return F.size(F.split(line, _DELIMITER)) == len(TRACKER_FIELDS)


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse lines into tracker fields. Missing values become null and extra values are ignored."""
    values = F.transform(
        F.split("line", _DELIMITER), lambda value: F.when(value != _NULL_MARKER, value)
    )
    field_exprs = [
        f"get(pieces, {index}) AS {name}" for index, name in enumerate(TRACKER_FIELDS)
    ]
    return lines.withColumn("pieces", values).selectExpr(
        *field_exprs, *ARCHIVE_PARTITION_COLUMNS
    )


def write_lines(lines: DataFrame, root: str) -> None:
    """Append lines to their partitions. Small partitions get one file and large ones get several."""
    rebalanced_df = lines.select("line", *ARCHIVE_PARTITION_COLUMNS).hint(
        "rebalance", *ARCHIVE_PARTITION_COLUMNS
    )
    rebalanced_df.write.mode("append").partitionBy(*ARCHIVE_PARTITION_COLUMNS).text(
        root
    )


def write_lines_idempotently(lines: DataFrame, root: str, write_id: str) -> None:
    """Like :func:`write_lines`, but write exactly once per ``write_id``, even across retries."""
    write_idempotently(
        SharedPath(lines.sparkSession, root),
        write_id,
        lambda staging_dir: write_lines(lines, staging_dir),
    )


def read_lines(
    spark: SparkSession, root: str, start: str | None = None, end: str | None = None
) -> DataFrame:
    """Read lines from the partitions between ``start`` and ``end``, pruning all others.

    Bounds are inclusive partition prefixes: ``yyyyMMdd``, ``yyyyMMdd/HH`` or ``yyyyMMdd/HH/mm``.
    """
    paths = _get_day_partition_paths(SharedPath(spark, root), start, end)
    if not paths:
        return spark.createDataFrame([], ARCHIVE_LINES).limit(0)
    lines = (
        spark.read.schema(ARCHIVE_LINES)
        .options(basePath=root, lineSep="\n")
        .format("text")
        .load(paths)
    )
    partition_key = F.concat_ws("/", *ARCHIVE_PARTITION_COLUMNS)
    if start:
        lines = lines.filter(partition_key >= start)
    if end:
        lines = lines.filter(F.substring(partition_key, 1, len(end)) <= end)
    return lines


def _get_day_partition_paths(
    root: SharedPath, start: str | None, end: str | None
) -> list[str]:
    """Return the paths of the day partitions in range, so Spark avoids listing years of unrelated files."""
    names = root.names(missing_ok=False)
    days = [name.removeprefix("days=") for name in names if name.startswith("days=")]
    if start:
        days = [day for day in days if day >= start.partition("/")[0]]
    if end:
        days = [day for day in days if day <= end.partition("/")[0]]
    return [f"{root}/days={day}" for day in days]
