"""Pack many short string columns into one delimited string for shuffles and sorts, then unpack them.

Spark gives each string in a row an eight-byte header and pads it to a multiple of eight bytes. For
short strings this overhead exceeds the data itself, and the headers compress poorly.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_SEPARATOR = "\x1f"
_NULL_SENTINEL = "\x1e"


def pack_string_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace ``columns`` with one delimited ``_line`` column. Packed rows are equal only if the originals are.

    Strings that contain the separator or null sentinel, or are not valid UTF-8, would not round-trip.
    Rows with such strings store their values in the ``_texts`` array instead.
    """
    values = F.array(*columns)
    concatenated = F.concat_ws(" ", *columns)
    can_pack = (
        F.is_valid_utf8(concatenated)
        & ~concatenated.contains(_SEPARATOR)
        & ~concatenated.contains(_NULL_SENTINEL)
    )
    packed = df.withColumn(
        "_line", F.when(can_pack, F.array_join(values, _SEPARATOR, _NULL_SENTINEL))
    )
    return packed.withColumn("_texts", F.when(F.isnull("_line"), values)).drop(*columns)


def unpack_string_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Restore the columns packed by :func:`pack_string_columns`."""
    values = F.transform(
        F.split("_line", _SEPARATOR),
        lambda value: F.when(value != _NULL_SENTINEL, value),
    )
    unpacked = df.withColumn("_texts", F.coalesce("_texts", values))
    return unpacked.withColumns(
        {name: F.get("_texts", index) for index, name in enumerate(columns)}
    ).drop("_line", "_texts")
