"""A projection that prevents repeated evaluation of expensive expressions."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_columns_evaluated_once(
    df: DataFrame, columns: Mapping[str, Column]
) -> DataFrame:
    """Add new columns that are evaluated once per row, regardless of how they are used downstream.

    Predicate pushdown inlines a projected expression into the filter, so every predicate on a
    parsed value would parse it again. Filters on a generator's output are not pushed below it,
    while filters on other columns are still pushed down to the scan.
    """
    columns_struct = F.struct(*(column.alias(name) for name, column in columns.items()))
    return (
        df.withColumn("_packed", columns_struct)
        .select("*", F.inline(F.array("_packed")))
        .drop("_packed")
    )
