"""User-supplied SQL statements over batch or streaming DataFrames, parsed and planned by Spark."""

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame


def chain_statements(
    input_name: str, df: DataFrame, statements: Mapping[str, str]
) -> DataFrame:
    """Chain the statements as CTEs and return the result of the last one.

    Each statement can reference ``df`` as ``input_name`` and earlier results by their names.
    The names are scoped to the query, so they never collide with the session's views.
    """
    if not statements:
        raise ValueError("at least one statement is needed")
    ctes = ", ".join(
        f"`{cte_name}` AS (\n{statement.strip().rstrip(';')}\n)"
        for cte_name, statement in statements.items()
    )
    escaped_query = f"{ctes} SELECT * FROM `{list(statements)[-1]}`".replace(
        "{", "{{"
    ).replace("}", "}}")
    return df.sparkSession.sql(
        f"WITH {input_name} AS (SELECT * FROM {{rows}}), {escaped_query}", rows=df
    )


def find_referenced_columns(
    statements: Mapping[str, str], columns: Sequence[str]
) -> list[str]:
    """Return the columns the statements may read: those they mention, or all if a ``*`` may select them."""
    sql_text = re.sub(
        r"count\s*\(\s*\*\s*\)", "", " ".join(statements.values()).lower()
    )
    tokens = set(re.findall(r"\w+", sql_text))
    return [column for column in columns if column in tokens or "*" in sql_text]
