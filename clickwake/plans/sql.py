"""Reference implementations of the queries in DuckDB SQL, which the tests use to validate Spark results.

The statements favour clarity and correctness over performance. Each is stored next to its query's code and
can use the CTEs defined in the ``terms.sql`` files of this package and of its own subpackage.
"""

from importlib.resources import files


def load_sql(name: str) -> str:
    """The complete statement for a name such as ``traffic/app_traffic``."""
    root = files("clickwake.plans")
    package, _, query_name = name.partition("/")
    cte_files = (root / "terms.sql", root / package / "terms.sql")
    ctes = ",\n".join(file.read_text("utf-8") for file in cte_files if file.is_file())
    body = (root / package / f"{query_name}.sql").read_text("utf-8")
    return f"WITH RECURSIVE\n{ctes}\nSELECT * FROM (\n{body})"
