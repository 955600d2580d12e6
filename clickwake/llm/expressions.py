"""Column expression helpers for strings and arrays."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def sanitize_text(text: Column | str = "text") -> Column:
    """Coerce the text to valid UTF-8 and replace null with an empty string."""
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Spark would otherwise evaluate every reference in a lambda."""
    return F.transform(F.array(value), body)[0]


def running(
    values: Column, combine: Callable[[Column, Column], Column] = lambda a, b: a + b
) -> Column:
    """Compute the inclusive prefix scan of an array without nulls. ``combine`` must be associative.

    The stride doubles in each of log(n) passes, whereas a fold would copy its growing result n times.
    """

    def scan_step(totals: Column, exponent: Column) -> Column:
        stride = F.pow(2, exponent).cast("int")
        return F.transform(
            totals,
            lambda total, i: F.coalesce(
                combine(F.get(totals, i - stride), total), total
            ),
        )

    def prefix_scan(array: Column) -> Column:
        return F.aggregate(
            F.sequence(F.lit(0), F.log2(F.size(array) + 1).cast("int")),
            array,
            scan_step,
        )

    return let(values, prefix_scan)
