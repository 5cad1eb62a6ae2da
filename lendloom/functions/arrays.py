"""Array expressions for packing many similar columns into one.

Each constructor makes one call to the JVM, whereas ``array`` and ``lit`` make several per element.
"""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from lendloom.functions.naming import ColumnOrName, quoted


def to_double_array(columns: Iterable[str]) -> Column:
    """Combine numeric columns into one array of doubles."""
    return F.expr(f"CAST(array({', '.join(map(quoted, columns))}) AS array<double>)")


def names(values: Iterable[str]) -> Column:
    """Build a literal array of strings, which must not contain newlines."""
    return F.split(F.lit("\n".join(values)), "\n")


def double_array_literal(values: Iterable[float]) -> Column:
    """Build a literal array of doubles."""
    return names(map(repr, values)).cast("array<double>")


def array_sum(values: ColumnOrName) -> Column:
    """Sum the elements of a numeric array."""
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)
