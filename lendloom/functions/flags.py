"""Row-level predicates and 0/1 indicator flags."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from lendloom.functions.naming import ColumnOrName, as_column
from lendloom.functions.numeric import EPSILON

MISSING_CATEGORY = "(missing)"


def flag(condition: Column) -> Column:
    """Return 1 if the condition is true, or 0 if it is false or null."""
    return F.when(condition, 1).otherwise(0)


def is_recent(
    offset: ColumnOrName, lookback: float | Column, *, inclusive: bool = False
) -> Column:
    """Check whether a day or month offset is within ``lookback`` before the application, or later.

    The boundary ``-lookback`` is included only when ``inclusive`` is set.
    """
    offset = as_column(offset)
    return offset >= -lookback if inclusive else offset > -lookback


def is_underpaid(
    paid: ColumnOrName, due: ColumnOrName, tolerance: float = EPSILON
) -> Column:
    """Check whether less was paid than was due. Null for an installment with no payment."""
    return as_column(paid) + tolerance < as_column(due)


def null_safe_not_equal(category: ColumnOrName, value: str) -> Column:
    """Check whether a category differs from ``value``. Unlike ``!=``, true for a null category."""
    return ~as_column(category).eqNullSafe(value)


def fill_missing_category(category: ColumnOrName) -> Column:
    """Replace a null category with the ``MISSING_CATEGORY`` placeholder."""
    return F.coalesce(category, F.lit(MISSING_CATEGORY))
