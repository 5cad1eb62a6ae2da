"""Numeric parsing and arithmetic with explicit null handling."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from lendloom.functions.naming import ColumnOrName, as_column

EPSILON = 1e-9
ROUNDING_DECIMALS = 9

# Spark's own casts are more lenient: they read '1d' as 1.0 and 'NaN' as a number.
_INTEGER = r"\A *[+-]?[0-9]++ *\z"
_DECIMAL = r"\A *[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *\z"


def nan_to_null(value: ColumnOrName) -> Column:
    """Replace NaN with null, since Spark sorts NaN above every number."""
    return F.nanvl(value, F.lit(None))


def parse_double(text: ColumnOrName) -> Column:
    """Parse a decimal number with optional sign, exponent and padding; null if invalid."""
    text = as_column(text)
    return F.when(text.rlike(_DECIMAL), text.try_cast("double"))


def parse_integer(text: ColumnOrName, data_type: str = "bigint") -> Column:
    """Parse an integer with optional sign and padding; null if invalid or out of range."""
    text = as_column(text)
    return F.when(text.rlike(_INTEGER), text.try_cast(data_type))


def divide_or_zero(numerator: ColumnOrName, divisor: ColumnOrName) -> Column:
    """Divide, returning 0 for a zero divisor or null operand. The 0 counts in downstream means."""
    return F.coalesce(F.try_divide(numerator, divisor), F.lit(0.0))


def divide_or_null(
    numerator: ColumnOrName, divisor: ColumnOrName, epsilon: float = EPSILON
) -> Column:
    """Return ``numerator / (divisor + epsilon)``, or null for a zero divisor or null operand."""
    divisor = as_column(divisor)
    return F.when(divisor != 0, F.try_divide(numerator, divisor + epsilon))


def clip_lower(value: ColumnOrName, lower_bound: float = 0.0) -> Column:
    """Clip values to a lower bound. Unlike ``greatest``, this preserves nulls."""
    value = as_column(value)
    return F.when(value < lower_bound, lower_bound).otherwise(value)


def is_whole_number(value: ColumnOrName) -> Column:
    """Check whether a double is a finite whole number."""
    value = as_column(value)
    return value - F.rint(value) == 0


def signed_log(value: ColumnOrName) -> Column:
    """Compress long tails with ``sign(x) * ln(1 + |x|)``, preserving order, sign and zero."""
    return F.signum(value) * F.log1p(F.abs(value))


def round_for_comparison(value: ColumnOrName) -> Column:
    """Round to 9 decimals so that values differing only by summation order compare as equal."""
    value = as_column(value)
    scale = 10.0**ROUNDING_DECIMALS
    # The built-in round converts through strings, which is far slower. Large doubles need no
    # rounding, since adjacent representable values are already about 1e-9 apart.
    rounded = F.signum(value) * F.floor(F.abs(value) * scale + 0.5) / scale
    return F.when(F.abs(value) < 2**22, rounded).otherwise(value)


def epoch_micros(timestamp_ntz: ColumnOrName) -> Column:
    """Convert a TIMESTAMP_NTZ to epoch microseconds, regardless of the session time zone."""
    elapsed = as_column(timestamp_ntz) - F.expr("TIMESTAMP_NTZ '1970-01-01'")
    return (elapsed.cast("decimal(18, 6)") * 1_000_000).cast("bigint")
