"""Numeric parsing and growth rate expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted number formats. Spark's own casts also accept '1d', '0x1p3' and tab-padded digits.
_INTEGER_PATTERN = r"^ *[+-]?[0-9]+ *\z"
_DECIMAL_PATTERN = r"^ *(?:[+-]?(?:(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?|Infinity)|NaN) *\z"
_PATTERNS_BY_TYPE = {
    "int": _INTEGER_PATTERN,
    "bigint": _INTEGER_PATTERN,
    "double": _DECIMAL_PATTERN,
}

# Scales a median absolute deviation to the standard deviation of a normal distribution.
MAD_TO_SIGMA = 1.4826

# Results this close to zero are treated as floating-point error.
FLOAT_TOLERANCE = 1e-9


def parse_number(text: Column, data_type: str, strict: bool = False) -> Column:
    """Parse a string as an 'int', 'bigint' or 'double', allowing leading and trailing spaces.

    Invalid input returns null, or fails the job if `strict`, regardless of the session's ANSI mode.
    """
    number = F.when(text.rlike(_PATTERNS_BY_TYPE[data_type]), text.try_cast(data_type))
    if not strict:
        return number
    parse_error = F.raise_error(
        F.format_string(f"Cannot read '%s' as {data_type}", text)
    )
    return F.coalesce(number, F.when(text.isNotNull(), parse_error))


def is_finite(number: Column | str) -> Column:
    """Return false for both infinities and for NaN, which Spark orders above infinity."""
    return F.abs(number) < float("inf")


def finite_or_null(number: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(is_finite(number), number)


def percent_change(current: Column, base: Column) -> Column:
    """Return the percent change from the signed base; null if either is null or the base is 0."""
    return F.try_divide(current - base, base) * 100


def annual_growth_pct(end_value: Column, start_value: Column, years: Column) -> Column:
    """Return the compound annual growth rate in percent; null unless both values are positive."""
    factor = F.pow(F.try_divide(end_value, start_value), F.try_divide(F.lit(1), years))
    return F.when((end_value > 0) & (start_value > 0), (factor - 1) * 100)


def log_ratio(current: Column, base: Column) -> Column:
    """Return the natural logarithm of `current / base`; null unless both are positive."""
    return F.when((current > 0) & (base > 0), F.log(current) - F.log(base))


def snap_to_zero(number: Column, tolerance: float = FLOAT_TOLERANCE) -> Column:
    """Replace values within `tolerance` of zero with zero, to remove floating-point error."""
    return F.when(F.abs(number) <= tolerance, 0.0).otherwise(number)


def floor_divide(dividend: Column, divisor: int) -> Column:
    """Perform exact integer division, rounding toward negative infinity."""
    dividend = dividend.cast("long")
    return F.call_function(
        "div", dividend - F.pmod(dividend, F.lit(divisor)), F.lit(divisor)
    )
