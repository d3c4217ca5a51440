"""Validation, rounding and formatting of the 32-bit floats that cameras report."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite(column: str) -> Column:
    """Check whether a value is finite. NaN is excluded because Spark orders it above infinity."""
    return F.expr(f"abs({column}) < double('inf')")


def has_valid_confidence() -> Column:
    """Check whether a row's confidence is in [0, 1]. NaN is invalid."""
    return F.expr("confidence >= 0 AND confidence <= 1")


def round_half_even(column: str, scale: int) -> Column:
    """Round a 32-bit float to `scale` decimal places, ties to even, and return the nearest double.

    A float has 24 significant bits, so scaling it by up to 10**12 is exact in double precision
    and introduces no false ties for `rint`. NaN and infinities pass through unchanged.
    """
    return F.expr(f"rint(double(float({column})) * 1e{scale}) / 1e{scale}")


def _format_large_float(magnitude: Column) -> Column:
    """Format a 32-bit float of 2**53 or more exactly, where `%f` would zero the trailing digits.

    The value is an integer mantissa times a power of two. The product can exceed Spark's maximum
    decimal precision by one digit, so its last digit is computed separately.
    """
    half_exponent = F.floor((F.log2(magnitude) - 30) / 2)
    sqrt_power = F.pow(F.lit(2.0), half_exponent).cast("long")
    power = sqrt_power.cast("decimal(15,0)") * sqrt_power.cast("decimal(15,0)")
    mantissa = (magnitude / F.pow(F.lit(4.0), half_exponent)).cast("long")
    low_product = F.lpad((power * (mantissa % 10)).cast("string"), 33, "0")
    carry = F.left(low_product, F.lit(32)).cast("decimal(32,0)")
    leading_digits = power * F.floor(mantissa / 10) + carry
    return F.concat(leading_digits.cast("string"), F.right(low_product, F.lit(1)))


def format_two_decimals(column: str) -> Column:
    """Format a 32-bit float to two decimal places (ties to even), or as `nan`, `inf` or `-inf`."""
    value = F.col(column)
    sign = F.when(value < 0, "-").otherwise("")
    magnitude = F.abs(value.cast("double"))
    return (
        F.when(magnitude < 2.0**53, F.format_string("%.2f", round_half_even(column, 2)))
        .when(F.isnan(value), "nan")
        .when(magnitude == math.inf, F.concat(sign, F.lit("inf")))
        .otherwise(F.concat(sign, _format_large_float(magnitude), F.lit(".00")))
    )
