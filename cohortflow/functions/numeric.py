"""Fixed-point arithmetic with two decimal places.

Published statistics are stored with two decimal places, rounded half away from zero, and downstream steps use the
stored values. A flag can depend on the last digit, so these helpers round the exact value, not an approximation.
"""

import math
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from cohortflow.functions.logic import ColumnOrName, as_column

FIXED_DECIMAL_TYPE = "decimal(16,2)"
_FIXED_OVERFLOW_BOUND = 2e14

# Relative tolerance for treating a double as a rounding tie. Covers the floating-point error of a few operations.
HALF_TOLERANCE = 1e-14


def decimal_literal(number: float | Decimal) -> Column:
    """Create a decimal literal from the number's string representation."""
    return F.lit(Decimal(str(number)))


def to_fixed_decimal(value: ColumnOrName) -> Column:
    """Cast an integer or decimal to two decimal places, returning null on overflow."""
    return as_column(value).try_cast(FIXED_DECIMAL_TYPE)


def to_hundredths(value: ColumnOrName) -> Column:
    """Scale a two-decimal value to integer hundredths, which are much cheaper to sum and multiply than decimals."""
    return (as_column(value) * 100).cast("bigint")


def from_hundredths(value: ColumnOrName) -> Column:
    return to_fixed_decimal(as_column(value) * decimal_literal(0.01))


def _from_thousandths(value: Column) -> Column:
    """Round truncated thousandths to two decimal places. Truncating the input avoids double-rounding errors."""
    return to_fixed_decimal(value * decimal_literal(0.001))


def fixed_ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Divide integers or decimals to two decimal places, returning null on division by zero or overflow."""
    numerator = as_column(numerator)
    denominator = as_column(denominator)
    in_range = F.abs(numerator.cast("double")) < _FIXED_OVERFLOW_BOUND * F.abs(
        denominator.cast("double")
    )
    return _from_thousandths(
        truncating_divide(
            F.try_multiply(numerator, F.lit(1000)), F.when(in_range, denominator)
        )
    )


def fixed_from_double(value: ColumnOrName) -> Column:
    """Round a computed double to two decimal places. Values within `HALF_TOLERANCE` of a tie round away from zero."""
    return _from_thousandths(
        (as_column(value) * (1000 * (1 + HALF_TOLERANCE))).try_cast("bigint")
    )


def truncating_divide(dividend: Column, divisor: Column | int) -> Column:
    """Return the exact quotient, truncated towards zero."""
    return F.call_function("div", dividend, F.lit(divisor))


def exact_mean(value: ColumnOrName) -> Column:
    """Aggregate two-decimal values to the double nearest their exact mean, independent of row order."""
    return F.try_divide((F.sum(value) * 100).cast("double"), F.count(value) * 100.0)


def composite_score(*scores: ColumnOrName) -> Column:
    """Return the mean of the non-null scores, or 0 if all are null."""
    total = sum(F.coalesce(score, F.lit(0.0)) for score in scores)
    non_null_count = sum(F.isnotnull(score).cast("int") for score in scores)
    return total / F.greatest(non_null_count, F.lit(1))


def t_quantile(probability: float, degrees_of_freedom: int) -> float:
    """Compute a quantile of Student's t distribution, for building small lookup tables of critical values."""
    if not 0.5 <= probability < 1 or degrees_of_freedom < 1:
        raise ValueError(
            "need a probability in [0.5, 1) and at least one degree of freedom"
        )
    low, high = 0.0, math.pi / 2
    for _ in range(60):
        angle = (low + high) / 2
        if _central_t_mass(angle, degrees_of_freedom) < 2 * probability - 1:
            low = angle
        else:
            high = angle
    return math.sqrt(degrees_of_freedom) * math.tan(low)


def _central_t_mass(angle: float, degrees_of_freedom: int) -> float:
    """Compute P(|T| < sqrt(df) * tan(angle)) using the finite series in Abramowitz and Stegun, 26.7.3 and 26.7.4."""
    is_odd = degrees_of_freedom % 2
    term, series = math.cos(angle) ** is_odd, 0.0
    for power in range(is_odd, degrees_of_freedom - 1, 2):
        series += term
        term *= math.cos(angle) ** 2 * (power + 1) / (power + 2)
    mass = math.sin(angle) * series
    return 2 / math.pi * (angle + mass) if is_odd else mass
