"""Column expressions for financial returns, vector arithmetic and Student's t distribution."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    atan,
    coalesce,
    cos,
    lit,
    sin,
    size,
    transform,
    try_divide,
    when,
    zip_with,
)

MONTHS_PER_YEAR = 12


def compound_return(mean_return: Column, periods: int) -> Column:
    """Compound a mean per-period return over ``periods`` periods."""
    return F.pow(mean_return + 1, periods) - 1


def annualise_volatility(monthly_stddev: Column) -> Column:
    """Annualise a standard deviation of monthly returns."""
    return monthly_stddev * math.sqrt(MONTHS_PER_YEAR)


def share(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator``, or 0 if the denominator is zero or either input is null."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def dot(left: Column, right: Column) -> Column:
    """Return the dot product of two arrays of equal length."""
    return aggregate(
        zip_with(left, right, lambda a, b: a * b), lit(0.0), lambda acc, x: acc + x
    )


def mean_centre(values: Column) -> Column:
    """Subtract an array's mean from each of its elements."""

    def subtract_mean(total: Column) -> Column:
        return transform(values, lambda x: x - total / size(values))

    return aggregate(values, lit(0.0), lambda acc, x: acc + x, subtract_mean)


def two_sided_t_p_value(t_stat: Column, degrees_of_freedom: int) -> Column:
    """Return the two-sided p-value of ``t_stat`` under Student's t distribution with integer degrees of freedom.

    Uses the finite series of Abramowitz and Stegun, *Handbook of Mathematical Functions*, 26.7.3 and 26.7.4.
    """
    if degrees_of_freedom < 1:
        raise ValueError("Student's t needs at least one degree of freedom")
    angle = atan(F.abs(t_stat) / math.sqrt(degrees_of_freedom))
    series, coefficient = lit(0.0), 1.0
    for power in range(degrees_of_freedom % 2, degrees_of_freedom - 1, 2):
        series += F.pow(cos(angle), power) * coefficient
        coefficient *= (power + 1) / (power + 2)
    central_prob = sin(angle) * series
    if degrees_of_freedom % 2:
        central_prob = (angle + central_prob) * (2 / math.pi)
    return when(central_prob >= 1, 0.0).otherwise(1 - central_prob)
