"""Exact arithmetic for money and ratios.

Floating-point sums depend on row order, so a mean that falls on half a cent could round either way from run to run.
These expressions use integers and decimals instead.
"""

from pyspark.sql import Column
from pyspark.sql.functions import call_function, expr, lit, pmod, when

# A scale of 17 preserves every digit of amounts of ten cents or more, and leaves 20 integer digits for totals.
_MONEY_TYPE = "DECIMAL(37, 17)"
# Doubles are divided by 2 ** 64 (about 1.8e19) before summing, so even the largest values cannot overflow.
_OVERFLOW_THRESHOLD = "pow(2, 64)"


def exact(amount: Column) -> Column:
    """Cast the amount to a decimal with scale 15. Returns null on overflow, where a double has no fractional digits."""
    return amount.try_cast("decimal(33,15)")


def floor_div(value: Column, divisor: int) -> Column:
    """Perform integer division, rounding towards negative infinity."""
    return call_function("div", value - pmod(value, lit(divisor)), lit(divisor))


def rounded_ratio(numerator: str, denominator: str, scale: int) -> Column:
    """Divide an integer or decimal by a count, rounding half away from zero.

    Both operands are SQL expressions. Returns null if the count is 0.
    """
    rounding_offset = f"IF({numerator} < 0, -1, 1) * {denominator}"
    return expr(
        f"({numerator} * {2 * 10**scale} + {rounding_offset}) DIV (2 * nullifzero({denominator})) / {10**scale}"
    )


def money_partial_aggregates(column: str) -> list[Column]:
    """Return the additive partial aggregates that ``money_mean`` needs.

    Whole-cent amounts are summed as integers, which is much faster, and all others as decimals. Together they give
    the exact sum. The floating-point sums are only a fallback for totals that would overflow the decimal type.
    """
    cents = f"rint({column} * 100)"
    is_whole_cents = f"abs({column}) < 1e5 AND {cents} / 100 = {column}"
    return [
        expr(f"count({column}) AS given_{column}"),
        expr(f"sum(BIGINT({cents})) FILTER (WHERE {is_whole_cents}) AS cents_{column}"),
        expr(
            f"try_sum(TRY_CAST({column} AS {_MONEY_TYPE})) FILTER (WHERE NOT ({is_whole_cents})) AS decimals_{column}"
        ),
        expr(f"sum({column} / {_OVERFLOW_THRESHOLD}) AS rough_{column}"),
        expr(f"sum(abs({column}) / {_OVERFLOW_THRESHOLD}) AS magnitude_{column}"),
    ]


def money_mean(column: str) -> Column:
    """Compute the mean of the non-null amounts from ``money_partial_aggregates``.

    The result is rounded once to cents, half away from zero.
    """
    total = f"(zeroifnull(cents_{column}) * 0.01BD + CAST(zeroifnull(decimals_{column}) AS {_MONEY_TYPE}))"
    # Half-cent ties only occur when the total is a multiple of 0.005, so truncating it to three places is safe.
    truncated_total = f"IF({total} < 0, ceil({total}, 3), floor({total}, 3))"
    fallback_mean = expr(
        f"round(try_divide(rough_{column}, given_{column}) * {_OVERFLOW_THRESHOLD}, 2)"
    )
    fits_decimal = expr(f"magnitude_{column} < 1")
    return when(
        fits_decimal, rounded_ratio(truncated_total, f"given_{column}", 2)
    ).otherwise(fallback_mean)
