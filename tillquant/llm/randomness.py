"""Column expressions for statistical tests of whether a token is uniformly random over its encoding's alphabet."""

import math
from functools import reduce
from string import ascii_letters, ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    cbrt,
    coalesce,
    exp,
    get,
    greatest,
    length,
    lit,
    map_from_arrays,
    position,
    regexp_count,
    replace,
    size,
    sort_array,
    split,
    sqrt,
    transform,
    translate,
    try_divide,
    when,
)

from tillquant.llm.spans import let

# Alphabets used to encode secret keys, ordered from smallest to largest.
ENCODINGS = {
    "decimal": digits,
    "hex": digits + "abcdef",
    "hex_upper": digits + "ABCDEF",
    "base32": ascii_uppercase + "234567",
    "base36": digits + ascii_lowercase,
    "base36_upper": digits + ascii_uppercase,
    "letters": ascii_letters,
    "base62": digits + ascii_letters,
    "base64": digits + ascii_letters + "+/",
    "base64url": digits + ascii_letters + "-_",
}

# Vowels, lowercase consonants, uppercase consonants and non-letters. Names and words are highly skewed across these.
_SYMBOL_CLASSES = ["[AEIOUaeiou]", "[a-z&&[^aeiou]]", "[A-Z&&[^AEIOU]]", "[^A-Za-z]"]

# Normal tail approximation coefficients from Abramowitz and Stegun, Handbook of Mathematical Functions, 26.2.17.
_TAIL_SCALE = 0.2316419
_TAIL_POLYNOMIAL = (0.319381530, -0.356563782, 1.781477937, -1.821255978, 1.330274429)


def infer_encoding(token: Column) -> Column:
    """Return the name of the smallest alphabet in ``ENCODINGS`` that covers the token, or null if none does."""
    return coalesce(
        *(
            when(translate(token, symbols, "") == "", name)
            for name, symbols in ENCODINGS.items()
        )
    )


def randomness_tests(token: Column, encoding: Column) -> dict[str, Column]:
    """Return each test's p-value under the null hypothesis of a random token with the same length and encoding."""
    alphabet = map_from_arrays(lit(list(ENCODINGS)), lit(list(ENCODINGS.values())))[
        encoding
    ]
    # Encode each symbol as its position in the alphabet, centred on zero.
    values = transform(
        split(token, ""),
        lambda symbol: position(symbol, alphabet) - (length(alphabet) + 1) / 2,
    )
    return {
        "symbol_uniformity": _symbol_uniformity_test(token, alphabet),
        "class_uniformity": _class_uniformity_test(token, alphabet),
        "runs": let(values, _runs_test),
        "serial_correlation": let(values, _serial_correlation_test),
    }


def randomness_p_value(token: Column, encoding: Column) -> Column:
    """Combine the p-values of all tests with the Simes method, which allows for positively correlated tests."""
    p_values = randomness_tests(token, encoding).values()
    return array_min(
        transform(
            sort_array(array(*p_values)), lambda p, i: p * len(p_values) / (i + 1)
        )
    )


def _symbol_uniformity_test(token: Column, alphabet: Column) -> Column:
    """Run Pearson's chi-squared test on symbol frequencies.

    The statistic moves in steps of 2k/n, which are coarse for short tokens, so half a step is subtracted as a
    continuity correction.
    """
    n, k = length(token), length(alphabet)
    counts = transform(
        split(alphabet, ""), lambda symbol: n - length(replace(token, symbol))
    )
    return _chi_squared_tail(
        (_array_sum(transform(counts, lambda count: F.pow(count, 2))) - 1) * k / n - n,
        k - 1,
    )


def _class_uniformity_test(token: Column, alphabet: Column) -> Column:
    """Run Pearson's chi-squared test on symbol classes, which has power even for tokens shorter than the alphabet."""

    def chi_squared_term(pattern: str) -> Column:
        expected = (
            regexp_count(alphabet, lit(pattern)) / length(alphabet) * length(token)
        )
        return let(
            expected,
            lambda mean: try_divide(
                F.pow(regexp_count(token, lit(pattern)) - mean, 2), mean
            ),
        )

    terms = F.filter(
        array(*map(chi_squared_term, _SYMBOL_CLASSES)), lambda value: value.isNotNull()
    )
    return let(
        terms,
        lambda valid_terms: _chi_squared_tail(
            _array_sum(valid_terms), greatest(size(valid_terms) - 1, lit(1))
        ),
    )


def _runs_test(values: Column) -> Column:
    """Run the Wald-Wolfowitz runs test, splitting symbols into the lower and upper halves of the alphabet."""
    n = size(values).cast("double")
    runs = 1 + size(F.filter(values, lambda value, i: value * get(values, i + 1) < 0))

    def p_value(mean: Column) -> Column:
        stddev = sqrt(greatest(try_divide((mean - 1) * (mean - 2), n - 1), lit(0.0)))
        return _two_sided_p_value(
            try_divide(greatest(F.abs(runs - mean) - 0.5, lit(0.0)), stddev)
        )

    upper_count = size(F.filter(values, lambda value: value > 0))
    return let(
        let(upper_count, lambda n_upper: 1 + 2 * (n - n_upper) * n_upper / n), p_value
    )


def _serial_correlation_test(values: Column) -> Column:
    """Test for lag-1 autocorrelation between symbols."""
    sum_of_products = _array_sum(
        transform(
            values, lambda value, i: value * coalesce(get(values, i + 1), lit(0.0))
        )
    )
    sum_of_squares = _array_sum(transform(values, lambda value: value * value))
    return _two_sided_p_value(
        try_divide(sum_of_products, sum_of_squares) * sqrt(size(values))
    )


def _chi_squared_tail(statistic: Column, dof: Column) -> Column:
    """Return the chi-squared upper tail probability, using the Wilson-Hilferty cube-root approximation."""
    variance = 2 / (9 * dof)
    return _normal_tail((cbrt(statistic / dof) - 1 + variance) / sqrt(variance))


def _two_sided_p_value(z: Column) -> Column:
    """Return the two-sided p-value of a z-score. Null (zero variance) is treated as no evidence against randomness."""
    return 2 * _normal_tail(F.abs(coalesce(z, lit(0.0))))


def _normal_tail(z: Column) -> Column:
    def upper_tail(z: Column) -> Column:
        t = 1 / (1 + _TAIL_SCALE * F.abs(z))
        polynomial = let(
            t,
            lambda t: reduce(
                lambda acc, coeff: (acc + coeff) * t, reversed(_TAIL_POLYNOMIAL), 0.0
            ),
        )
        tail_area = polynomial * exp(-z * z / 2) / math.sqrt(2 * math.pi)
        return let(tail_area, lambda area: when(z >= 0, area).otherwise(1 - area))

    return let(z, upper_tail)


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda acc, value: acc + value)
