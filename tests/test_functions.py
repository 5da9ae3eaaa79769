import math
from collections import Counter
from datetime import date, datetime, timezone

import numpy as np
import pytest
from pyspark.sql.functions import col, floor, lit

from tests.support import to_records
from tillquant.functions.draws import uniform
from tillquant.functions.rounding import floor_div, rounded_ratio
from tillquant.functions.statistics import (
    mean_centre,
    compound_return,
    dot,
    two_sided_t_p_value,
)
from tillquant.functions.times import (
    iso_timestamp,
    parse_iso_timestamp,
    utc_date,
    window_start,
)


def evaluate_columns(spark, *columns):
    row = to_records(
        spark.range(1).select(
            *(column.alias(f"c{i}") for i, column in enumerate(columns))
        )
    )[0]
    return list(row.values())


def test_rounded_ratio_rounds_half_away_from_zero(spark):
    cases = {
        (7265, 40, 2): 181.63,
        (-7265, 40, 2): -181.63,
        (10, 7, 4): 1.4286,
        (1, 2, 0): 1.0,
        (5, 0, 2): None,
    }
    assert evaluate_columns(
        spark, *(rounded_ratio(str(a), str(b), places) for a, b, places in cases)
    ) == [*cases.values()]


def test_rounded_ratio_avoids_double_rounding(spark):
    assert evaluate_columns(
        spark, rounded_ratio("1004999999.99BD", "1000000000L", 2)
    ) == [1.0]


def test_floor_div_rounds_toward_negative_infinity(spark):
    assert evaluate_columns(
        spark, *(floor_div(lit(value), 10) for value in (-11, -10, -1, 0, 19))
    ) == [-2, -1, -1, 0, 1]


def test_parse_iso_timestamp_rejects_invalid_values_and_formats(spark):
    invalid = [
        "2023-02-29T00:00:00.000Z",
        "2024-06-19T24:00:00.000Z",
        "2024-06-19T23:59:60.000Z",
        "2024-06-19T08:05:09Z",
        "2024-06-19T08:05:09.042+00:00",
        "2024-06-19T08:05:09.042Z\n",
        " 2024-06-19T08:05:09.042Z",
    ]
    parsed = evaluate_columns(
        spark,
        *(
            parse_iso_timestamp(lit(text))
            for text in ["2024-02-29T08:05:09.042Z", *invalid]
        ),
    )
    assert parsed == [
        datetime(2024, 2, 29, 8, 5, 9, 42_000, timezone.utc),
        *[None] * len(invalid),
    ]


@pytest.mark.parametrize(
    "text", ["2024-06-19T23:05:09.042Z", "1969-12-31T23:59:59.999Z"]
)
def test_timestamp_functions_use_utc(spark, text):
    timestamp = parse_iso_timestamp(lit(text))
    results = evaluate_columns(
        spark,
        iso_timestamp(timestamp),
        utc_date(timestamp),
        iso_timestamp(window_start(timestamp, 3600)),
    )
    assert results == [text, date.fromisoformat(text[:10]), f"{text[:13]}:00:00.000Z"]


@pytest.mark.parametrize("degrees", [1, 2, 3, 9, 10, 22])
def test_t_p_value_matches_numerical_integration(spark, degrees):
    scale = (
        math.gamma((degrees + 1) / 2)
        / math.gamma(degrees / 2)
        / math.sqrt(degrees * math.pi)
    )
    t_values = [0.0, 0.7, -2.228, 9.0]
    grids = [np.linspace(0, abs(t), 200_001) for t in t_values]
    expected = [
        1 - 2 * np.trapezoid(scale * (1 + x * x / degrees) ** (-(degrees + 1) / 2), x)
        for x in grids
    ]
    actual = evaluate_columns(
        spark, *(two_sided_t_p_value(lit(t), degrees) for t in t_values)
    )
    assert actual == pytest.approx(expected, abs=1e-9)


def test_compound_return_and_vector_arithmetic(spark):
    values = lit([1.0, 2.0, 6.0])
    results = evaluate_columns(
        spark,
        compound_return(lit(0.0276), 12),
        mean_centre(values),
        dot(values, values),
    )
    assert results == [pytest.approx(0.3864, abs=1e-4), [-2.0, -1.0, 3.0], 41.0]


def test_uniform_samples_are_evenly_distributed(spark):
    bucket = floor(uniform(col("id"), seed=1, low=10, high=20))
    counts = Counter(row[0] for row in spark.range(20_000).select(bucket).collect())
    assert counts == {value: pytest.approx(2_000, abs=150) for value in range(10, 20)}
