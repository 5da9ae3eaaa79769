"""Data profiling for feeds: value frequencies, drift, heavy hitters, distinct counts, previews and stage counts."""

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    col,
    collect_list,
    count,
    count_if,
    desc,
    from_json,
    hll_sketch_agg,
    hll_sketch_estimate,
    lit,
    posexplode,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tillquant.feeds import SESSIONS
from tillquant.functions.times import parse_iso_timestamp, utc_date
from tillquant.operators.running import running_sum, with_running_aggregates
from tillquant.operators.validation import Domains, Rules, passes_rules


def frequency_table(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the count, percentage and rank of each value per column, including null. Ties are broken by value."""
    counts = (
        _unpivot_fields(df, columns)
        .groupBy("field_name", "field_value")
        .agg(F.expr("count(*) AS row_count"))
    )
    ranked = with_running_aggregates(
        counts,
        {"place": running_sum(lit(1)), "rows": running_sum(col("row_count"))},
        order=[desc("row_count"), asc_nulls_last("field_value")],
        keys=["field_name"],
    )
    return ranked.selectExpr(
        "field_name",
        "field_value",
        "row_count",
        "100 * row_count / rows_all AS pct",
        "CAST(place AS INT) AS place",
    )


def daily_distribution_drift(events: DataFrame, domains: Domains) -> DataFrame:
    """Compare the observed daily percentage of each value in ``domains`` with its expected percentage.

    Events without a valid timestamp are excluded. Null and unlisted values get no row but count towards the daily total.
    """
    expected = [
        {"field_name": field, "field_value": value, "expected_pct": percentage}
        for field, distribution in domains.items()
        for value, percentage in distribution.items()
    ]
    string_cols = {
        field: F.expr(f"STRING({field if field in events.columns else 'NULL'})")
        for field in domains
    }
    counts = array(
        *(
            count_if(string_cols[item["field_name"]] == item["field_value"])
            for item in expected
        )
    )
    expected_array = from_json(
        lit(json.dumps(expected)),
        "array<struct<field_name: string, field_value: string, expected_pct: int>>",
    )
    daily_counts = (
        events.withColumn("_instant", parse_iso_timestamp(col("event_time")))
        .groupBy(utc_date(col("_instant")).alias("event_date"))
        .agg(
            count("_instant").alias("day_rows"),
            counts.cast("array<bigint>").alias("counts"),
        )
    )
    return (
        daily_counts.filter("day_rows > 0")
        .select("*", posexplode(expected_array).alias("place", "declared"))
        .selectExpr(
            "event_date", "day_rows", "declared.*", "counts[place] AS row_count"
        )
        .selectExpr(
            "event_date",
            "field_name",
            "field_value",
            "row_count",
            "100 * row_count / day_rows AS observed_pct",
            "expected_pct",
            "100 * row_count / day_rows - expected_pct AS drift",
        )
    )


def find_heavy_hitters(
    df: DataFrame, columns: Sequence[str], min_share: float = 0.004
) -> DataFrame:
    """Find the non-null values in each column that occur in at least ``min_share`` of the rows.

    The first pass finds candidates with a fixed number of counters per column (Karp, Shenker and Papadimitriou, 2003)
    and has no false negatives. The second pass counts only the candidates, so the long tail is never shuffled.
    """
    strings = df.select(*(col(column).cast("string") for column in columns))
    candidates = strings.stat.freqItems(list(columns), min_share / 2).first()
    masked = strings.withColumns(
        {
            name: _null_unless_in(col(name), items)
            for name, items in zip(columns, candidates)
        }
    )
    counts = (
        _unpivot_fields(masked, columns).groupBy("field_name", "field_value").count()
    )
    per_field = counts.groupBy("field_name").agg(
        F.expr("collect_list(struct(field_value, count AS approx_count)) AS counted"),
        F.expr("sum(count) AS table_rows"),
    )
    value_counts = per_field.selectExpr(
        "field_name", "inline(counted)", "table_rows"
    ).filter("field_value IS NOT NULL")
    return value_counts.filter(col("approx_count") >= col("table_rows") * min_share)


def approx_distinct_counts(
    events: DataFrame,
    keys: Sequence[str],
    aliases: Mapping[str, str],
    sketch_bits: int = 14,
) -> DataFrame:
    """Compute each group's exact event count and the approximate distinct non-null count of each column in ``aliases``.

    Uses a HyperLogLog sketch with ``2 ** sketch_bits`` registers, whose standard error is 0.8% at the default size.
    """

    def estimate_distinct(column: str) -> Column:
        # Hash the values first, because the sketch ignores empty strings.
        hashed = when(col(column).isNotNull(), xxhash64(column))
        return hll_sketch_estimate(hll_sketch_agg(hashed, sketch_bits))

    estimates = (
        estimate_distinct(column).alias(alias) for column, alias in aliases.items()
    )
    return events.groupBy(*keys).agg(F.expr("count(*) AS total_events"), *estimates)


def preview(df: DataFrame, order: Sequence[str], n: int) -> DataFrame:
    """Return the first ``n`` rows by ``order``, numbered from 1 in ``place``, without a global sort."""
    other_cols = [column for column in df.columns if column not in order]
    top_n = (
        df.orderBy(*order)
        .limit(n)
        .agg(sort_array(collect_list(struct(*order, *other_cols))).alias("rows"))
    )
    numbered = top_n.selectExpr("posexplode(rows) AS (position, row)")
    return numbered.select(
        F.expr("position + 1 AS place"),
        *(col("row")[name].alias(name) for name in df.columns),
    )


def stage_counts(decoded: DataFrame, rules: Rules) -> DataFrame:
    """Count rows, distinct users and null-user rows at each stage from decoded shop messages to user features.

    All five stages are counted in a single pass, aggregating by distinct event, then by user, then globally.
    """
    # Only valid events are deduplicated, so invalid ones get a null key and are shuffled without their payload.
    dedup_key = when(passes_rules(rules), struct(*SESSIONS.columns)).alias(
        "valid_event"
    )
    per_event = decoded.groupBy("user_id", dedup_key).agg(
        F.expr("count(*) AS copies"), F.expr("count_if(readable) AS readable_copies")
    )
    stage_exprs = {
        "consumed": "sum(copies)",
        "readable": "sum(readable_copies)",
        "valid": "sum(IF(valid_event IS NULL, 0, copies))",
        "deduplicated": "count(valid_event)",
        "features": "1L",
    }
    per_user = per_event.groupBy("user_id").agg(
        *(F.expr(f"{expr} AS {stage}") for stage, expr in stage_exprs.items())
    )
    totals = (
        F.expr(
            f"struct('{stage}' AS stage, zeroifnull(sum({stage})) AS row_count, "
            f"count(user_id) FILTER (WHERE {stage} > 0) AS users, "
            f"zeroifnull(sum({stage}) FILTER (WHERE user_id IS NULL)) AS null_user_rows)"
        )
        for stage in stage_exprs
    )
    return per_user.agg(array(*totals).alias("stages")).selectExpr("inline(stages)")


def _unpivot_fields(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    strings = df.select(*(col(column).cast("string") for column in columns))
    return strings.unpivot([], list(columns), "field_name", "field_value")


def _null_unless_in(value: Column, allowed_values: Sequence[str | None]) -> Column:
    return when(
        value.isin([item for item in allowed_values if item is not None]), value
    )
