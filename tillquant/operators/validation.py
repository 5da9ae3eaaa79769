"""Row-level validation rules for the feeds, with pass/fail summaries and quarantine reasons."""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_remove, coalesce, col, expr, lit, when

from tillquant.feeds import (
    GOLD_CURRENCY,
    GOLD_SYMBOL,
    ID_PREFIXES,
    SESSIONS,
    SPREAD_RANGE,
    TICKS,
    Feed,
)
from tillquant.operators.skew import collect_bounded

# Maps each rule name to a condition. A row passes only if the condition is true, so null counts as a violation.
Rules = Mapping[str, Column]

# Maps each field to its allowed values (as strings) and the expected percentage of events for each value.
Domains = Mapping[str, Mapping[str, int]]

OVERALL_RULE = "all"
MAX_DOMAIN_VALUES = 100_000


def load_feed_domains(field_domains: DataFrame, feed: Feed) -> Domains:
    """Collect a feed's allowed values to the driver. The table is configuration and does not grow with the data."""
    feed_domains = field_domains.filter(col("feed") == feed.name).select(
        "field_name", "field_value", "expected_pct"
    )
    domains = defaultdict(dict)
    for field, value, percentage in sorted(
        collect_bounded(feed_domains, MAX_DOMAIN_VALUES, "allowed field values")
    ):
        domains[field][value] = percentage
    return dict(domains)


def session_rules(domains: Domains) -> Rules:
    """Build one validation rule per session event column, keyed by column name and in column order."""
    categorical_fields = (
        "event_type",
        "product_category",
        "device",
        "os",
        "browser",
        "referral_source",
        "discount_pct",
    )
    rules = {
        "event_time": _has_timestamp_format(),
        "is_member": expr("is_member IS NOT NULL"),
        **{
            field: col(field).startswith(prefix)
            for field, prefix in ID_PREFIXES.items()
        },
        **{field: _in_range(SESSIONS, field) for field in SESSIONS.ranges},
        **{field: _in_domain(domains, field) for field in categorical_fields},
    }
    return {column: rules[column] for column in SESSIONS.columns}


def tick_rules(domains: Domains) -> Rules:
    """Build the validation rules for gold ticks, including two cross-column checks on price, bid and ask."""
    return {
        "event_time": _has_timestamp_format(),
        "symbol": col("symbol") == GOLD_SYMBOL,
        "price": _in_range(TICKS, "price"),
        "quote_order": expr("bid < price AND price < ask"),
        "spread": expr("round(ask - bid, 2)").between(*SPREAD_RANGE),
        "volume": expr("volume > 0"),
        "change_pct": _in_range(TICKS, "change_pct"),
        "market": _in_domain(domains, "market"),
        "currency": col("currency") == GOLD_CURRENCY,
        "trade_type": _in_domain(domains, "trade_type"),
    }


def build_feed_rules(field_domains: DataFrame, feed: Feed) -> Rules:
    """Build the validation rules for a feed, using the allowed values in ``field_domains``."""
    build_rules = {SESSIONS.name: session_rules, TICKS.name: tick_rules}[feed.name]
    return build_rules(load_feed_domains(field_domains, feed))


def passes_rules(rules: Rules) -> Column:
    """Return a non-null boolean column that is true when a row passes every rule."""
    return coalesce(reduce(lambda a, b: a & b, rules.values()), lit(False))


def failed_rules(rules: Rules) -> Column:
    """Return an array column with the names of the rules a row fails, in rule order."""
    return array_remove(
        array(*(when(rule, "").otherwise(name) for name, rule in rules.items())), ""
    )


def check_rules(df: DataFrame, rules: Rules, keys: Sequence[str] = ()) -> DataFrame:
    """Count violations per rule, and overall as ``all``, in a single pass over a batch or streaming DataFrame.

    The result has the key columns, ``rule``, ``checked``, ``violations`` and ``passed``. An empty table passes.
    """
    flag_cols = [f"_met_{i}" for i in range(len(rules))]
    flagged = df.withColumns(dict(zip(flag_cols, rules.values())))
    pass_counts_sql = ", ".join(
        f"count_if({condition})" for condition in (*flag_cols, " AND ".join(flag_cols))
    )
    counts = flagged.groupBy(*keys).agg(
        expr("count(*) AS checked"), expr(f"array({pass_counts_sql}) AS met")
    )
    with_rule_names = counts.withColumn("rule", lit([*rules, OVERALL_RULE]))
    per_rule = with_rule_names.selectExpr(
        *keys, "checked", "inline(arrays_zip(rule, met))"
    )
    return per_rule.selectExpr(
        *keys,
        "rule",
        "checked",
        "checked - met AS violations",
        "checked = met AS passed",
    )


def _has_timestamp_format() -> Column:
    return expr("contains(event_time, 'T') AND endswith(event_time, 'Z')")


def _in_range(feed: Feed, field: str) -> Column:
    return col(field).between(*feed.ranges[field])


def _in_domain(domains: Domains, field: str) -> Column:
    return col(field).cast("string").isin(list(domains.get(field, ())))
