"""Exact per-key modes and distinct counts of string fields.

Grouping by key and value would multiply the rows to shuffle, and one map per key could grow without bound. Since nearly
all events use a handful of frequent values, each of those gets a counter column in the key's row, and only rare values
are counted in separate rows. The choice of frequent values affects performance only, not the results.
"""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

FrequentValues = Mapping[str, Iterable[str]]

# Sort key that puts the mode first: count descending, then value ascending with nulls last.
_RANK_KEY_TEMPLATE = (
    "named_struct('rarity', -{count}, 'missing', {value} IS NULL, 'value', {value})"
)


@dataclass(frozen=True)
class ValueCounter:
    """Counts frequent (``usual``) and rare values of each field, and derives modes and distinct counts from them."""

    usual: FrequentValues

    def usual_counts(self, fields: Sequence[str]) -> list[Column]:
        """Return one count aggregate per frequent value of each field."""
        return [
            expr(f"count_if({field} = {literal}) AS {count_col}")
            for field in fields
            for literal, count_col in self._counters(field).items()
        ]

    def rare_cells(
        self, events: DataFrame, keys: Sequence[str], fields: Sequence[str]
    ) -> DataFrame:
        """Unpivot events into one row of keys, ``field`` and ``value`` per occurrence of a rare value, including null."""
        is_rare = {
            field: f"({field} IN ({_sql_list(self._counters(field))})) IS NOT TRUE"
            for field in fields
        }
        stack_args = ", ".join(
            f"'{field}', {field}, {condition}" for field, condition in is_rare.items()
        )
        unpivoted = events.filter(" OR ".join(is_rare.values())).selectExpr(
            *keys, f"stack({len(fields)}, {stack_args}) AS (field, value, is_rare)"
        )
        return unpivoted.filter("is_rare").drop("is_rare")

    def rare_counts(
        self, events: DataFrame, keys: Sequence[str], fields: Sequence[str]
    ) -> DataFrame:
        """Count the occurrences of each rare value per key and field, in an ``events`` column."""
        return (
            self.rare_cells(events, keys, fields)
            .groupBy(*keys, "field", "value")
            .agg(expr("count(*) AS events"))
        )

    def commonest(self, field: str) -> Column:
        """Return the key's mode from the joined counts. Null counts as a value; ties go to the lowest string."""
        rank_keys = (
            _RANK_KEY_TEMPLATE.format(count=count_col, value=literal)
            for literal, count_col in self._counters(field).items()
        )
        return expr(f"least(best_rare_{field}, {_sql_list(rank_keys)}).value")

    def distinct_count(self, field: str) -> Column:
        """Return the key's number of distinct non-null values from the joined counts."""
        presence_flags = (
            f"least({count_col}, 1)" for count_col in self._counters(field).values()
        )
        return expr(" + ".join([f"zeroifnull(distinct_rare_{field})", *presence_flags]))

    def _counters(self, field: str) -> dict[str, str]:
        """Map each frequent value, as an escaped SQL literal, to the name of its counter column."""
        escaped = (
            value.replace("\\", "\\\\").replace("'", "\\'")
            for value in self.usual.get(field, ())
        )
        return {f"'{value}'": f"{field}_{i}" for i, value in enumerate(escaped)}


def summarise_rare_values(
    counts: DataFrame, keys: Sequence[str], fields: Sequence[str], only: str = "true"
) -> DataFrame:
    """Aggregate rare value counts to one row per key, to be joined to the frequent value counts.

    Args:
        only: SQL predicate that selects the values included in the distinct counts.
    """
    rank_key = _RANK_KEY_TEMPLATE.format(count="events", value="value")
    filtered_value = f"IF({only}, value, NULL)"
    return counts.groupBy(*keys).agg(
        *(
            expr(f"min({rank_key}) FILTER (WHERE field = '{name}') AS best_rare_{name}")
            for name in fields
        ),
        *(
            expr(
                f"count({filtered_value}) FILTER (WHERE field = '{name}') AS distinct_rare_{name}"
            )
            for name in fields
        ),
    )


def _sql_list(items: Iterable[str]) -> str:
    return ", ".join(items) or "NULL"
