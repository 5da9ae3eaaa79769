"""Column expressions over arrays of spans, which are structs with a 0-based ``start`` and an exclusive ``end``."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_prepend,
    floor,
    get,
    greatest,
    lit,
    log2,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. In array functions Spark re-evaluates it at every reference."""
    return transform(F.array(value), lambda bound: body(bound))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the inclusive prefix scan of an array under an associative operation.

    Each pass doubles the stride. This takes O(n log n) steps, whereas appending to an array would take O(n^2).
    """

    def scan_step(acc: Column, exponent: Column) -> Column:
        stride = F.pow(2, exponent).cast("int")
        return transform(
            acc, lambda x, i: when(i < stride, x).otherwise(combine(acc[i - stride], x))
        )

    return let(
        values,
        lambda array: aggregate(_doubling_steps(F.size(array)), array, scan_step),
    )


def span(start: Column, end: Column) -> Column:
    return struct(start.alias("start"), end.alias("end"))


def merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans and return them in sorted order."""

    def build_merged_spans(sorted_spans: Column, running_max_end: Column) -> Column:
        last_index = F.size(sorted_spans) - 1
        first_spans = F.filter(
            sorted_spans,
            lambda s, i: (i == 0) | (s["start"] > get(running_max_end, i - 1)),
        )
        ends = F.filter(
            running_max_end,
            lambda end, i: (i == last_index)
            | (get(sorted_spans, i + 1)["start"] > end),
        )
        return zip_with(first_spans["start"], ends, span)

    def merge_sorted(sorted_spans: Column) -> Column:
        return let(
            prefix_scan(sorted_spans["end"], greatest),
            lambda running_max_end: build_merged_spans(sorted_spans, running_max_end),
        )

    return let(
        sort_array(transform(spans, lambda s: span(s["start"], s["end"]))), merge_sorted
    )


def covered_length(spans: Column) -> Column:
    """Return the total length of non-overlapping spans."""
    return aggregate(
        spans, lit(0).cast("long"), lambda acc, s: acc + s["end"] - s["start"]
    )


def span_gaps(spans: Column, length: Column) -> Column:
    """Return the gaps before, between and after sorted, disjoint spans in ``[0, length)``. Some may be empty."""
    return zip_with(
        array_prepend(spans["end"], 0), array_append(spans["start"], length), span
    )


def _doubling_steps(size: Column) -> Column:
    return sequence(lit(0), floor(log2(greatest(size, lit(1)))).cast("int"))
