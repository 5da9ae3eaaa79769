"""Helpers to avoid re-evaluating expensive expressions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode


def with_column_evaluated_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column that is evaluated once per row.

    Catalyst inlines a plain expression into every downstream filter that references it, but never inlines a generator.
    """
    return df.withColumn(name, explode(array(expr)))
