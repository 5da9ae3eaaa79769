"""Encode the user feature table as numeric feature vectors for the model."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.feature import OneHotEncoder, StringIndexerModel, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    col,
    concat,
    expr,
    from_json,
    lit,
    transform,
    when,
)

from tillquant.operators.features import LABEL, PRIMARY_FEATURES, USER_FEATURE_TYPES
from tillquant.operators.skew import collect_bounded

CATEGORICAL_FEATURES = tuple(PRIMARY_FEATURES.values())

# Exclude the purchase count because it would leak the label.
NUMERIC_FEATURES = tuple(
    name
    for name, dtype in USER_FEATURE_TYPES.items()
    if dtype != "string" and name not in ("purchase_count", LABEL)
)

# The model stores every level name, so they must all fit in memory on one machine.
MAX_LEVELS = 2_000_000

# MLlib trees do not accept nulls. A sentinel far below any real value lets a split isolate the missing values.
_MISSING_SENTINEL = -1e30


def filter_known_users(features: DataFrame) -> DataFrame:
    """Drop the feature row that aggregates events with a null ``user_id``."""
    return features.filter("user_id IS NOT NULL")


def unpivot_categories(df: DataFrame, *id_columns: str) -> DataFrame:
    """Unpivot the categorical features into ``feature`` and ``level`` columns, keeping ``id_columns``."""
    return df.unpivot(list(id_columns), list(CATEGORICAL_FEATURES), "feature", "level")


def label_balance(users: DataFrame) -> DataFrame:
    """Count users and buyers per level of each categorical feature, with overall totals under the feature ``all``."""
    with_overall = users.withColumn("all", lit(None).cast("string"))
    levels = with_overall.unpivot(
        LABEL, [*CATEGORICAL_FEATURES, "all"], "feature", "level"
    )
    counts = levels.groupBy("feature", "level").agg(
        expr("count(*) AS users"), expr(f"sum({LABEL}) AS buyers")
    )
    return counts.withColumn("buyer_share", expr("buyers / users"))


@dataclass(frozen=True)
class FeatureEncoding:
    """A fixed feature order: numeric columns, then one-hot encoded categories with the first level dropped.

    Levels are learned from the training data only. The first level, nulls and unseen levels all encode as zeros.
    """

    numeric: Sequence[str]
    levels: Mapping[str, Sequence[str]]

    @classmethod
    def fit(cls, users: DataFrame) -> FeatureEncoding:
        """Build an encoding from the distinct levels in ``users``, sorted by code point."""
        distinct_levels = (
            unpivot_categories(users).filter("level IS NOT NULL").distinct()
        )
        rows = collect_bounded(distinct_levels, MAX_LEVELS, "category levels")
        levels = {
            name: sorted(row.level for row in rows if row.feature == name)
            for name in CATEGORICAL_FEATURES
        }
        return cls(list(NUMERIC_FEATURES), levels)

    @property
    def indicator_names(self) -> list[str]:
        return [
            f"{column}_{level}"
            for column, levels in self.levels.items()
            for level in levels[1:]
        ]

    @property
    def feature_names(self) -> list[str]:
        return [*self.numeric, *self.indicator_names]

    def features(self, df: DataFrame) -> Column:
        """Return each row's features as an array of doubles. Numeric nulls stay null; missing columns default to 0."""
        input_columns = set(df.columns)
        numeric_sql = ", ".join(
            f"DOUBLE({name})" if name in input_columns else "0D"
            for name in self.numeric
        )
        indicators = (
            _one_hot_array(
                col(column) if column in input_columns else lit(None), levels[1:]
            )
            for column, levels in self.levels.items()
        )
        return concat(expr(f"array({numeric_sql})"), *indicators)

    def with_vector(self, df: DataFrame, output_column: str) -> DataFrame:
        """Add the features as an MLlib vector. Levels are indexed by lookup, and high cardinality makes it sparse."""
        input_columns = set(df.columns)
        numeric_exprs = {
            f"_number_{column}": expr(
                f"coalesce(DOUBLE({column}), {_MISSING_SENTINEL}D)"
                if column in input_columns
                else "0D"
            )
            for column in self.numeric
        }
        encoded = df.withColumns(numeric_exprs)
        feature_columns = list(numeric_exprs)
        for column, levels in self.levels.items():
            if len(levels) > 1:
                value = (
                    col(column) if column in input_columns else lit(None).cast("string")
                )
                encoded = _with_one_hot(encoded, f"_levels_{column}", value, levels[1:])
                feature_columns.append(f"_levels_{column}")
        assembled = VectorAssembler(
            inputCols=feature_columns, outputCol=output_column
        ).transform(encoded)
        return assembled.select(
            *df.columns,
            col(output_column).alias(
                output_column, metadata={"features": len(self.feature_names)}
            ),
        )

    def design_matrix(self, users: DataFrame) -> DataFrame:
        """Return each user's ``label``, ``features`` and the names of the active one-hot indicators."""
        active_indicators = (
            when(
                array_contains(_string_array_literal(levels[1:]), col(column)),
                concat(lit(f"{column}_"), column),
            )
            for column, levels in self.levels.items()
        )
        return users.select(
            "user_id",
            col(LABEL).alias("label"),
            self.features(users).alias("features"),
            array_compact(array(*active_indicators)).alias("active_indicators"),
        )


def _with_one_hot(
    df: DataFrame, output_column: str, value: Column, levels: Sequence[str]
) -> DataFrame:
    """Add a one-hot vector for ``value``. Values outside ``levels`` map to the last index, which is dropped."""
    indexer = StringIndexerModel.from_labels(
        list(levels), "_level", "_index", handleInvalid="keep"
    )
    # Providing the cardinality as metadata saves the encoder a pass over the data.
    metadata = {"ml_attr": {"type": "nominal", "num_vals": len(levels) + 1}}
    indexed = indexer.transform(df.withColumn("_level", value)).withMetadata(
        "_index", metadata
    )
    return (
        OneHotEncoder(inputCol="_index", outputCol=output_column)
        .fit(indexed)
        .transform(indexed)
        .drop("_level", "_index")
    )


def _one_hot_array(value: Column, levels: Sequence[str]) -> Column:
    return transform(
        _string_array_literal(levels),
        lambda level: level.eqNullSafe(value).cast("double"),
    )


def _string_array_literal(values: Sequence[str]) -> Column:
    """Build an array from a single literal, so that the query plan does not grow by one expression per value."""
    return from_json(lit(json.dumps(list(values))), "array<string>")
