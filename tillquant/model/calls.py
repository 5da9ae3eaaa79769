"""Parse and score requests: rows of ``call_id`` and a JSON ``body`` like ``{"inputs": [{"total_events": 48, ...}]}``."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    expr,
    from_json,
    json_object_keys,
    lit,
    regexp_replace,
    struct,
    try_validate_utf8,
    when,
)

from tillquant.functions.evaluation import with_column_evaluated_once
from tillquant.functions.statistics import share
from tillquant.model.classifier import PurchaseModel
from tillquant.model.encoding import (
    CATEGORICAL_FEATURES,
    NUMERIC_FEATURES,
    FeatureEncoding,
    unpivot_categories,
)
from tillquant.sources.messages import with_parsed_json
from tillquant.sources.storage import checkpoint_dataframe

_DECIMAL_NUMBER = r"\A~?[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\z"
_JSON_STRING = r'"((?:[^"\\]++|\\.)*+)"'


def parse_inputs(calls: DataFrame) -> DataFrame:
    """Return one row per input with ``call_id``, ``input_index``, ``is_object``, ``valid`` and the feature columns.

    A numeric feature may be a number or a quoted number, and defaults to 0 if absent. Any other value, including null,
    makes the input invalid. Inputs that are not JSON objects are also invalid. Non-string categorical values become
    null. For duplicate keys, the last value is used. A call without a parseable list of inputs produces a single row
    with a null ``input_index``.
    """
    # VARIANT rejects duplicate keys, and values parsed as strings lose their quotes. Prefix every JSON string, keys
    # included, with a tilde so that it can be distinguished from a stringified number or object after parsing.
    prefixed = with_column_evaluated_once(
        calls, "body", regexp_replace(try_validate_utf8("body"), _JSON_STRING, '"~$1"')
    )
    bodies = with_parsed_json(prefixed, "parsed", "body", {"~inputs": "array<string>"})
    inputs = bodies.selectExpr(
        "call_id", "posexplode_outer(parsed.`~inputs`) AS (input_index, input)"
    )

    schema = ", ".join(
        f"`~{name}` string" for name in (*NUMERIC_FEATURES, *CATEGORICAL_FEATURES)
    )
    parsed = struct(
        from_json("input", schema).alias("fields"),
        json_object_keys("input").alias("keys"),
    )
    objects = with_column_evaluated_once(
        inputs, "object", when(col("input").startswith("{"), parsed)
    )
    values_sql = ", ".join(f"object.fields.`~{name}`" for name in NUMERIC_FEATURES)
    keys_sql = ", ".join(f"'~{name}'" for name in NUMERIC_FEATURES)
    cast_sql = f"""CASE WHEN value RLIKE r'{_DECIMAL_NUMBER}' THEN TRY_CAST(replace(value, '~') AS DOUBLE)
                      WHEN NOT array_contains(object.keys, key) THEN 0D END"""
    numeric_values = expr(
        f"zip_with(array({values_sql}), array({keys_sql}), (value, key) -> {cast_sql})"
    )
    return with_column_evaluated_once(objects, "numbers", numeric_values).selectExpr(
        "call_id",
        "input_index",
        "object IS NOT NULL AS is_object",
        "object IS NOT NULL AND forall(numbers, value -> (abs(value) < DOUBLE('inf')) IS TRUE) AS valid",
        *(f"numbers[{i}] AS {name}" for i, name in enumerate(NUMERIC_FEATURES)),
        *(
            f"IF(startswith(object.fields.`~{name}`, '~'), substr(object.fields.`~{name}`, 2), NULL) AS {name}"
            for name in CATEGORICAL_FEATURES
        ),
    )


def align_inputs(calls: DataFrame, encoding: FeatureEncoding) -> DataFrame:
    """Return each input's ``features`` in the model's feature order, or null if the input is not ``valid``."""
    inputs = parse_inputs(calls).filter("input_index IS NOT NULL")
    features = when(col("valid"), encoding.features(inputs))
    return inputs.select("call_id", "input_index", "valid", features.alias("features"))


def score_inputs(calls: DataFrame, model: PurchaseModel) -> DataFrame:
    """Return each input's ``prediction`` and ``probability``, or nulls if the input is not ``valid``."""
    return model.score(
        parse_inputs(calls).filter("input_index IS NOT NULL")
    ).selectExpr(
        "call_id",
        "input_index",
        "valid",
        "IF(valid, prediction, NULL) AS prediction",
        "IF(valid, probability, NULL) AS probability",
    )


def answer_calls(calls: DataFrame, model: PurchaseModel) -> DataFrame:
    """Return one response per call, with results in input order. Calls with no or invalid inputs are ``rejected``."""
    responses = (
        model.score(parse_inputs(calls))
        .groupBy("call_id")
        .agg(
            expr("bool_and(valid) AS accepted"),
            expr("count(input_index) AS inputs"),
            expr(
                "sort_array(collect_list(struct(input_index, prediction, probability))) AS results"
            ),
        )
    )
    return responses.selectExpr(
        "call_id",
        "IF(accepted, 'ok', 'rejected') AS status",
        "INT(inputs) AS input_count",
        "IF(accepted, results.prediction, NULL) AS predictions",
        "IF(accepted, results.probability, NULL) AS probabilities",
    )


def level_drift(calls: DataFrame, users: DataFrame) -> DataFrame:
    """Compare the frequency of each categorical level between the training users and the request inputs.

    Levels absent from the training data are flagged as ``unseen``. The model silently treats them as the first level.
    """
    inputs = parse_inputs(calls).filter("is_object")
    combined = unpivot_categories(
        users.withColumn("trained", lit(True)), "trained"
    ).unionByName(
        unpivot_categories(inputs.withColumn("trained", lit(False)), "trained")
    )
    counts = checkpoint_dataframe(
        combined.groupBy("feature", "level").agg(
            expr("count_if(trained) AS training_users"),
            expr("count_if(NOT trained) AS request_inputs"),
        )
    )
    totals = counts.groupBy("feature").agg(
        expr("sum(training_users) AS all_users"),
        expr("sum(request_inputs) AS all_inputs"),
    )
    # Safe to broadcast: one row per categorical feature.
    return counts.join(broadcast(totals), "feature").select(
        *counts.columns,
        share(col("training_users"), col("all_users")).alias("training_share"),
        share(col("request_inputs"), col("all_inputs")).alias("request_share"),
        expr("training_users = 0 AS unseen"),
    )
