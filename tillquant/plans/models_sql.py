"""DuckDB reference SQL for the model queries that do not require a trained model."""

from tillquant.model.encoding import CATEGORICAL_FEATURES, NUMERIC_FEATURES
from tillquant.plans.shoppers_sql import USER_FEATURES

KNOWN_USERS = f"SELECT * FROM ({USER_FEATURES}) WHERE user_id IS NOT NULL"

_INPUTS = """
    SELECT call_id, (generate_subscripts(inputs, 1) - 1)::INT AS input_index, unnest(inputs) AS input
    FROM (
        SELECT call_id, CASE WHEN TRY(json_type(body, '$.inputs')) = 'ARRAY' THEN json_extract(body, '$.inputs[*]') END
                        AS inputs
        FROM scoring_requests
    )"""

_BASE_CTES = f"WITH users AS MATERIALIZED ({KNOWN_USERS}), inputs AS ({_INPUTS})"


def _category_sql(name: str) -> str:
    return f"CASE WHEN json_type(input, '$.{name}') = 'VARCHAR' THEN json_extract_string(input, '$.{name}') END"


def _number(name: str) -> str:
    return f"IF(json_exists(input, '$.{name}'), TRY_CAST(json_extract_string(input, '$.{name}') AS DOUBLE), 0)"


_LEVELS = ", ".join(
    f"(SELECT coalesce(list(DISTINCT {name} ORDER BY {name})[2:], []) FROM users WHERE {name} IS NOT NULL) AS {name}s"
    for name in CATEGORICAL_FEATURES
)
_ONE_HOT_ARRAY = " || ".join(
    f"list_transform({name}s, lambda level: (level IS NOT DISTINCT FROM {name})::DOUBLE)"
    for name in CATEGORICAL_FEATURES
)
_ACTIVE_INDICATORS = " || ".join(
    f"IF(list_contains({name}s, {name}), ['{name}_' || {name}], [])"
    for name in CATEGORICAL_FEATURES
)

DESIGN_MATRIX = f"""{_BASE_CTES}
SELECT user_id, did_purchase AS label, [{", ".join(NUMERIC_FEATURES)}]::DOUBLE[] || {_ONE_HOT_ARRAY} AS features,
       {_ACTIVE_INDICATORS} AS active_indicators
FROM (SELECT *, {_LEVELS} FROM users)
"""

ALIGN_SCORING_INPUTS = f"""{_BASE_CTES},
parsed AS (
    SELECT *, [{", ".join(map(_number, NUMERIC_FEATURES))}] AS numbers, {_LEVELS},
           {", ".join(f"{_category_sql(name)} AS {name}" for name in CATEGORICAL_FEATURES)}
    FROM inputs
)
SELECT call_id, input_index,
       json_type(input) = 'OBJECT' AND len(list_filter(numbers, lambda x: isfinite(x))) = len(numbers) AS valid,
       CASE WHEN valid THEN numbers || {_ONE_HOT_ARRAY} END AS features
FROM parsed
"""

LABEL_BALANCE_BY_LEVEL = _BASE_CTES + " UNION ALL ".join(
    f"""
    SELECT '{feature}' AS feature, {level} AS level, count(*) AS users, sum(did_purchase)::BIGINT AS buyers,
           buyers / count(*) AS buyer_share
    FROM users GROUP BY 2"""
    for feature, level in [
        *zip(CATEGORICAL_FEATURES, CATEGORICAL_FEATURES),
        ("all", "NULL::TEXT"),
    ]
)

REQUEST_LEVEL_DRIFT = _BASE_CTES + " UNION ALL ".join(f"""
    SELECT '{name}' AS feature, *, training_users / greatest(sum(training_users) OVER (), 1) AS training_share,
           request_inputs / greatest(sum(request_inputs) OVER (), 1) AS request_share, training_users = 0 AS unseen
    FROM (
        SELECT level, count(*) FILTER (trained) AS training_users, count(*) FILTER (NOT trained) AS request_inputs
        FROM (
            SELECT {name} AS level, true AS trained FROM users
            UNION ALL SELECT {_category_sql(name)}, false FROM inputs WHERE json_type(input) = 'OBJECT'
        ) GROUP BY level
    )""" for name in CATEGORICAL_FEATURES)
