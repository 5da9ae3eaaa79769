"""Serialize events to JSON messages and deserialize them."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, from_json, when

from tillquant.feeds import Feed
from tillquant.functions.evaluation import with_column_evaluated_once

POSITION_COLUMNS = ("msg_partition", "msg_offset", "msg_ts")

# Maps column names to JSON field names where the two differ.
_JSON_FIELD_NAMES = {"event_time": "timestamp"}

_CORRUPT_RECORD_COLUMN = "_damaged_text"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
}


def with_parsed_json(
    df: DataFrame, output_col: str, input_col: str, field_types: Mapping[str, str]
) -> DataFrame:
    """Parse ``input_col`` into the struct ``output_col``, which is null unless the input is one valid UTF-8 JSON object.

    A field whose JSON type does not match ``field_types`` is set to null without affecting the other fields.
    """
    json_text = f"STRING({input_col})"
    json_bytes = f"BINARY({input_col})"

    def parse(types: Mapping[str, str]) -> Column:
        schema = ", ".join(
            f"`{field}` {dtype}"
            for field, dtype in {**types, _CORRUPT_RECORD_COLUMN: "string"}.items()
        )
        return from_json(
            expr(f"try_validate_utf8({json_text})"), schema, _STRICT_JSON_OPTIONS
        )

    # Spark's parser does not distinguish syntax errors from type mismatches, and it ignores trailing content. Most
    # messages parse cleanly and have their only closing brace as the last byte. Only the rest need further validation.
    no_early_brace = f"NOT contains(STRING(substring({json_bytes}, 1, length({json_bytes}) - 1)), '}}')"
    is_fast_path = expr(
        f"{output_col}.{_CORRUPT_RECORD_COLUMN} IS NULL AND {no_early_brace}"
    )
    starts_with_object = parse(dict.fromkeys(field_types, "string"))[
        _CORRUPT_RECORD_COLUMN
    ].isNull()
    no_trailing_content = expr(
        f"json_array_length(concat('[', {json_text}, ',0]')) = 2"
    )
    validated = when(
        is_fast_path | (starts_with_object & no_trailing_content), col(output_col)
    )
    return with_column_evaluated_once(
        with_column_evaluated_once(df, output_col, parse(field_types)),
        output_col,
        validated,
    )


def decode_events(
    messages: DataFrame, feed: Feed, value: str = "msg_value"
) -> DataFrame:
    """Add a ``readable`` flag and the feed's typed columns to a batch or streaming DataFrame of messages.

    No rows are dropped. If a message is not exactly one valid JSON object, ``readable`` is false and all fields are
    null. Otherwise missing, mistyped or overflowing fields are null, extra fields are ignored, and strings are unchanged.
    """
    json_names = {
        column: _JSON_FIELD_NAMES.get(column, column) for column in feed.columns
    }

    def field_sql(column: str) -> str:
        parsed = f"_event.`{json_names[column]}`"
        return (
            f"IF(abs({parsed}) < DOUBLE('inf'), {parsed}, NULL)"
            if feed.types[column] == "double"
            else parsed
        )

    events = with_parsed_json(
        messages,
        "_event",
        value,
        {json_names[name]: dtype for name, dtype in feed.types.items()},
    )
    column_exprs = (f"{field_sql(column)} AS {column}" for column in feed.columns)
    return events.selectExpr(
        *messages.columns, "_event IS NOT NULL AS readable", *column_exprs
    )


def encode_events(
    events: DataFrame, feed: Feed, headers: Sequence[str] = ()
) -> DataFrame:
    """Serialize each event to ``msg_key`` (the feed's key) and ``msg_value`` (a JSON object with null fields omitted).

    Columns listed in ``headers`` are also passed through, so they can be read without parsing the payload.
    """
    fields = ", ".join(
        f"'{_JSON_FIELD_NAMES.get(column, column)}', {column}"
        for column in feed.columns
    )
    return events.selectExpr(
        f"BINARY({feed.key}) AS msg_key",
        f"BINARY(to_json(named_struct({fields}))) AS msg_value",
        *headers,
    )
