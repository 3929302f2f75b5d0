"""Strict JSON decoding with an explicit schema."""

from __future__ import annotations

import uuid

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    explode,
    from_json,
    get,
    lit,
    nullif,
    schema_of_variant,
    transform,
    when,
)

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
# The sentinel value is random so that producers cannot forge it in a payload.
_END_FIELD = "end_of_payload"
_END_VALUE = uuid.uuid4().hex


def decode_json(payload: Column | str, schema: str) -> Column:
    """Parse the payload, returning null unless it is exactly one JSON value matching ``schema``.

    The schema must be a struct or an array of structs. ``from_json`` ignores trailing text and accepts an object as
    a single-element array, so the payload is wrapped in an array with a trailing sentinel and accepted only if the
    second parsed element is that sentinel. The result is a single-row generator expression, which prevents downstream
    filters from reparsing the JSON for each field they reference.
    """
    is_array = schema.startswith("array")
    sentinel = f'{{"{_END_FIELD}":"{_END_VALUE}"}}'
    element_schema = schema.replace("struct<", f"struct<{_END_FIELD}: string, ", 1)
    wrapped_json = concat(
        lit("["), payload, lit(f",[{sentinel}]]" if is_array else f",{sentinel}]")
    )

    def unwrap_payload(elements: Column) -> Column:
        parsed_sentinel = get(get(elements, 1), 0) if is_array else get(elements, 1)
        return when(parsed_sentinel[_END_FIELD] == _END_VALUE, get(elements, 0))

    return explode(
        transform(
            array(
                from_json(
                    wrapped_json, f"array<{element_schema}>", _STRICT_JSON_OPTIONS
                )
            ),
            unwrap_payload,
        )
    )


def extract_json_string(field: Column) -> Column:
    """Extract a non-empty JSON string from a ``variant`` field, returning null for any other value or type."""
    text = when(schema_of_variant(field) == "STRING", field.try_cast("string"))
    return nullif(text, lit(""))
