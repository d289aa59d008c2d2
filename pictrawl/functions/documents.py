"""Strict JSON parsing with explicit schemas.

On its own, ``from_json`` ignores trailing content after the first value, returns partial results for truncated
documents and coerces numbers to strings. These functions require the entire input to be a single valid
JSON object, and use ``variant`` fields to check each value's actual type.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from pictrawl.functions.text import evaluate_once

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "malformed",
}


def _parse_if_single_value(text: Column, parse: Callable[[Column], Column]) -> Column:
    """Return ``parse(text)`` if the text is exactly one JSON value, otherwise null.

    The check appends a sentinel key. The key is the text's own hash, so the input cannot forge it.
    """

    def validate_and_parse(raw: Column) -> Column:
        sentinel_key = F.xxhash64(raw).cast("string")
        wrapped = F.concat(
            F.lit('{"text":'), raw, F.lit(',"'), sentinel_key, F.lit('":0}')
        )
        return F.when(
            F.json_object_keys(wrapped) == F.array(F.lit("text"), sentinel_key),
            parse(raw),
        )

    return evaluate_once(text, validate_and_parse)


def _parse_first_object(text: Column, schema: str) -> Column:
    """Parse the first JSON value as ``schema`` plus a ``malformed`` field. Return null unless it fully conforms."""
    document = F.from_json(
        text, f"{schema.removesuffix('>')}, malformed: string>", _STRICT_JSON_OPTIONS
    )
    return evaluate_once(
        document, lambda parsed: F.when(parsed["malformed"].isNull(), parsed)
    )


def _extract_array(text: Column, path: Sequence[str], element_type: str) -> Column:
    schema = f"array<{element_type}>"
    for key in reversed(path):
        schema = f"struct<`{key}`: {schema}>"
    value = _parse_first_object(text, schema)
    for key in path:
        value = value[key]
    return value


def json_object(text: Column, schema: str) -> Column:
    """Parse the text with a ``struct<...>`` schema. Return null unless it is exactly one conforming object."""
    return _parse_if_single_value(text, lambda raw: _parse_first_object(raw, schema))


def json_array(
    text: Column, path: Sequence[str], element_type: str = "variant"
) -> Column:
    """Return the array at ``path`` in a JSON object, or null if the JSON is invalid or has no such array."""
    return _parse_if_single_value(
        text, lambda raw: _extract_array(raw, path, element_type)
    )


def json_records(text: Column, path: Sequence[str], record_type: str) -> Column:
    """Like ``json_array``, but for an array of objects. All fields of a non-object entry read as null."""

    def parse_records(raw: Column) -> Column:
        return F.coalesce(
            _extract_array(raw, path, record_type),
            F.transform(
                _extract_array(raw, path, "variant"),
                lambda entry: entry.try_cast(record_type),
            ),
            # A variant cannot hold an object with duplicate keys, so fall back to parsing each entry's raw JSON.
            F.transform(
                _extract_array(raw, path, "string"),
                lambda entry: F.from_json(entry, record_type),
            ),
        )

    return _parse_if_single_value(text, parse_records)


def string_value(value: Column) -> Column:
    """Return the variant as a string if it is a JSON string, otherwise null."""
    return F.when(F.schema_of_variant(value) == "STRING", value.cast("string"))


def integer_value(value: Column) -> Column:
    """Return the variant as a long if it is a JSON integer literal, otherwise null."""
    return F.when(F.schema_of_variant(value) == "BIGINT", value.try_cast("long"))
