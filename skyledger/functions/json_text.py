"""Strict JSON parsing that never raises on malformed input."""

from pyspark.sql import Column
from pyspark.sql import functions as F

STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "faulty",
}


def utf8_text(payload: Column) -> Column:
    """Decode bytes as UTF-8, or return null if they are invalid."""
    return F.try_validate_utf8(payload.cast("string"))


def _wrap_with_sentinel(text: Column) -> Column:
    """Wrap the text in a JSON object that ends with a sentinel field.

    Spark stops parsing after the first JSON value and would accept any trailing content. The
    sentinel is only reached if the text starts with a complete value, which may be of any type.
    """
    return F.concat(F.lit('{"document":'), text, F.lit(',"complete":true}'))


def _parses_to_sentinel(text: Column) -> Column:
    return F.from_json(_wrap_with_sentinel(text), "complete boolean", STRICT_JSON)[
        "complete"
    ].isNotNull()


def _has_no_trailing_content(text: Column) -> Column:
    """Return whether the text ends after its first JSON value.

    Trailing content could close the wrapper object or add keys to it, but nothing that is valid
    after a value in an object is also valid in an array. Typical flat messages skip this second
    parse: an object cannot end before its first closing brace, which is their last byte.
    """
    is_flat = text.startswith("{") & (F.instr(text, "}") == F.length(text))
    return is_flat | F.json_array_length(
        F.concat(F.lit("["), text, F.lit("]"))
    ).eqNullSafe(1)


def is_json(text: Column) -> Column:
    """Return whether the text is exactly one JSON value: an object, array, scalar or `null`."""
    return _parses_to_sentinel(text) & _has_no_trailing_content(text)


def json_decimal(text: Column, field: str, decimal_type: str) -> Column:
    """Parse a numeric JSON field as `decimal_type`, rounding from its original digits."""
    return F.from_json(text, f"`{field}` {decimal_type}")[field]


def read_json(text: Column, fields: str) -> Column:
    """Return a generator expression that parses text against `fields` and adds three columns.

    - `document`: the fields, or null if the text is not a JSON object. A field of the wrong type
      is null and leaves the others intact.
    - `is_json`: whether the text is valid JSON of any type.
    - `fits_schema`: whether no declared field had the wrong type.

    Using a generator parses each row once, whereas Catalyst inlines a plain expression into every
    filter that depends on it. Only rows that do not match the schema are parsed a second time.
    """
    schema = f"document struct<{fields}>, complete boolean, faulty string"

    def build_result(wrapper: Column, is_single_value: Column) -> Column:
        fits_schema = wrapper["complete"].isNotNull() & wrapper["faulty"].isNull()
        is_valid = (fits_schema | _parses_to_sentinel(text)) & is_single_value
        return F.struct(
            F.when(is_valid, wrapper["document"]).alias("document"),
            is_valid.alias("is_json"),
            (fits_schema & is_single_value).alias("fits_schema"),
        )

    parsed = F.from_json(_wrap_with_sentinel(text), schema, STRICT_JSON)
    return F.inline_outer(
        F.zip_with(
            F.array(parsed), F.array(_has_no_trailing_content(text)), build_result
        )
    )


def json_number(value: Column) -> Column:
    """Cast a variant to double if it is a JSON number. Strings such as `"3.5"` return null."""
    is_string_or_boolean = F.schema_of_variant(value).isin("STRING", "BOOLEAN")
    return F.when(~is_string_or_boolean, value.try_cast("double"))


def is_missing(value: Column) -> Column:
    """Return whether a variant is SQL null or JSON `null`."""
    return value.isNull() | F.is_variant_null(value)
