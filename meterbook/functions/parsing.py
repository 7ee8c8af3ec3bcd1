"""Strict text parsers that return null for malformed input Spark's lenient parsers would accept."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

DATE_PATTERN = "[0-9]{4}-[0-9]{2}-[0-9]{2}"
TIMESTAMP_PATTERN = f"{DATE_PATTERN} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}"

# A quoted or unquoted CSV field. Possessive quantifiers avoid a stack overflow on long fields.
_CSV_FIELD_PATTERN = '"(?:[^"]++|"")*+"|[^",]*+'

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def full_match_or_null(text: Column, pattern: str) -> Column:
    """Return ``text`` if it fully matches ``pattern``, otherwise null."""
    return F.when(text.rlike(rf"\A(?:{pattern})\z"), text)


def parse_strict_date(text: Column, pattern: str = DATE_PATTERN) -> Column:
    """Parse a valid date (year 1 or later) that fully matches the regex ``pattern``."""
    return full_match_or_null(text, f"(?!0000){pattern}").try_cast("date")


def parse_strict_timestamp(text: Column) -> Column:
    """Parse a valid timezone-naive timestamp formatted exactly as ``yyyy-MM-dd HH:mm:ss``."""
    return full_match_or_null(text, f"(?!0000){TIMESTAMP_PATTERN}").try_cast(
        "timestamp_ntz"
    )


def split_csv_fields(line: Column) -> Column:
    """Split a CSV record into fields, preserving quotes; null if the quoting is malformed."""
    fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(rf"\G({_CSV_FIELD_PATTERN}),")
    )
    return F.when(F.array_join(fields, ",") == line, fields)


def csv_value(field: Column) -> Column:
    """Unquote and unescape a field returned by ``split_csv_fields``."""
    unquoted = F.substr(field, F.lit(2), F.length(field) - 2)
    return F.when(
        field.startswith('"'), F.replace(unquoted, F.lit('""'), F.lit('"'))
    ).otherwise(field)


def parse_json_object(text: Column, field_names: Sequence[str] | None = None) -> Column:
    """Parse ``text`` into variant fields; null unless it is exactly one well-formed JSON object.

    Returns a struct if ``field_names`` is given, otherwise a map of all fields in source order,
    including duplicate keys.

    ``from_json`` ignores anything after the first value. To detect trailing content, the text is
    wrapped in an array whose second element is a sentinel containing a checksum of the text. The
    parser only finds that sentinel in second position if nothing follows the object.
    """
    if field_names is None:
        element_schema = "map<string, variant>"
    else:
        element_schema = f"struct<{', '.join(f'{name}: variant' for name in (*field_names, 'seal'))}>"
    checksum = F.xxhash64(text)
    wrapped_json = F.concat(
        F.lit("["), text, F.lit(',{"seal":'), checksum.cast("string"), F.lit("}]")
    )
    parsed = F.from_json(wrapped_json, f"array<{element_schema}>", _STRICT_JSON_OPTIONS)
    return F.when(
        F.get(parsed, 1)["seal"].try_cast("bigint") == checksum, F.get(parsed, 0)
    )


def extract_json_string(value: Column) -> Column:
    """Return a variant's value if it is a JSON string, otherwise null."""
    return F.when(F.schema_of_variant(value) == "STRING", value.cast("string"))


def is_json_number(value: Column) -> Column:
    return F.coalesce(
        F.schema_of_variant(value).rlike("^(BIGINT|DECIMAL|DOUBLE)"), F.lit(False)
    )


def is_json_null_or_missing(text: Column, field_name: str) -> Column:
    """Check whether a field is missing or JSON ``null``, regardless of the object's other fields."""
    return F.get_json_object(text, f"$.{field_name}").isNull()
