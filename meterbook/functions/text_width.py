"""Compute the length of a row of any schema when serialized as one line of text.

Columns are serialized as compact JSON, with nulls as empty strings, then joined with commas and
terminated by a newline. The warehouse service's null placeholder is removed from the line, even
where it occurs in actual data. Lengths are measured in code points.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    MapType,
    NumericType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
    VariantType,
)

from meterbook.functions.columns import quoted_col

NULL_PLACEHOLDER = "undefined"

_UNQUOTED_TYPES = (NumericType, BooleanType)
_QUOTED_TYPES = (DateType, TimestampType, TimestampNTZType)
_NESTED_TYPES = (ArrayType, MapType, StructType, VariantType)

_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
}


def value_width(field: StructField) -> Column:
    """Return the serialized length of a column's value, or 0 for null."""
    return _text_width(_text(field))


def row_width(fields: Sequence[StructField]) -> Column:
    """Return the serialized length of a row with the given fields, including the newline."""
    return _text_width(F.concat_ws(",", *map(_text, fields))) + len("\n")


def _text_width(text: Column) -> Column:
    return F.length(F.replace(text, F.lit(NULL_PLACEHOLDER))).cast("bigint")


def _text(field: StructField) -> Column:
    value = quoted_col(field.name)
    if isinstance(field.dataType, _UNQUOTED_TYPES):
        text = value.cast("string")
    elif isinstance(field.dataType, _QUOTED_TYPES):
        text = F.concat(F.lit('"'), value.cast("string"), F.lit('"'))
    elif isinstance(field.dataType, _NESTED_TYPES):
        text = F.to_json(value, _JSON_OPTIONS)
    else:
        # to_json does not accept scalars, so wrap the value in an array and strip the brackets.
        json_array = F.to_json(F.when(value.isNotNull(), F.array(value)))
        text = F.btrim(json_array, F.lit("[]"))
    return F.coalesce(text, F.lit(""))
