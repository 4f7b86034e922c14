"""Column expressions for parsing CSV lines and inferring field types."""

from enum import IntEnum

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    FractionalType,
    IntegralType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

_INTEGER = r"[+-]?\d++"
_NUMBER = r"[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?|NaN"
_BOOLEAN = r"(?i:true|false)"
_DATE = r"\d{4}-\d\d-\d\d"
_TIMESTAMP = r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d"

_TYPE_PATTERNS = (
    (IntegralType, _INTEGER),
    (FractionalType, _NUMBER),
    (BooleanType, _BOOLEAN),
    (DateType, _DATE),
    ((TimestampType, TimestampNTZType), _TIMESTAMP),
)

_QUOTED_TEXT = r'[^"]*+(?:""[^"]*+)*+'
# Matches a field and its trailing comma. Captures the text inside well-formed quotes, or else all text up to the comma.
_FIELD = rf'"?((?<="){_QUOTED_TEXT}(?=",)|(?<!")[^,]*+)"?,'


class FieldKind(IntEnum):
    """The narrowest type that can represent a value.

    Up to `NAN`, each kind widens all lower ones. Integers that overflow bigint use their digit count as their kind.
    """

    INT = 1
    BIGINT = 2
    WIDEST_DECIMAL = 38
    DOUBLE = 39
    NAN = 40
    BOOLEAN = 41
    DATE = 42
    TIMESTAMP = 43
    TEXT = 44


def is_blank(line: Column) -> Column:
    """Check whether a line is empty or contains only spaces."""
    return F.trim(line) == ""


def split_fields(line: Column) -> Column:
    """Split a line into fields and strip their enclosing quotes. Use `field_value` to unescape each field."""
    quote_aware_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(_FIELD), 1
    )
    return F.when(line.contains('"'), quote_aware_fields).otherwise(
        F.split(line, ",", -1)
    )


def field_text(field: Column) -> Column:
    """Unescape doubled quotes in a split field."""
    return F.replace(field, F.lit('""'), F.lit('"'))


def field_value(field: Column) -> Column:
    """Return the unescaped text of a split field, or null if it is empty."""
    return F.when(field != "", field_text(field))


def _matches(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A(?:{pattern})\z")


def is_number(text: Column) -> Column:
    """Check whether the untrimmed `text` is a decimal number with an optional sign and exponent, or NaN."""
    return _matches(text, _NUMBER)


def matches_schema(line: Column, schema: StructType) -> Column:
    """Check that each field of a line is empty or matches the format of its column type. Stricter than a cast."""

    def build_field_pattern(data_type: DataType) -> str:
        for types, pattern in _TYPE_PATTERNS:
            if isinstance(data_type, types):
                return f'(?:{pattern}|"(?:{pattern})?")?'
        return rf'(?>"{_QUOTED_TEXT}"(?=,|\z)|[^,]*+)'

    return _matches(
        line, ",".join(build_field_pattern(field.dataType) for field in schema)
    )


def infer_kind(text: Column) -> Column:
    """Infer a field's `FieldKind`. Return null for a null or empty field."""
    n_bytes = F.octet_length(text)
    is_valid_timestamp = text.try_cast(TimestampNTZType()).isNotNull()
    return (
        F.when(text.isNull() | (n_bytes == 0), None)
        .when(_matches(text, _INTEGER), _infer_integer_kind(text))
        .when(text == "NaN", FieldKind.NAN.value)
        .when(is_number(text), FieldKind.DOUBLE.value)
        .when((n_bytes <= 5) & _matches(text, _BOOLEAN), FieldKind.BOOLEAN.value)
        .when(
            (n_bytes == 10) & _matches(text, _DATE) & is_valid_timestamp,
            FieldKind.DATE.value,
        )
        .when(
            (n_bytes == 19) & _matches(text, _TIMESTAMP) & is_valid_timestamp,
            FieldKind.TIMESTAMP.value,
        )
        .otherwise(FieldKind.TEXT.value)
    )


def _infer_integer_kind(text: Column) -> Column:
    # Check ranges in a type wide enough to avoid overflow, because a failing try_cast throws internally.
    n_digits = F.length(F.ltrim(text, F.lit("+-0")))
    fits_int = text.try_cast("bigint").between(-(2**31), 2**31 - 1)
    return (
        F.when(F.octet_length(text) <= 9, FieldKind.INT.value)
        .when(
            n_digits <= 18,
            F.when(fits_int, FieldKind.INT.value).otherwise(FieldKind.BIGINT.value),
        )
        .when(n_digits > FieldKind.WIDEST_DECIMAL.value, FieldKind.DOUBLE.value)
        .when(
            text.try_cast("decimal(38,0)").between(-(2**63), 2**63 - 1),
            FieldKind.BIGINT.value,
        )
        .otherwise(n_digits)
    )


def infer_common_type(kind: Column) -> Column:
    """Aggregate a column's field kinds into the name of their narrowest common SQL type."""
    min_kind, max_kind = F.min(kind), F.max(kind)
    return (
        F.when(max_kind == FieldKind.INT.value, "int")
        .when(max_kind == FieldKind.BIGINT.value, "bigint")
        .when(
            max_kind <= FieldKind.WIDEST_DECIMAL.value,
            F.format_string("decimal(%d,0)", max_kind),
        )
        .when(max_kind <= FieldKind.NAN.value, "double")
        .when(min_kind != max_kind, "string")
        .when(max_kind == FieldKind.BOOLEAN.value, "boolean")
        .when(max_kind == FieldKind.DATE.value, "date")
        .when(max_kind == FieldKind.TIMESTAMP.value, "timestamp")
        .otherwise("string")
    )
