"""Strict parsing of strings into typed values.

Spark's casts are lenient: they trim whitespace and accept ``2023-8-3`` as a date, ``Y`` as true and
``NaN`` as a number. Input must therefore fully match a type-specific pattern first. These
expressions never raise on malformed input, regardless of whether ANSI mode is enabled.
"""

from pyspark.sql import Column
from pyspark.sql.functions import from_json, lit, try_parse_json, when
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from tallyboard.functions.times import DAY_PATTERN

_INTEGER = "-?[0-9]+"
_DECIMAL = r"-?[0-9]+(?:\.[0-9]+)?"
_DATE = f"(?!0000){DAY_PATTERN}"
_TIMESTAMP = _DATE + " [0-9]{2}:[0-9]{2}:[0-9]{2}"

# Match a flat JSON object with string or null values. Unpaired surrogates are rejected because they
# cannot be encoded as UTF-8. Possessive quantifiers keep matching linear in the input length.
_SPACE = r"[ \t\r\n]*+"
_CODE_POINT = (
    r"\\u(?![dD][89a-fA-F])\p{XDigit}{4}"
    r"|\\u[dD][89abAB]\p{XDigit}{2}\\u[dD][c-fC-F]\p{XDigit}{2}"
)
_JSON_STRING = rf'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|{_CODE_POINT})*+"'
_JSON_MEMBER = f"{_JSON_STRING}{_SPACE}:{_SPACE}(?:{_JSON_STRING}|null){_SPACE}"
_JSON_OBJECT = (
    rf"{_SPACE}\{{{_SPACE}(?:{_JSON_MEMBER}(?:,{_SPACE}{_JSON_MEMBER})*+)?+\}}{_SPACE}"
)


def is_castable(text: Column, data_type: DataType) -> Column:
    """Return whether non-null ``text`` is a valid ``data_type`` value without trimming."""
    match data_type:
        case StringType():
            return lit(True)
        case BooleanType():
            return text.isin("true", "false")
        case DoubleType():
            return _full_match(text, _DECIMAL)
        case IntegerType() | LongType():
            return (
                _full_match(text, _INTEGER) & cast_string(text, data_type).isNotNull()
            )
        case DateType():
            return _full_match(text, _DATE) & cast_string(text, data_type).isNotNull()
        case TimestampNTZType() | TimestampType():
            return (
                _full_match(text, _TIMESTAMP) & cast_string(text, data_type).isNotNull()
            )
        case MapType(keyType=StringType(), valueType=StringType()):
            # Unlike from_json, try_parse_json rejects objects with duplicate keys.
            return _full_match(text, _JSON_OBJECT) & try_parse_json(text).isNotNull()
    raise TypeError(f"text cannot be checked against {data_type.simpleString()}")


def cast_string(text: Column, data_type: DataType) -> Column:
    """Cast ``text`` to ``data_type``, assuming it passes :func:`is_castable`."""
    if isinstance(data_type, StringType):
        return text
    return (
        from_json(text, data_type)
        if isinstance(data_type, MapType)
        else text.try_cast(data_type)
    )


def parse_date_strict(text: Column) -> Column:
    """Parse a date in exact ``yyyy-MM-dd`` format, returning null for anything else."""
    return when(_full_match(text, _DATE), text.try_cast("date"))


def _full_match(text: Column, pattern: str) -> Column:
    # Use \z because $ would also match before a trailing newline.
    return text.rlike(rf"\A(?:{pattern})\z")
