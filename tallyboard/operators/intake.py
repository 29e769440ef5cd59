"""Validate untyped entries against a declared schema.

An entry stores its values as strings, by position, in one array column. The rules for casting them
are defined in :mod:`tallyboard.functions.parsing`. All operations are row-wise, need no shuffle,
and work on both batch and streaming DataFrames.
"""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_size,
    from_json,
    get,
    lit,
    struct,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType

from tallyboard.functions.parsing import cast_string, is_castable

VALUES = "field_values"

WRONG_VALUE_COUNT = "value_count"
MISSING_VALUE = "missing"
BAD_TYPE = "bad_type"


def normalize_entries(raw_df: DataFrame, schema: StructType) -> DataFrame:
    """Normalize the input so that each row's values are in the array column :data:`VALUES`.

    The input may already have that array, store it as a JSON string (databases without an array
    type), or have one string column per field (CSV files).
    """
    if VALUES not in raw_df.columns:
        return raw_df.withColumn(VALUES, array(*schema.names)).drop(*schema.names)
    if isinstance(raw_df.schema[VALUES].dataType, StringType):
        return raw_df.withColumn(VALUES, from_json(VALUES, "array<string>"))
    return raw_df


def is_valid(schema: StructType) -> Column:
    """Return whether an entry passes the value count, required field and type checks."""
    error_conditions = [
        reason.isNotNull() for _, _, reason in _build_field_checks(schema)
    ]
    return _has_all_values(schema) & ~reduce(or_, error_conditions, lit(False))


def parse_fields(schema: StructType) -> list[Column]:
    """Cast the values of a valid entry to the columns of ``schema``."""
    return [
        cast_string(get(VALUES, index), field.dataType).alias(field.name)
        for index, field in enumerate(schema)
    ]


def faults(schema: StructType) -> Column:
    """Return an entry's errors as an array of (``column_name``, ``reason``, ``raw_value``).

    If the value count is wrong, individual fields cannot be validated, so that is the only error
    reported.
    """
    null_string = lit(None).cast("string")
    field_errors = [
        when(
            reason.isNotNull(), _build_error_struct(lit(field.name), reason, raw_value)
        )
        for field, raw_value, reason in _build_field_checks(schema)
    ]
    count_error = array(
        _build_error_struct(null_string, lit(WRONG_VALUE_COUNT), null_string)
    )
    return when(_has_all_values(schema), array_compact(array(*field_errors))).otherwise(
        count_error
    )


def _has_all_values(schema: StructType) -> Column:
    return array_size(VALUES).eqNullSafe(len(schema))


def _build_field_checks(schema: StructType) -> list[tuple[StructField, Column, Column]]:
    """Return each field that can be invalid with its raw value and error reason (null if valid)."""
    checks = []
    for index, field in enumerate(schema):
        if field.nullable and isinstance(field.dataType, StringType):
            continue
        raw_value = get(VALUES, index)
        null_check = when(raw_value.isNull(), None if field.nullable else MISSING_VALUE)
        checks.append(
            (
                field,
                raw_value,
                null_check.when(~is_castable(raw_value, field.dataType), BAD_TYPE),
            )
        )
    return checks


def _build_error_struct(name: Column, reason: Column, raw_value: Column) -> Column:
    return struct(
        name.alias("column_name"), reason.alias("reason"), raw_value.alias("raw_value")
    )
