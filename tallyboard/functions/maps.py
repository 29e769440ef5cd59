"""Conversions that make map columns comparable and storable.

Spark cannot group or join on map columns, and relational databases have no map type.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    map_entries,
    map_from_entries,
    sort_array,
    struct,
    to_json,
    transform,
    when,
)
from pyspark.sql.types import ArrayType, DataType, MapType, StructType


def map_as_json(map_col: Column) -> Column:
    """Serialize a map of scalars to compact JSON with keys in code point order. Null stays null."""
    return to_json(map_from_entries(sort_array(map_entries(map_col))))


def comparable(value: Column, kind: DataType) -> Column:
    """Recursively convert maps to sorted entry arrays so Spark can group and join on ``value``."""
    if isinstance(kind, MapType):
        return sort_array(comparable(map_entries(value), _entries_type(kind)))
    return _transform_nested(value, kind, comparable)


def from_comparable(value: Column, kind: DataType) -> Column:
    """Invert :func:`comparable` for a column whose original type was ``kind``."""
    if isinstance(kind, MapType):
        return map_from_entries(from_comparable(value, _entries_type(kind)))
    return _transform_nested(value, kind, from_comparable)


def is_nested(kind: DataType) -> bool:
    """Return whether ``kind`` is a map, array or struct type."""
    return isinstance(kind, MapType | ArrayType | StructType)


def storable(value: Column, kind: DataType) -> Column:
    """Convert ``value`` to a type that any relational database can store.

    Nested values are serialized to compact JSON, with map keys in code point order and null values
    preserved.
    """
    return (
        to_json(from_comparable(comparable(value, kind), kind))
        if is_nested(kind)
        else value
    )


def _entries_type(kind: MapType) -> ArrayType:
    return ArrayType(StructType().add("key", kind.keyType).add("value", kind.valueType))


def _contains_map(kind: DataType) -> bool:
    if isinstance(kind, StructType):
        return any(_contains_map(field.dataType) for field in kind)
    if isinstance(kind, ArrayType):
        return _contains_map(kind.elementType)
    return isinstance(kind, MapType)


def _transform_nested(
    value: Column, kind: DataType, convert: Callable[[Column, DataType], Column]
) -> Column:
    """Apply ``convert`` to each array element or struct field if the type contains a map."""
    if not _contains_map(kind):
        return value
    if isinstance(kind, ArrayType):
        return transform(value, lambda element: convert(element, kind.elementType))
    fields = [
        convert(value[field.name], field.dataType).alias(field.name) for field in kind
    ]
    return when(value.isNotNull(), struct(*fields))
