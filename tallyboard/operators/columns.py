"""Reshaping a table's columns to suit where it is going."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bool_or, col, concat_ws, from_json, when
from pyspark.sql.types import DataType, NullType, StringType, StructField, StructType

from tallyboard.functions.maps import comparable, is_nested, storable

COLLISION_SUFFIX = "_right"


def column(name: str) -> Column:
    """The column with exactly this name, which may hold dots or other odd characters."""
    return col("`" + name.replace("`", "``") + "`")


def convert_nested_columns(
    rows: DataFrame,
    convert: Callable[[Column, DataType], Column],
    schema: StructType | None = None,
) -> DataFrame:
    """Apply ``convert(value, type)`` to the nested columns of ``schema``, by default the rows'."""
    nested = [field for field in schema or rows.schema if is_nested(field.dataType)]
    return rows.withColumns(
        {f.name: convert(column(f.name), f.dataType) for f in nested}
    )


def serialize_nested_columns(rows: DataFrame) -> DataFrame:
    """Replace every map, array and struct column by its JSON text."""
    return convert_nested_columns(rows, storable)


def resolve_name_collisions(
    taken: Sequence[str], names: Sequence[str]
) -> dict[str, str]:
    """Map each name to itself, or to a suffixed form if it is taken in any case of letters."""
    clashing = {name.lower() for name in taken}
    used = clashing | {name.lower() for name in names}
    renamed = {}
    for name in names:
        new = name
        if name.lower() in clashing:
            while new.lower() in used:
                new += COLLISION_SUFFIX
            used.add(new.lower())
        renamed[name] = new
    return renamed


def align_to_schema(
    rows: DataFrame, schema: StructType, by_name: bool = False
) -> DataFrame:
    """Give ``rows`` the column names and types of ``schema``, as :func:`pair_columns` pairs them.

    Where types differ, one job checks first that each value would come back from its new type
    unchanged, and the rows are refused if one would not.
    """
    rows = match_columns(rows, schema, by_name)
    casts = {}
    changed = []
    for source, target in zip(rows.schema, schema):
        value, kind = column(source.name), source.dataType
        if kind.simpleString() != target.dataType.simpleString():
            casts[source.name] = value.cast(target.dataType)
            if not isinstance(kind, NullType):
                restored = value.try_cast(target.dataType).try_cast(kind.simpleString())
                is_same = comparable(restored, kind).eqNullSafe(comparable(value, kind))
                changed.append(when(bool_or(~is_same), source.name))
    if changed and (names := rows.agg(concat_ws(", ", *changed)).first()[0]):
        raise ValueError(f"the target's types would change values of {names}")
    return rows.withColumns(casts) if casts else rows


def match_columns(
    rows: DataFrame, schema: StructType, by_name: bool = False
) -> DataFrame:
    """Give ``rows`` the column names of ``schema``, matched by position or by name.

    A nested value that meets a text column becomes JSON text, and the other way about. Columns that
    do not pair up are refused.
    """
    if rows.schema.simpleString() == schema.simpleString():
        return rows
    given = list(rows.schema)
    if len(given) != len(schema):
        raise ValueError(
            f"the target has {len(schema)} columns, but the rows have {len(given)}"
        )
    if by_name:
        named = {field.name.lower(): field for field in given}
        missing = [name for name in schema.names if name.lower() not in named]
        if missing:
            raise ValueError(f"the rows lack the target's columns {missing}")
        given = [named[name.lower()] for name in schema.names]
    return rows.select(
        [_convert_to_field(source, target) for source, target in zip(given, schema)]
    )


def _convert_to_field(source: StructField, target: StructField) -> Column:
    value = column(source.name)
    if is_nested(source.dataType) and isinstance(target.dataType, StringType):
        value = storable(value, source.dataType)
    elif isinstance(source.dataType, StringType) and is_nested(target.dataType):
        value = from_json(value, target.dataType, {"mode": "FAILFAST"})
    return value.alias(target.name)
