"""Load raw entries and typed rows into the work-item table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, struct
from pyspark.sql.types import DataType, MapType, NullType, NumericType, StringType

from tallyboard.operators.columns import align_to_schema, serialize_nested_columns
from tallyboard.operators.intake import (
    normalize_entries,
    faults,
    is_valid,
    parse_fields,
)
from tallyboard.operators.joins import join_on_keys
from tallyboard.operators.merge import digest, find_new_rows
from tallyboard.sources.scratch import frozen, new_scratch_table, create_working_copy
from tallyboard.sources.tables import (
    Location,
    Table,
    open_table,
    read_table,
    read_tables,
)
from tallyboard.workitem import (
    REQUIRED_FIELDS,
    UPDATE_ORDER,
    UPDATES_TABLE,
    WORKITEM_SCHEMA,
)


def validate_entries(raw_df: DataFrame) -> DataFrame:
    """Normalize raw entries and add an ``is_valid`` flag based on the work-item schema."""
    return normalize_entries(raw_df, WORKITEM_SCHEMA).withColumn(
        "is_valid", is_valid(WORKITEM_SCHEMA)
    )


def select_valid_workitems(
    validated_df: DataFrame, *passthrough_cols: str
) -> DataFrame:
    """Parse valid entries into work items, with ``passthrough_cols`` first and maps as JSON."""
    return serialize_nested_columns(
        validated_df.where("is_valid").select(
            *passthrough_cols, *parse_fields(WORKITEM_SCHEMA)
        )
    )


def rejected(validated_df: DataFrame) -> DataFrame:
    """Return invalid entries with raw values and errors as JSON, so any table can store them."""
    invalid_df = validated_df.where(~col("is_valid")).drop("is_valid")
    return serialize_nested_columns(
        invalid_df.withColumn("faults", faults(WORKITEM_SCHEMA))
    )


def load_entries(
    source: Table, target: Table, quarantine: Table, load_id: str | None = None
) -> DataFrame:
    """Append valid entries to the work-item table and invalid ones to a quarantine table.

    Each entry is written to exactly one of the two, even during concurrent writes to the source.
    The target is not deduplicated, but writes are idempotent per ``load_id``, so an interrupted run
    is safe to retry. The load id defaults to a digest of all entries; pass it explicitly if the
    source may change before the retry.
    """
    with source.snapshot() as raw_df:
        validated_df = validate_entries(raw_df).persist()
        try:
            rejected_df = rejected(validated_df)
            if quarantine.exists():
                rejected_df = find_new_rows(
                    quarantine.read(), rejected_df, by_name=True
                )
            quarantine.write(rejected_df, "append")
            target.write(
                select_valid_workitems(validated_df),
                "append",
                once_as=load_id or digest(validated_df),
            )
        finally:
            validated_df.unpersist()
    return target.read()


def load_workitems(spark: SparkSession, location: Location) -> DataFrame:
    """Dry run: load the pending entries into a copy of the work-item table."""
    target = create_working_copy(
        serialize_nested_columns(read_table(spark, location, "workitem")), "workitem"
    )
    intake = open_table(spark, location, "workitem_intake")
    return load_entries(intake, target, new_scratch_table(spark, "quarantine"))


def load_typed_rows(
    rows: Table | DataFrame | Sequence[Sequence],
    target: Table,
    quarantine: Table,
    load_id: str | None = None,
) -> DataFrame:
    """Append typed rows to the work-item table and quarantine those missing a required field.

    Columns are matched to the schema by position. Nothing is written if the column count or types
    are incompatible. Rows are not deduplicated, but writes are idempotent per ``load_id``. Returns
    the union of both tables, with ``outcome`` set to ``stored`` or ``rejected``.
    """
    has_required_fields = expr(
        " AND ".join(f"{name} IS NOT NULL" for name in REQUIRED_FIELDS)
    )
    with frozen(serialize_nested_columns(_to_workitem_schema(rows))) as typed_df:
        quarantine.write(
            typed_df.where(~has_required_fields), "append", once_as=load_id
        )
        target.write(typed_df.where(has_required_fields), "append", once_as=load_id)
    stored_df = serialize_nested_columns(target.read()).withColumn(
        "outcome", lit("stored")
    )
    return stored_df.unionByName(
        quarantine.read().withColumn("outcome", lit("rejected"))
    )


def _to_workitem_schema(rows: Table | DataFrame | Sequence[Sequence]) -> DataFrame:
    schema = WORKITEM_SCHEMA.toNullable()
    if isinstance(rows, Sequence):
        try:
            return SparkSession.active().createDataFrame(rows, schema)
        except TypeError as exc:
            raise ValueError(str(exc)) from exc
    rows = rows if isinstance(rows, DataFrame) else rows.read()
    field_pairs = zip(rows.schema, schema) if len(rows.schema) == len(schema) else ()
    incompatible_cols = [
        expected.name
        for actual, expected in field_pairs
        if not _fits(actual.dataType, expected.dataType)
    ]
    if incompatible_cols:
        raise ValueError(
            f"the types of {incompatible_cols} do not fit the work-item schema"
        )
    return align_to_schema(rows, schema)


def _fits(actual: DataType, expected: DataType) -> bool:
    """Check whether the ``actual`` type is compatible with the ``expected`` type.

    Numeric types are interchangeable, as are timestamp types. A JSON string is accepted for a map.
    """
    if isinstance(expected, NumericType):
        return isinstance(actual, NumericType | NullType)
    if isinstance(expected, MapType):
        return isinstance(actual, MapType | StringType | NullType)
    type_names = {dtype.typeName().removesuffix("_ntz") for dtype in (actual, expected)}
    return len(type_names) == 1 or isinstance(actual, NullType)


def derive_missing_items(items_df: DataFrame, updates_df: DataFrame) -> DataFrame:
    """Build a work item from the latest update of each id that appears only in the update log.

    ``createdby`` is set to the author of the item's earliest update.
    """
    common_cols = [name for name in items_df.columns if name in updates_df.columns]
    value_cols = [name for name in common_cols if name not in ("id", *UPDATE_ORDER)]
    per_item_df = updates_df.groupBy("id").agg(
        F.max(struct(*UPDATE_ORDER, *value_cols)).alias("newest"),
        F.min(struct(*UPDATE_ORDER, "updatedby"))["updatedby"].alias("createdby"),
    )
    missing_df = join_on_keys(
        per_item_df, items_df.select("id").distinct(), ["id"], "anti"
    )
    derived_df = missing_df.select("id", "createdby", "newest.*").withColumns(
        {"workitemid": col("id"), "overdue": lit(False)}
    )
    null_cols = {
        name: lit(None)
        for name in WORKITEM_SCHEMA.names
        if name not in derived_df.columns
    }
    return derived_df.withColumns(null_cols).select(*WORKITEM_SCHEMA.names)


def load_typed_workitems(spark: SparkSession, location: Location) -> DataFrame:
    """Dry run: add items found only in the update log to a copy of the work-item table."""
    items_df, updates_df = read_tables(spark, location, "workitem", UPDATES_TABLE)
    target = create_working_copy(serialize_nested_columns(items_df), "workitem")
    return load_typed_rows(
        derive_missing_items(items_df, updates_df),
        target,
        new_scratch_table(spark, "refused"),
    )
