"""Publish the update log as a star schema with day, tenant, person and manager dimensions.

The fact table has one row per update. Surrogate keys are hashes of natural keys, so they are stable
across runs and facts can compute them without a lookup. Every dimension has an unknown member for
null keys. Tenants and people found only in the log get an inferred member with null attributes.
"""

from collections.abc import Mapping
from contextlib import ExitStack

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    isnotnull,
    isnull,
    lit,
    md5,
    to_json,
    when,
)

from tallyboard.functions.times import week_start
from tallyboard.operators.joins import join_on_keys, drop_null_keys
from tallyboard.operators.latest import latest
from tallyboard.operators.ordered import as_of_join
from tallyboard.operators.sequences import apply_over_ordered_groups
from tallyboard.sources.scratch import frozen, new_scratch_path
from tallyboard.sources.tables import Location, open_table, read_table, read_tables
from tallyboard.workitem import UPDATES_TABLE

FACT_TABLE = "fact_saves"
MEASURES = ("update_id", "id", "status", "story_point", "hours")

# Each dimension's surrogate key, followed by the attributes it adds to a fact row.
DIMENSIONS = {
    "dim_day": ("day_key", "report_day", "week_start"),
    "dim_tenant": ("tenant_key", "tenantid", "plan_name"),
    "dim_person": ("person_key", "assignee", "employee_name", "manager_id"),
    "dim_manager": ("manager_key", "manager_name", "department"),
}


def build_manager_versions(managers_df: DataFrame) -> DataFrame:
    """Build the SCD Type 2 manager history, with one row per manager and ``recorded_at``.

    Each version is effective from ``valid_from`` until ``valid_to``. A null bound is open-ended, so
    the first version also covers all earlier times.
    """
    keyed_df = drop_null_keys(managers_df, ["id"]).withColumnRenamed("id", "manager_id")
    versions_df = latest(
        keyed_df, ["manager_id", "recorded_at"], ["department", "manager_name"]
    )
    lagged_df = apply_over_ordered_groups(
        versions_df.withColumn("manager_key", _key("manager_id", "recorded_at")),
        ["manager_id"],
        ["recorded_at"],
        lambda history: history.with_previous("previous", ["manager_key"]).rows(),
    )
    valid_to_df = lagged_df.select(
        "previous.manager_key", col("recorded_at").alias("valid_to")
    )
    valid_from_df = lagged_df.withColumn(
        "valid_from", when(isnotnull("previous"), col("recorded_at"))
    )
    return join_on_keys(
        valid_from_df.drop("previous"), valid_to_df, ["manager_key"], "left"
    )


def publish_mart(spark: SparkSession, location: Location, mart: Location) -> DataFrame:
    """Overwrite the five ``mart`` tables and return the facts joined to their dimensions.

    Each update is attributed to the version of its assignee's manager in effect at the update time.
    Nothing is published unless every fact matches exactly one row in each dimension.
    """
    updates_df, tenants_df, employees_df, managers_df = read_tables(
        spark, location, UPDATES_TABLE, "tenants", "employees", "managers"
    )
    dated_updates_df = updates_df.withColumn(
        "report_day", col("updateddate").cast("date")
    )
    with ExitStack() as stack:

        def stage(df: DataFrame) -> DataFrame:
            return stack.enter_context(frozen(df))

        days_df = _build_dimension(dated_updates_df.select("report_day"), "day_key")
        tables = {
            "dim_day": days_df.withColumn("week_start", week_start(col("report_day"))),
            "dim_tenant": _build_dimension(
                dated_updates_df.select("tenantid"), "tenant_key", tenants_df
            ),
            "dim_person": _build_dimension(
                dated_updates_df.select("assignee"),
                "person_key",
                employees_df.withColumnRenamed("login", "assignee"),
            ),
            "dim_manager": build_manager_versions(managers_df).unionByName(
                spark.range(1).select(_unknown_member_key().alias("manager_key")),
                allowMissingColumns=True,
            ),
        }
        tables = {name: stage(df) for name, df in tables.items()}
        fact_source_df = dated_updates_df.select(
            *MEASURES, "tenantid", "assignee", "updateddate", "report_day"
        )
        manager_lookup_df = tables["dim_person"].select("assignee", "manager_id")
        with_manager_df = stage(
            join_on_keys(
                fact_source_df.distinct(), manager_lookup_df, ["assignee"], "left"
            )
        )
        tables[FACT_TABLE] = stage(
            _build_fact_table(with_manager_df, tables["dim_manager"])
        )
        check_referential_integrity(tables)
        for name, df in tables.items():
            open_table(spark, mart, name).write(df, "overwrite")

    joined_df = read_table(spark, mart, FACT_TABLE)
    for name, (key, *columns) in DIMENSIONS.items():
        dimension_df = read_table(spark, mart, name).select(key, *columns)
        joined_df = join_on_keys(joined_df, dimension_df, [key]).drop(key)
    return joined_df


def check_referential_integrity(tables: Mapping[str, DataFrame]) -> None:
    """Raise ``ValueError`` if a dimension key is duplicated or a fact references a missing key."""
    keys = [key for key, *_ in DIMENSIONS.values()]
    occurrences_df = (
        tables[FACT_TABLE]
        .unpivot([], keys, "dimension", "key")
        .withColumn("rows", lit(0))
    )
    for name, key in zip(DIMENSIONS, keys):
        occurrences_df = occurrences_df.union(
            tables[name].select(lit(key), key, lit(1))
        )
    counts_df = occurrences_df.groupBy("dimension", "key").agg(
        F.sum("rows").alias("rows")
    )
    if violation := counts_df.where("rows != 1").first():
        raise ValueError(
            f"the {violation.dimension} {violation.key} has {violation.rows} dimension rows"
        )


def publish_reporting_mart(spark: SparkSession, location: Location) -> DataFrame:
    """Dry run: publish the update log as fact and dimension tables, then join them back."""
    return publish_mart(spark, location, new_scratch_path(spark, "mart"))


def _key(*columns: str) -> Column:
    return md5(to_json(array(*(col(name).cast("string") for name in columns))))


def _unknown_member_key() -> Column:
    """Return the surrogate key that represents null in every dimension."""
    return md5(lit("[null]"))


def _build_dimension(
    fact_keys_df: DataFrame, surrogate_key: str, reference_df: DataFrame | None = None
) -> DataFrame:
    """Build a dimension from single-column ``fact_keys_df``, ``reference_df`` and a null member."""
    (natural_key,) = fact_keys_df.columns
    members_df = fact_keys_df.union(
        fact_keys_df.sparkSession.sql("SELECT null")
    ).distinct()
    if reference_df is not None:
        reference_df = drop_null_keys(reference_df, [natural_key])
        inferred_df = members_df.join(reference_df, natural_key, "anti")
        members_df = reference_df.unionByName(inferred_df, allowMissingColumns=True)
    return members_df.select(_key(natural_key).alias(surrogate_key), "*")


def _build_fact_table(updates_df: DataFrame, versions_df: DataFrame) -> DataFrame:
    """Build the fact table, using an as-of join to avoid fan-out across manager versions."""
    versions_df = drop_null_keys(versions_df, ["manager_id"])
    as_of_df = as_of_join(
        drop_null_keys(updates_df, ["manager_id"]),
        versions_df,
        ["manager_id"],
        "updateddate",
        ["valid_from"],
        carry=["manager_key"],
    )
    first_key = col("manager_key").alias("first_key")
    first_versions_df = versions_df.where(isnull("valid_from")).select(
        "manager_id", first_key
    )
    effective_versions_df = join_on_keys(as_of_df, first_versions_df, ["manager_id"])
    return join_on_keys(
        updates_df, effective_versions_df, ["manager_id", "updateddate"], "left"
    ).select(
        *MEASURES,
        _key("report_day").alias("day_key"),
        _key("tenantid").alias("tenant_key"),
        _key("assignee").alias("person_key"),
        coalesce("manager_key", "first_key", _unknown_member_key()).alias(
            "manager_key"
        ),
    )
