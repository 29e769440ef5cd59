"""Read and write relational database tables over JDBC.

Spark's JDBC writer commits each partition independently, so a failed job leaves a partial write
and a retried task inserts duplicates. Every write therefore loads a new staging table, validates
its row count, and then publishes it to the target table in a single database transaction.
"""

import hashlib
import json
import logging
import re
from collections.abc import Callable, Iterator, Mapping
from contextlib import AbstractContextManager, closing, contextmanager, nullcontext
from dataclasses import dataclass, field, replace
from uuid import uuid4

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

from tallyboard.operators.columns import align_to_schema, serialize_nested_columns
from tallyboard.sources.retry import read_with_retry
from tallyboard.sources.scratch import frozen
from tallyboard.sources.splits import Split, SplitColumn, RangePartitioner, can_split

log = logging.getLogger(__name__)

WRITE_MODES = ("overwrite", "append", "ignore", "error")
JDBC_BATCH_SIZE = 10_000

# Maximum number of attempts to load a staging table with the expected row count.
MAX_LOAD_ATTEMPTS = 3

# Per-schema table that records which idempotent appends have been committed.
COMMIT_MARKER_TABLE = "tallyboard_receipts"

_DIALECT_OPTIONS = {
    "postgresql": {
        "driver": "org.postgresql.Driver",
        "reWriteBatchedInserts": "true",
        # Allow strings to be written to uuid and jsonb columns.
        "stringtype": "unspecified",
    },
    # Derby stores Spark strings in a type it cannot compare, so disable predicate pushdown.
    "derby": {"pushDownPredicate": "false"},
}

# SQLSTATE codes for a missing table or schema: PostgreSQL's, Derby's two, and the standard one.
_TABLE_NOT_FOUND_SQLSTATES = ("42P01", "42X05", "42Y07", "42S02")

# Detects likely credentials from an option name or a JDBC URL.
_SECRET_PATTERN = re.compile("password|pwd|secret|token|@", re.IGNORECASE)


@dataclass(frozen=True)
class Database:
    """JDBC connection settings. The password is held in memory and never logged or persisted.

    Args:
        url: The JDBC URL.
        timeout: Statement timeout in seconds; 0 for no limit.
        connections: Maximum number of connections per read or write.
        splits: Partition column for parallel reads, keyed by table name. Defaults to the table's
            first column, which is the key of every tracker table.
        max_attempts: Maximum number of attempts to open a table.
        wait: Whether to back off between attempts, starting at 1 second and capped at 60.
        options: Additional options for Spark's JDBC source, which override the defaults.
        move_timeout: Timeout in seconds for the final write step, which publishes all staged rows.
    """

    url: str = field(repr=False)
    user: str | None = None
    password: str | None = field(default=None, repr=False)
    timeout: int = 300
    connections: int = 8
    splits: Mapping[str, Split] = field(default_factory=dict)
    max_attempts: int = 1
    wait: bool = False
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    move_timeout: int = 0

    def table(
        self, spark: SparkSession, name: str, split: Split | None = None
    ) -> "DatabaseTable":
        """Return a handle to the table ``name``, an identifier in the database's SQL dialect."""
        return DatabaseTable(spark, self, name, split or self.splits.get(name))

    @property
    def dialect(self) -> str:
        """The SQL dialect parsed from the JDBC URL, such as ``postgresql`` or ``derby``."""
        return self.url.removeprefix("jdbc:").partition(":")[0]

    def properties(self) -> dict[str, str]:
        """Return the options for Spark's JDBC reader and writer, excluding the URL."""
        properties = {
            "user": self.user,
            "password": self.password,
            "queryTimeout": self.timeout,
            "fetchsize": JDBC_BATCH_SIZE,
            "batchsize": JDBC_BATCH_SIZE,
            "preferTimestampNTZ": "true",
            **_DIALECT_OPTIONS.get(self.dialect, {}),
            **self.options,
        }
        return {
            key: str(value) for key, value in properties.items() if value is not None
        }


@dataclass(frozen=True)
class DatabaseTable:
    """A database table with atomic writes. Assumes a single writer at a time."""

    spark: SparkSession = field(repr=False)
    database: Database
    name: str
    split: Split | None = None

    @property
    def address(self) -> tuple[str, str]:
        """The JDBC URL and table name."""
        return self.database.url, self.name

    def exists(self) -> bool:
        """Return whether the table exists. Connection errors are propagated."""
        try:
            self._execute(f"SELECT 1 FROM {self.name} WHERE 1 = 0")
        except Py4JJavaError as error:
            cause = error.java_exception
            if (
                "getSQLState" in dir(cause)
                and cause.getSQLState() in _TABLE_NOT_FOUND_SQLSTATES
            ):
                return False
            raise
        return True

    def read(self) -> DataFrame:
        """Read the full table in parallel, using the schema reported by the database."""
        return read_with_retry(
            self._open, self.database.max_attempts, self.database.wait
        ).rows

    def snapshot(self) -> AbstractContextManager[DataFrame]:
        """Materialize a snapshot of the table for the duration of a ``with`` block."""
        return frozen(self.read())

    def layout(self) -> list[str]:
        """Return no partition columns, since the database manages its own partitioning."""
        return []

    def settle(self) -> None:
        """Do nothing: writes are transactional, so there are no partial writes to recover."""

    def write(self, df: DataFrame, mode: str, once_as: str | None = None) -> None:
        """Write ``df`` with save mode ``overwrite``, ``append``, ``ignore`` or ``error``.

        All modes create the table if it is missing. Overwrite replaces both the table definition
        and the data. Append resolves columns by name. Nested values are serialized as JSON.
        A failed write leaves the table unchanged and is not retried. ``once_as`` is an idempotency
        key: an append is skipped if one with the same key has already been committed.
        """
        if mode not in WRITE_MODES:
            raise ValueError(f"the mode must be one of {WRITE_MODES}, not {mode!r}")
        marker_statements = []
        if mode == "append" and once_as is not None:
            marker_table = self._receipts()
            marker = self._receipt(once_as)
            if self._scan(
                f"(SELECT * FROM {marker_table} WHERE receipt = {marker}) made"
            ).take(1):
                return
            marker_statements = [f"INSERT INTO {marker_table} VALUES ({marker})"]
        if not self.exists():
            with self._staged(serialize_nested_columns(df)) as staging_name:
                self._move(*marker_statements, self._rename_statement(staging_name))
        elif mode == "overwrite":
            with self._staged(serialize_nested_columns(df)) as staging_name:
                self._move(
                    f"DROP TABLE {self.name}", self._rename_statement(staging_name)
                )
        elif mode == "append":
            self._insert(
                align_to_schema(df, self._scan(self.name).schema, by_name=True),
                *marker_statements,
            )
        elif mode == "error":
            raise ValueError(f"the table {self.name} already exists")

    def rewrite(self, transform: Callable[[DataFrame], DataFrame]) -> None:
        """Replace the data with ``transform(df)``, preserving the definition, indexes and grants."""
        df = self.read()
        self._insert(
            align_to_schema(transform(df), df.schema), f"DELETE FROM {self.name}"
        )

    def register(self, catalog_name: str, permanent: bool = False) -> None:
        """Register the table as ``catalog_name`` for use with ``spark.table`` and Spark SQL.

        Creates a session-scoped temporary view by default. A ``permanent`` entry persists across
        sessions but stores the connection options, so it is rejected if they contain credentials.
        """
        if not permanent:
            self.read().createOrReplaceTempView(catalog_name)
            return
        options = {"url": self.database.url, **self.database.properties()}
        if any(_SECRET_PATTERN.search(text) for text in (self.database.url, *options)):
            raise ValueError("a permanent catalog entry would store the password")
        self._drop_catalog_entry(catalog_name)
        self.spark.catalog.createTable(
            catalog_name, source="jdbc", dbtable=self.name, **options
        )

    def _drop_catalog_entry(self, name: str) -> None:
        """Drop the catalog entry ``name`` only if it refers to a JDBC table."""
        if self.spark.catalog.tableExists(name):
            (metadata,) = self.spark.sql(
                "DESCRIBE EXTENDED IDENTIFIER(?) AS JSON", [name]
            ).first()
            if json.loads(metadata).get("provider") == "jdbc":
                self.spark.sql("DROP TABLE IDENTIFIER(?)", [name])

    def _open(self) -> DataFrame:
        unpartitioned_df = self._scan(self.name)
        candidate_fields = [f for f in unpartitioned_df.schema if can_split(f.dataType)]
        if self.split:
            split_field = unpartitioned_df.schema[self.split.column]
            if split_field not in candidate_fields:
                raise TypeError(
                    f"a table cannot be split by the column {split_field.simpleString()}"
                )
            candidate_fields.sort(key=lambda f: f != split_field)
        if not candidate_fields:
            log.warning(
                "%s has no column to split by, and is read over one connection",
                self.name,
            )
            return unpartitioned_df
        with self._connect() as connection:
            quote = connection.getMetaData().getIdentifierQuoteString()
        columns = [
            SplitColumn.of(f, quote, self.database.dialect) for f in candidate_fields
        ]
        partitioner = RangePartitioner(self.name, self.database.dialect, self._scan)
        bounds = (self.split.lower, self.split.upper) if self.split else ()
        predicates = partitioner.conditions(columns, self.database.connections, bounds)
        return self._scan(self.name, predicates)

    def _scan(self, relation: str, predicates: list[str] | None = None) -> DataFrame:
        url = self.database.url
        properties = self.database.properties()
        return self.spark.read.jdbc(
            url, relation, predicates=predicates, properties=properties
        )

    def _receipts(self) -> str:
        """Return the name of the commit marker table, creating the table if needed."""
        marker_table = replace(
            self, name=_split_table_name(self.name)[0] + COMMIT_MARKER_TABLE
        )
        if not marker_table.exists():
            self._execute(
                f"CREATE TABLE {marker_table.name} (receipt CHAR(64) PRIMARY KEY)"
            )
        return marker_table.name

    def _receipt(self, idempotency_key: str) -> str:
        digest = hashlib.sha256(
            json.dumps([self.name, idempotency_key]).encode()
        ).hexdigest()
        return f"'{digest}'"

    def _insert(self, df: DataFrame, *pre_statements: str) -> None:
        with self._staged(df, like_target=True) as staging_name:
            self._move(
                *pre_statements, f"INSERT INTO {self.name} SELECT * FROM {staging_name}"
            )

    @contextmanager
    def _staged(self, df: DataFrame, like_target: bool = False) -> Iterator[str]:
        """Load ``df`` into a staging table in the same schema, yield its name and drop it on exit."""
        schema_prefix, _ = _split_table_name(self.name)
        staging_table = replace(self, name=f"{schema_prefix}staged_{uuid4().hex[:20]}")
        try:
            if like_target:
                self._execute(
                    f"CREATE TABLE {staging_table.name} AS SELECT * FROM {self.name} WITH NO DATA"
                )
            staging_table._fill(df)
            yield staging_table.name
        finally:
            try:
                if staging_table.exists():
                    self._execute(f"DROP TABLE {staging_table.name}")
            except Py4JJavaError:
                log.warning(
                    "The staging table %s could not be dropped", staging_table.name
                )

    def _fill(self, df: DataFrame) -> None:
        """Load each row into this staging table exactly once.

        If an executor is lost just after a task commits, Spark retries the task and inserts
        duplicates. A row count check detects this, and the table is reloaded from the same data.
        """
        with nullcontext(df) if _is_file_scan(df) else frozen(df) as source_df:
            expected_count = source_df.count()
            writer = source_df.coalesce(self.database.connections).write
            for _ in range(MAX_LOAD_ATTEMPTS):
                writer.jdbc(
                    self.database.url, self.name, "append", self.database.properties()
                )
                (actual_count,) = self._scan(
                    f"(SELECT COUNT(*) AS n FROM {self.name}) counted"
                ).first()
                if actual_count == expected_count:
                    return
                self._execute(f"DELETE FROM {self.name}")
        raise RuntimeError(
            f"{expected_count} rows were sent, but {actual_count} were stored"
        )

    def _rename_statement(self, staging_name: str) -> str:
        _, unqualified_name = _split_table_name(self.name)
        if self.database.dialect == "derby":
            return f"RENAME TABLE {staging_name} TO {unqualified_name}"
        return f"ALTER TABLE {staging_name} RENAME TO {unqualified_name}"

    def _move(self, *statements: str) -> None:
        self._execute(*statements, timeout=self.database.move_timeout)

    def _execute(self, *statements: str, timeout: int | None = None) -> None:
        """Run the statements in one transaction."""
        with self._connect() as connection:
            connection.setAutoCommit(False)
            try:
                with closing(connection.createStatement()) as stmt:
                    stmt.setQueryTimeout(
                        self.database.timeout if timeout is None else timeout
                    )
                    for sql in statements:
                        stmt.execute(sql)
                connection.commit()
            except BaseException:
                connection.rollback()
                raise

    def _connect(self) -> closing[JavaObject]:
        jvm = self.spark._jvm
        if driver_class := self.database.properties().get("driver"):
            # Drivers loaded with --jars are not visible to DriverManager until Spark registers them.
            jvm.org.apache.spark.sql.execution.datasources.jdbc.DriverRegistry.register(
                driver_class
            )
        properties = jvm.java.util.Properties()
        properties.putAll(self.database.properties())
        return closing(
            jvm.java.sql.DriverManager.getConnection(self.database.url, properties)
        )


def _is_file_scan(df: DataFrame) -> bool:
    """Return whether ``df`` is a simple file scan, so recomputing it is cheap and deterministic."""
    plan = df._jdf.queryExecution().optimizedPlan()
    node_types = set(re.findall(r"^\W*(\w+)", plan.treeString(), re.MULTILINE))
    is_simple_scan = (
        node_types <= {"Project", "Filter", "Relation"} and plan.deterministic()
    )
    return is_simple_scan and bool(df.inputFiles())


def _split_table_name(name: str) -> tuple[str, str]:
    """Split ``name`` into its schema prefix (including the dot) and possibly quoted table name."""
    return re.fullmatch(r'(.*?)("[^"]*"|[^."]*)', name).groups()
