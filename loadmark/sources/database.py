"""JDBC sources and targets for relational databases.

The database's JDBC driver must be on Spark's classpath. Executors read and write data in
parallel; the Spark driver only issues the short SQL statements needed to merge it.
"""

import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from typing import Any, Self

from py4j.java_gateway import is_instance_of
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from loadmark.errors import SettingsError, TableError
from loadmark.operators.checks import require_key
from loadmark.operators.keys import assign_surrogate_keys
from loadmark.operators.merge import MergeCounts
from loadmark.sources.source import Source
from loadmark.sources.table import TableSpec
from loadmark.sources.warehouse import split_name
from loadmark.sources.window import LoadWindow

ROWS_PER_ROUND_TRIP = 10_000
STAGE_ATTEMPTS = 3
# Spark maps string keys to a large text type by default, which some engines cannot compare or index.
TEXT_KEY_TYPE = "VARCHAR(450)"
_EMPTY_COPY_SQL = "CREATE TABLE {stage} AS SELECT {columns} FROM {table} WHERE 1 = 0"


@dataclass(frozen=True)
class Dialect:
    """The JDBC driver class and SQL syntax of a database engine.

    Attributes:
        creates_schemas: Whether the engine supports ``CREATE SCHEMA IF NOT EXISTS``.
        empty_copy: SQL template that creates an empty ``stage`` table from the given ``columns``
            of ``table``.
    """

    jdbc_class: str
    quote: str = '"'
    has_merge: bool = True
    creates_schemas: bool = False
    empty_copy: str = _EMPTY_COPY_SQL
    statement_end: str = ""

    def each(
        self, columns: Sequence[str], template: str = "{0}", separator: str = ", "
    ) -> str:
        """Quote each column name, format it with ``template`` and join with ``separator``."""
        quote = self.quote
        quoted_columns = (
            quote + name.replace(quote, quote * 2) + quote for name in columns
        )
        return separator.join(map(template.format, quoted_columns))

    def matching(self, key_columns: Sequence[str]) -> str:
        """Build the join condition between the target (``held``) and the source (``fresh``)."""
        return self.each(key_columns, "held.{0} = fresh.{0}", " AND ")

    def merge_statement(
        self,
        table: str,
        staging_table: str,
        key_columns: Sequence[str],
        update_columns: Sequence[str],
        insert_only_columns: Sequence[str],
    ) -> str:
        """Build the SQL statement that upserts ``staging_table`` into ``table``.

        ``insert_only_columns`` are set on insert and never updated.
        """
        columns = [*key_columns, *update_columns, *insert_only_columns]
        names = self.each(columns)
        values = self.each(columns, "fresh.{0}")
        assignments = self.each(update_columns or key_columns, "{0} = fresh.{0}")
        if not self.has_merge:
            return (
                f"INSERT INTO {table} ({names}) SELECT {values} FROM {staging_table} fresh "
                f"ON DUPLICATE KEY UPDATE {assignments}"
            )
        update = (
            f"WHEN MATCHED THEN UPDATE SET {assignments} " if update_columns else ""
        )
        return (
            f"MERGE INTO {table} held USING {staging_table} fresh ON ({self.matching(key_columns)}) {update}"
            f"WHEN NOT MATCHED THEN INSERT ({names}) VALUES ({values}){self.statement_end}"
        )


DIALECTS = {
    "postgresql": Dialect("org.postgresql.Driver", creates_schemas=True),
    "mysql": Dialect(
        "com.mysql.cj.jdbc.Driver", quote="`", has_merge=False, creates_schemas=True
    ),
    "sqlserver": Dialect(
        "com.microsoft.sqlserver.jdbc.SQLServerDriver",
        empty_copy="SELECT {columns} INTO {stage} FROM {table} WHERE 1 = 0",
        statement_end=";",
    ),
    "oracle": Dialect("oracle.jdbc.OracleDriver"),
    "snowflake": Dialect(
        "net.snowflake.client.jdbc.SnowflakeDriver", creates_schemas=True
    ),
    "derby": Dialect(
        "org.apache.derby.jdbc.EmbeddedDriver",
        empty_copy=f"{_EMPTY_COPY_SQL} WITH NO DATA",
    ),
}


@dataclass(frozen=True)
class Database:
    """A JDBC client for one of the engines in ``DIALECTS``.

    Attributes:
        properties: Connection properties, such as ``user`` and ``password``.
        connections: Maximum number of concurrent connections that Spark opens.
        column_types: Spark types to cast columns to on write, for types the engine lacks.
    """

    engine: str
    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8
    column_types: Mapping[str, str] = field(default_factory=dict)

    def __post_init__(self) -> None:
        if self.engine not in DIALECTS:
            raise SettingsError(
                f"unknown engine {self.engine!r}; known: {', '.join(DIALECTS)}"
            )

    def read(
        self,
        spark: SparkSession,
        table: str,
        partition_column: str | None = None,
        bounds: tuple[Any, Any] | None = None,
    ) -> DataFrame:
        """Read a table, or a parenthesized subquery with an alias.

        Args:
            partition_column: Numeric, date or timestamp column used to parallelize the read. The
                first and last partitions are open-ended, so no rows are filtered out.
            bounds: Lower and upper partition bounds. Defaults to the column's min and max.
        """
        reader = spark.read.format("jdbc").options(
            **self._options(table), fetchsize=ROWS_PER_ROUND_TRIP
        )
        if partition_column:
            min_max_sql = DIALECTS[self.engine].each(
                [partition_column], "MIN({0}) AS lowest, MAX({0}) AS highest"
            )
            lower, upper = (
                bounds
                or self.query(spark, f"SELECT {min_max_sql} FROM {table}").first()
            )
            if lower is not None and lower < upper:
                bound_options = {"lowerBound": str(lower), "upperBound": str(upper)}
                reader.options(
                    partitionColumn=partition_column,
                    numPartitions=self.connections,
                    **bound_options,
                )
        return reader.load()

    def query(self, spark: SparkSession, statement: str) -> DataFrame:
        """Push a SELECT statement down to the database and return its result."""
        return self.read(spark, f"({statement}) answer")

    def write(self, df: DataFrame, table: str, key_columns: Sequence[str] = ()) -> None:
        """Append ``df`` using batched inserts, creating the table if it does not exist."""
        casts = {
            name: dtype
            for name, dtype in self.column_types.items()
            if name in df.columns
        }
        df = df.withColumns(
            {name: col(name).cast(dtype) for name, dtype in casts.items()}
        )
        options = {"batchsize": ROWS_PER_ROUND_TRIP, "numPartitions": self.connections}
        string_key_types = [
            f"{name} {TEXT_KEY_TYPE}"
            for name in key_columns
            if (name, "string") in df.dtypes
        ]
        if string_key_types:
            options["createTableColumnTypes"] = ", ".join(string_key_types)
        df.write.format("jdbc").options(**self._options(table), **options).mode(
            "append"
        ).save()

    def execute(self, spark: SparkSession, *statements: str) -> None:
        """Execute the statements in a single transaction, rolling back on failure."""
        java = spark._jvm.java
        properties = java.util.Properties()
        for name, value in self.properties.items():
            properties.setProperty(name, value)
        class_loader = java.lang.Thread.currentThread().getContextClassLoader()
        driver = class_loader.loadClass(DIALECTS[self.engine].jdbc_class).newInstance()
        connection = driver.connect(self.url, properties)
        try:
            connection.setAutoCommit(False)
            for statement in statements:
                connection.createStatement().execute(statement)
            connection.commit()
        except Exception:
            connection.rollback()
            raise
        finally:
            connection.close()

    def _options(self, table: str) -> dict[str, str]:
        jdbc_class = DIALECTS[self.engine].jdbc_class
        return {
            **self.properties,
            "url": self.url,
            "driver": jdbc_class,
            "dbtable": table,
        }


@dataclass(frozen=True)
class DatabaseSource(Source):
    """A JDBC table source. Load windows are range-partitioned and read in parallel.

    Attributes:
        table: Table name, or a parenthesized subquery with an alias.
        split_by: Evenly distributed integer, date or timestamp column that partitions full reads.
    """

    database: Database
    table: str
    split_by: str | None = None

    def _scan(self, spark: SparkSession) -> DataFrame:
        return self.database.read(spark, self.table, self.split_by)

    def _scan_for_window(
        self, spark: SparkSession, timestamp_columns: Sequence[str], window: LoadWindow
    ) -> DataFrame:
        return self.database.read(
            spark, self.table, timestamp_columns[-1], (window.start, window.end)
        )


# SQLSTATE codes for a missing table or schema in PostgreSQL, MySQL and Snowflake, SQL Server,
# Oracle, and Derby.
TABLE_NOT_FOUND_SQLSTATES = {
    "42P01",
    "3F000",
    "42S02",
    "02000",
    "S0002",
    "42000",
    "42X05",
    "42Y07",
}


class DatabaseTable:
    """A database table used as a load target.

    Columns not declared in ``spec``, such as identity columns, are managed by the database.
    """

    def __init__(self, spark: SparkSession, database: Database, spec: TableSpec):
        self.spark = spark
        self.spec = spec
        self._database = database
        self._engine = DIALECTS[database.engine]

    def exists(self) -> bool:
        """Return whether the table exists. Other errors, such as a failed login, are re-raised."""
        try:
            self._database.execute(
                self.spark, f"SELECT 1 FROM {self.spec.name} WHERE 1 = 0"
            )
        except Py4JJavaError as error:
            gateway = self.spark.sparkContext._gateway
            cause = error.java_exception
            is_sql_exception = is_instance_of(gateway, cause, "java.sql.SQLException")
            if is_sql_exception and cause.getSQLState() in TABLE_NOT_FOUND_SQLSTATES:
                return False
            raise
        return True

    def create(self) -> Self:
        """Create the table with a unique index on its natural key, if it does not exist."""
        if self.exists():
            return self
        spark, spec = self.spark, self.spec
        schema, table = split_name(spec.name)
        if self._engine.creates_schemas:
            self._database.execute(spark, f"CREATE SCHEMA IF NOT EXISTS {schema}")
        self._database.write(
            spark.createDataFrame([], spec.schema).limit(0), spec.name, spec.key
        )
        key_sql = self._engine.each(spec.key)
        self._database.execute(
            spark, f"CREATE UNIQUE INDEX {table}_key ON {spec.name} ({key_sql})"
        )
        return self

    def read(self) -> DataFrame:
        """Read the table with its declared schema, partitioning the read by the surrogate key."""
        df = self._database.read(self.spark, self.spec.name, self.spec.surrogate_key)
        return df.select(*(df[c.name].cast(c.dataType) for c in self.spec.schema))

    def upsert(
        self,
        batch_df: DataFrame,
        *,
        keep: Sequence[str] = (),
        checked_rows: int | None = None,
    ) -> MergeCounts:
        """Upsert a batch in one transaction; the JDBC equivalent of ``operators.merge.upsert``.

        Executors write the batch to a staging table, which the database merges into the target.
        """
        table = self.spec.name
        key_columns = self.spec.key
        surrogate_key = self.spec.surrogate_key
        if checked_rows is None:
            checked_rows = require_key(batch_df, key_columns, f"the batch for {table}")
        if surrogate_key:
            quoted_column = self._engine.each([surrogate_key])
            (max_key,) = self._numbers(
                f"SELECT MAX({quoted_column}) AS highest FROM {table}"
            )
            batch_df, keep = assign_surrogate_keys(
                batch_df, surrogate_key, key_columns, max(max_key, 0)
            ), [*keep, surrogate_key]
        batch_df = batch_df.select(*self.spec.schema.names)
        update_columns = [
            name for name in batch_df.columns if name not in (*key_columns, *keep)
        ]

        # Spark retries a task that is lost after committing, which duplicates its staged rows.
        for _ in range(STAGE_ATTEMPTS):
            with self._staged(batch_df) as staging_table:
                staged_count, matched_count = self._numbers(
                    f"SELECT COUNT(*) AS staged, COUNT(held.{self._engine.each(key_columns[:1])}) AS known "
                    f"FROM {staging_table} fresh LEFT JOIN {table} held ON {self._engine.matching(key_columns)}"
                )
                if staged_count == checked_rows:
                    merge_sql = self._engine.merge_statement(
                        table, staging_table, key_columns, update_columns, keep
                    )
                    self._database.execute(self.spark, merge_sql)
                    return MergeCounts(matched_count, staged_count - matched_count)
        raise TableError(
            f"{staged_count} rows were staged for {table} instead of {checked_rows}"
        )

    @contextmanager
    def _staged(self, batch_df: DataFrame) -> Iterator[str]:
        """Write the batch to a uniquely named staging table, yield its name and drop it on exit."""
        staging_table = f"{split_name(self.spec.name)[0]}.stage_{uuid.uuid4().hex[:20]}"
        columns = self._engine.each(batch_df.columns)
        create_sql = self._engine.empty_copy.format(
            stage=staging_table, table=self.spec.name, columns=columns
        )
        self._database.execute(self.spark, create_sql)
        try:
            self._database.write(batch_df, staging_table)
            yield staging_table
        finally:
            self._database.execute(self.spark, f"DROP TABLE {staging_table}")

    def _numbers(self, statement: str) -> list[int]:
        return [
            int(value or 0)
            for value in self._database.query(self.spark, statement).first()
        ]
