"""A file-based warehouse with one folder per schema and one subfolder per table."""

import re
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from loadmark.errors import SettingsError
from loadmark.session import scratch_folder, create_small_df
from loadmark.sources.storage import Storage
from loadmark.sources.table import BatchId, Table, TableSpec

_TABLE_NAME = re.compile(r"([A-Za-z]\w*)\.([A-Za-z]\w*)", re.ASCII)


class Warehouse:
    """The tables under ``root``, which defaults to a new, empty location in the shared folder."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/") if root else scratch_folder(spark, "warehouse")
        self._storage = Storage(spark, self.root)

    def has_schema(self, schema_name: str) -> bool:
        """Return whether a schema exists."""
        return self._storage.exists(f"{self.root}/{schema_name}")

    def table(self, spec: TableSpec | str) -> Table:
        """Return the table for a spec. An existing table can be looked up by name alone."""
        if isinstance(spec, str):
            spec = TableSpec(spec, columns="")
        return Table(self.spark, "/".join([self.root, *split_name(spec.name)]), spec)

    def create(self, spec: TableSpec, existing_data_path: str | None = None) -> Table:
        """Create a table and its schema if they do not exist. Existing data is never modified."""
        schema_name, _ = split_name(spec.name)
        if not self.has_schema(schema_name):
            self._storage.make_folder(f"{self.root}/{schema_name}")
        return self.table(spec).create(existing_data_path)

    def store(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite the data and schema of a report table, and return the stored rows."""
        schema = df.schema.toNullable()
        table = self.create(TableSpec(name, schema))
        table.publish(
            table.draft(df, base=replace(table.version(), columns=schema.jsonValue()))
        )
        return table.read()

    def append(self, name: str, df: DataFrame, *, batch: BatchId | None = None) -> None:
        """Append rows to a side output table, whose schema is set by the first write."""
        self.create(TableSpec(name, df.schema.toNullable())).append(df, batch=batch)

    def read(self, spec: TableSpec | str) -> DataFrame:
        """Read the current version of a table."""
        return self.table(spec).read()

    def comments(self, name: str) -> DataFrame:
        """Return each column's stored comment, plus the table comment under a null column name."""
        version = self.table(name).version()
        records = [
            {"column_name": None, "comment": version.properties["comment"] or None}
        ]
        records += [
            {"column_name": column.name, "comment": column.metadata.get("comment")}
            for column in version.schema
        ]
        return create_small_df(
            self.spark, records, "column_name string, comment string"
        )


def split_name(name: str) -> tuple[str, str]:
    """Split ``schema.table`` into its schema and table names."""
    match = _TABLE_NAME.fullmatch(name)
    if not match:
        raise SettingsError(f"{name!r} is not of the form schema.table")
    return match[1], match[2]
