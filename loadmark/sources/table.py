"""Parquet tables with atomic commits.

Plain Parquet has no transactions, and overwriting a folder exposes partial data to readers. Spark
therefore always writes to new folders, and a small numbered manifest then lists the folders of
each partition. A write is invisible until its manifest exists, so orphaned folders left by a
failed run are never read.
"""

import json
import uuid
from collections.abc import Collection
from contextlib import suppress
from dataclasses import asdict, dataclass, field, replace
from functools import reduce
from typing import Any, NamedTuple, Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit, raise_error, struct
from pyspark.sql.types import StructField, StructType

from loadmark.errors import ConcurrentWriteError, TableError, require_columns
from loadmark.session import Records, as_arrow, write_parquet
from loadmark.sources.layout import UNPARTITIONED, Layout
from loadmark.sources.storage import Storage, as_parquet, literal_path

# Keys of Version.properties.
DEFAULTS = "defaults"
MOVED_TO = "moved_to"
HIGHEST_KEY = "highest_key"
KEY, SURROGATE_KEY = "key", "surrogate_key"

_ROW_LOCATION_TYPE = "struct<file: string, number: bigint, bytes: bigint>"


@dataclass(frozen=True)
class TableSpec:
    """A table definition.

    Attributes:
        name: The qualified name, ``schema.table``.
        columns: The columns as DDL, which may include ``NOT NULL`` and ``COMMENT``.
        key: The natural key used to merge batches.
        surrogate_key: A column that numbers the rows as they are inserted.
        partition_by: A layout, or the name of an integer or date column. A merge rewrites only
            the partitions in which it changes a row.
    """

    name: str
    columns: str | StructType
    key: tuple[str, ...] = ()
    surrogate_key: str | None = None
    partition_by: Layout | str | None = None
    comment: str = ""

    @property
    def schema(self) -> StructType:
        """The declared schema."""
        columns = self.columns
        return StructType.fromDDL(columns) if isinstance(columns, str) else columns

    @property
    def layout(self) -> Layout:
        """The declared partition layout."""
        partition_by = self.partition_by
        return (
            partition_by if isinstance(partition_by, Layout) else Layout(partition_by)
        )


class BatchId(NamedTuple):
    """A batch's increasing ``number`` in a ``stream``, valid only within one ``checkpoint``."""

    number: int
    stream: str = ""
    checkpoint: str = ""


@dataclass(frozen=True)
class Version:
    """A committed snapshot of a table.

    Attributes:
        folders: The data folders of each partition.
        inherited: The existing file or folder that the table was created from.
        rewritten: The partitions whose rows in ``inherited`` have been superseded.
        properties: Metadata that must be committed atomically with the data.
    """

    number: int
    columns: dict[str, Any]
    layout: Layout
    folders: dict[str, list[str]] = field(default_factory=dict)
    inherited: str | None = None
    rewritten: list[str] = field(default_factory=list)
    properties: dict[str, Any] = field(default_factory=dict)

    @property
    def schema(self) -> StructType:
        """The table schema at this version."""
        return StructType.fromJson(self.columns)

    @property
    def has_data(self) -> bool:
        """Whether this version references any data path. The path may still hold no rows."""
        return bool(self.folders or self.inherited)

    def without(self, partitions: Collection[str] | None) -> Self:
        """Return a copy with the given partitions dropped, or all of them if ``None``."""
        if partitions is None or UNPARTITIONED in partitions:
            return replace(self, folders={}, inherited=None, rewritten=[])
        folders = {
            name: paths
            for name, paths in self.folders.items()
            if name not in partitions
        }
        rewritten = sorted({*self.rewritten, *partitions}) if self.inherited else []
        return replace(self, folders=folders, rewritten=rewritten)

    def next(self, **properties: Any) -> Self:
        """Return the next version, with the same data and the given properties set."""
        return replace(
            self, number=self.number + 1, properties=self.properties | properties
        )

    def fillers(self, rows: DataFrame) -> dict[str, Column]:
        """Map each column missing from ``rows`` to its default value, or null if it has none."""
        defaults = self.properties.get(DEFAULTS, {})
        return {
            column.name: lit(defaults.get(column.name)).cast(column.dataType)
            for column in self.schema
            if column.name not in rows.columns
        }


class Table:
    """A versioned table in ``folder``. Nothing is cached: every call reads from storage."""

    def __init__(self, spark: SparkSession, folder: str, spec: TableSpec):
        self.spark = spark
        self.folder = folder
        self.spec = spec
        self._storage = Storage(spark, folder)

    def exists(self) -> bool:
        """Return whether the table has been created."""
        return self._storage.exists(self._version_path(0))

    def create(self, existing_data_path: str | None = None) -> Self:
        """Create the table if it does not exist.

        Args:
            existing_data_path: A Parquet file or folder to use as the initial data. It must have
                the declared columns, with any partitioning or none, and is not copied or modified.
        """
        if not self.exists():
            spec, schema = self.spec, self.spec.schema
            if spec.layout.column:
                spec.layout.require_fit(
                    schema[spec.layout.column].dataType.simpleString()
                )
            properties = {
                "comment": spec.comment,
                KEY: spec.key,
                SURROGATE_KEY: spec.surrogate_key,
            }
            initial_version = Version(
                0, schema.jsonValue(), spec.layout, properties=properties
            )
            with suppress(ConcurrentWriteError):
                self.publish(replace(initial_version, inherited=existing_data_path))
        return self

    def is_new(self) -> bool:
        """Return whether the table has had no commits since it was created."""
        return not self._storage.exists(self._version_path(1))

    def version(self) -> Version:
        """Return the current committed version."""
        version = self._latest()
        if MOVED_TO in version.properties:
            raise TableError(
                f"table {self.spec.name} is now {version.properties[MOVED_TO]}"
            )
        return version

    def moved_to(self) -> str | None:
        """Return the table's new name if it has been renamed."""
        return self._latest().properties.get(MOVED_TO)

    def as_stored(self) -> "Table":
        """Return this table with the schema, keys and partitioning of its current version."""
        version = self.version()
        keys = tuple(version.properties[KEY]), version.properties[SURROGATE_KEY]
        spec = TableSpec(self.spec.name, version.schema, *keys, version.layout)
        return Table(self.spark, self.folder, spec)

    def read(
        self,
        version: Version | None = None,
        partitions: Collection[str] | None = None,
        *,
        place_as: str | None = None,
    ) -> DataFrame:
        """Read a version, by default the current one. Later writes do not affect the result.

        Args:
            partitions: Read only these partitions. The others are pruned before file listing.
            place_as: The name of an extra struct column with each row's location: its ``file``,
                its row index (``number``) and the file size (``bytes``). The size is 0 for an
                inherited file, which may span several partitions.
        """
        version = version or self.version()
        schema = version.schema
        layout = version.layout
        dfs = []

        def with_row_location(rows: DataFrame, *, is_managed: bool) -> DataFrame:
            return (
                rows.withColumn(place_as, _place(rows, is_managed))
                if place_as
                else rows
            )

        selected = version.folders if partitions is None else partitions
        if folders := [
            folder for name in selected for folder in version.folders.get(name, ())
        ]:
            reader = self.spark.read.schema(schema)
            if layout.folder_column in schema.names:
                read_schema = StructType(list(schema)).add("write", "string")
                reader = reader.schema(read_schema).option(
                    "basePath", f"{self.folder}/data"
                )
            dfs.append(
                with_row_location(
                    reader.parquet(*map(literal_path, folders)), is_managed=True
                )
            )

        remaining = partitions is None or set(partitions).difference(version.rewritten)
        if version.inherited and remaining:
            rows = self.spark.read.schema(schema).parquet(
                literal_path(version.inherited)
            )
            rows = with_row_location(rows, is_managed=False)
            if partitions is None:
                dfs.append(layout.outside(rows, version.rewritten))
            else:
                dfs.append(layout.within(rows, remaining))
        if not dfs:
            empty_df = self.spark.createDataFrame([], schema.toNullable()).limit(0)
            return (
                empty_df.withColumn(place_as, lit(None).cast(_ROW_LOCATION_TYPE))
                if place_as
                else empty_df
            )
        columns = [*schema.names, place_as] if place_as else schema.names
        return reduce(lambda a, b: a.union(b), (df.select(*columns) for df in dfs))

    def draft(
        self,
        rows: DataFrame | Records,
        *,
        base: Version | None = None,
        dropping: Collection[str] | None = None,
        batch: BatchId | None = None,
        copied: DataFrame | None = None,
    ) -> Version:
        """Stage the next version without committing it, so that it can be validated first.

        Args:
            rows: A DataFrame, or a small set of metadata records.
            base: The version from which ``rows`` were computed; by default the current one.
            dropping: The partitions of ``base`` to overwrite; by default all. Rows that belong to
                any other partition are appended to it.
            batch: The batch to record as committed by this version.
            copied: Additional rows to write when ``rows`` is a DataFrame. They come from the
                table's own files, which are already partitioned, so they are not shuffled.
        """
        base = base or self.version()
        retained = base.without(dropping)
        updated_folders = {
            partition: [*retained.folders.get(partition, ()), folder]
            for partition, folder in self._write(rows, base, copied).items()
        }
        progress = (
            {_progress_key(batch): [batch.checkpoint, batch.number]} if batch else {}
        )
        return replace(retained, folders=retained.folders | updated_folders).next(
            **progress, **{HIGHEST_KEY: None}
        )

    def publish(self, version: Version) -> None:
        """Commit a version, or raise ``ConcurrentWriteError`` if another writer committed first."""
        path = self._version_path(version.number)
        if not self._storage.create_once(path, json.dumps(asdict(version))):
            raise ConcurrentWriteError(
                f"table {self.spec.name} was changed by another writer"
            )

    def has_batch(self, batch: BatchId | None) -> bool:
        """Return whether a batch is already committed and must be skipped on retry.

        Raises:
            TableError: The stream's checkpoint has changed, so batch numbers are not comparable.
        """
        last_committed = batch and self.version().properties.get(_progress_key(batch))
        if not last_committed:
            return False
        checkpoint, last_number = last_committed
        if checkpoint != batch.checkpoint:
            raise TableError(
                f"table {self.spec.name} took stream {batch.stream} from another checkpoint; "
                "restore that one, or load the stream into new tables"
            )
        return batch.number <= last_number

    def replace(
        self, rows: DataFrame | Records, *, batch: BatchId | None = None
    ) -> None:
        """Truncate and load atomically."""
        if not self.has_batch(batch):
            self.publish(self.draft(rows, batch=batch))

    def append(
        self, rows: DataFrame | Records, *, batch: BatchId | None = None
    ) -> None:
        """Append rows. Passing ``batch`` makes the write idempotent across retries."""
        if not self.has_batch(batch):
            self.publish(self.draft(rows, dropping=(), batch=batch))

    def insert(self, rows: DataFrame) -> None:
        """Append rows, filling each missing column with its default, or null if it has none."""
        base = self.version()
        self.publish(
            self.draft(rows.withColumns(base.fillers(rows)), base=base, dropping=())
        )

    def replace_partitions(self, rows: DataFrame, partitions: Collection[str]) -> None:
        """Overwrite the given partitions from ``rows`` without reading or writing any others."""
        if partitions:
            base = self.version()
            replacement_df = base.layout.within(rows, partitions)
            self.publish(self.draft(replacement_df, base=base, dropping=partitions))

    def compact(self, max_folders: int = 4) -> None:
        """Rewrite partitions that appends have spread over more than ``max_folders`` folders."""
        base = self.version()
        if fragmented := {
            name for name, paths in base.folders.items() if len(paths) > max_folders
        }:
            df = self.read(base, fragmented)
            compacted_df = df if base.layout.column else df.hint("rebalance")
            self.publish(self.draft(compacted_df, base=base, dropping=fragmented))

    def _version_path(self, number: int) -> str:
        return f"{self.folder}/versions/{number:012d}.json"

    def _latest(self) -> Version:
        number = self._storage.last_number(self._version_path, after=-1)
        if number < 0:
            raise TableError(f"table {self.spec.name} does not exist")
        manifest = json.loads(self._storage.read_text(self._version_path(number)))
        return Version(**manifest | {"layout": Layout(**manifest["layout"])})

    def _write(
        self, rows: DataFrame | Records, version: Version, copied: DataFrame | None
    ) -> dict[str, str]:
        """Write ``rows`` and ``copied`` to new folders and return the folder of each partition."""
        folder = f"{self.folder}/data/write={uuid.uuid4().hex}"
        schema = version.schema
        partition_col = version.layout.folder_column
        if not isinstance(rows, DataFrame):
            if not partition_col:
                self._storage.write(
                    f"{folder}/records.parquet", as_parquet(rows, schema)
                )
                return {UNPARTITIONED: folder}
            rows = self.spark.createDataFrame(as_arrow(rows, schema), schema)

        require_columns(rows, schema.names, f"table {self.spec.name}")
        not_null_checks = {
            column.name: self._never_null(column)
            for column in schema
            if not column.nullable
        }

        def prepare_for_write(df: DataFrame) -> DataFrame:
            df = df.to(schema.toNullable()).withColumns(not_null_checks)
            return (
                df.withColumn(partition_col, version.layout.value)
                if partition_col
                else df
            )

        # Rebalancing avoids small files while still splitting a skewed partition across tasks.
        rows = (
            prepare_for_write(rows).hint("rebalance", partition_col)
            if partition_col
            else prepare_for_write(rows)
        )
        write_parquet(
            rows if copied is None else rows.union(prepare_for_write(copied)),
            folder,
            partition_col,
        )
        if not partition_col:
            return {UNPARTITIONED: folder}
        folder_names = (
            name
            for name in self._storage.names_in(folder)
            if name.startswith(f"{partition_col}=")
        )
        return {
            name.removeprefix(f"{partition_col}="): f"{folder}/{name}"
            for name in folder_names
        }

    def _never_null(self, column: StructField) -> Column:
        null_error = raise_error(
            f"column {column.name} of {self.spec.name} must not be null"
        )
        return coalesce(column.name, null_error.cast(column.dataType))


def _place(scan_df: DataFrame, is_managed: bool) -> Column:
    metadata = scan_df.metadataColumn("_metadata")
    size = metadata["file_size"] if is_managed else lit(0).cast("bigint")
    return struct(
        metadata["file_path"].alias("file"),
        metadata["row_index"].alias("number"),
        size.alias("bytes"),
    )


def _progress_key(batch: BatchId) -> str:
    return f"last batch of {batch.stream}"
