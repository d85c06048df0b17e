"""Table partitioning schemes, which map rows to partition directories."""

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_max,
    array_min,
    coalesce,
    col,
    date_add,
    date_sub,
    lit,
    pmod,
    split,
    unix_date,
    xxhash64,
)

from loadmark.errors import SettingsError
from loadmark.functions.dates import midnight, utc_date

# Spark's directory name for null partition values.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# Name of the single partition of an unpartitioned table.
UNPARTITIONED = ""


@dataclass(frozen=True)
class Layout:
    """A table's partitioning scheme.

    By default there is one partition per value of an integer or date ``column``. Without a
    column, the table is unpartitioned.

    Attributes:
        days: Partition a timestamp column into ranges of this many UTC days.
        buckets: Hash-partition an integer or string column into this many buckets.
        fixed: Declares that the column's value never changes for a given key, so a merge only
            needs to scan the partitions present in its batch.
    """

    column: str | None = None
    days: int = 0
    buckets: int = 0
    fixed: bool = False

    def __post_init__(self) -> None:
        if self.days and self.buckets:
            raise SettingsError("a table is partitioned either by days or by buckets")

    @property
    def folder_column(self) -> str | None:
        """The column name used in ``column=value`` partition directories."""
        suffix = "_from" if self.days else "_bucket" if self.buckets else ""
        return self.column and self.column + suffix

    @property
    def value(self) -> Column:
        """The expression for a row's partition value."""
        if self.days:
            day = utc_date(self.column)
            return date_sub(day, pmod(unix_date(day), lit(self.days)))
        if self.buckets:
            return pmod(xxhash64(col(self.column).cast("string")), lit(self.buckets))
        return col(self.column) if self.column else lit(UNPARTITIONED)

    @property
    def partition(self) -> Column:
        """The expression for a row's partition name."""
        return coalesce(self.value.cast("string"), lit(NULL_PARTITION))

    def require_fit(self, column_type: str) -> None:
        """Validate that the partition column's type produces simple, stable directory names."""
        integer_types = "tinyint", "smallint", "int", "bigint"
        allowed_types = (
            ("timestamp",)
            if self.days
            else (*integer_types, "string" if self.buckets else "date")
        )
        if column_type not in allowed_types:
            raise SettingsError(
                f"{self} needs a column of type {' or '.join(allowed_types)}"
            )

    def partitions_of(self, df: DataFrame) -> set[str]:
        """Return the distinct partition names of the rows in ``df``."""
        if not self.column:
            return {UNPARTITIONED}
        return {name for (name,) in df.select(self.partition).distinct().collect()}

    def within(self, df: DataFrame, partitions: Collection[str]) -> DataFrame:
        """Filter ``df`` to the given partitions when its files are not partitioned this way."""
        if self.days and NULL_PARTITION not in partitions:
            # A simple range predicate is pushed down to the scan, which skips out-of-range data.
            start_dates = split(lit(",".join(partitions)), ",").cast("array<date>")
            start = array_min(start_dates)
            end = date_add(array_max(start_dates), self.days)
            df = df.filter(col(self.column).between(midnight(start), midnight(end)))
        return self._where(df, "IN", partitions)

    def outside(self, df: DataFrame, partitions: Collection[str]) -> DataFrame:
        """Exclude the given partitions from ``df``; the complement of ``within``."""
        return self._where(df, "NOT IN", partitions) if partitions else df

    def _where(
        self, df: DataFrame, operator: str, partitions: Collection[str]
    ) -> DataFrame:
        quoted_names = ", ".join(f"'{name}'" for name in sorted(partitions))
        labelled_df = df.withColumn("_partition", self.partition)
        return labelled_df.filter(f"_partition {operator} ({quoted_names})").drop(
            "_partition"
        )
