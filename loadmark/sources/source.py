"""The base interface for data sources, supporting full and incremental reads."""

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from loadmark.errors import require_columns
from loadmark.sources.window import LoadWindow


@dataclass(frozen=True)
class Source(ABC):
    """Base class for data sources.

    Attributes:
        name: The source's identifier in the ledger.
        columns: The columns to read. Defaults to all columns.
    """

    name: str
    columns: tuple[str, ...] = field(default=(), kw_only=True)

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all rows from the source."""
        return self._declared(self._scan(spark))

    def read_changes(
        self, spark: SparkSession, timestamp_columns: Sequence[str], window: LoadWindow
    ) -> DataFrame:
        """Read rows with any change timestamp in ``window``, pushing the filter down to the scan."""
        df = self._scan_for_window(spark, timestamp_columns, window)
        require_columns(df, timestamp_columns, f"source {self.name}")
        return self._declared(df.filter(window.holds_any(df, timestamp_columns)))

    @abstractmethod
    def _scan(self, spark: SparkSession) -> DataFrame:
        """Return all rows and columns of the source."""

    def _scan_for_window(
        self, spark: SparkSession, timestamp_columns: Sequence[str], window: LoadWindow
    ) -> DataFrame:
        """Return the same data as ``_scan``, partitioned for reading ``window`` efficiently."""
        return self._scan(spark)

    def _declared(self, df: DataFrame) -> DataFrame:
        require_columns(df, self.columns, f"source {self.name}")
        return df.select(*self.columns) if self.columns else df


@dataclass(frozen=True)
class ConnectorSource(Source):
    """A source read through any connector on Spark's classpath, such as a cloud warehouse table.

    Attributes:
        connector: The connector's format name, for example ``bigquery``.
    """

    connector: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def _scan(self, spark: SparkSession) -> DataFrame:
        return spark.read.format(self.connector).options(**self.options).load()
