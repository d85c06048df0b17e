"""A common interface for file sources in several formats.

A location is any Hadoop-compatible path: a local or HDFS directory, an object store
(``s3a://``, ``abfss://``, ``gs://``) or a file server (``sftp://``, ``ftp://``).
"""

import uuid
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from loadmark.errors import SettingsError
from loadmark.sources.source import Source


@dataclass(frozen=True)
class Format:
    """Reader and writer options that let a file format round-trip data losslessly."""

    names_its_types: bool
    read_options: Mapping[str, str] = field(default_factory=dict)
    write_options: Mapping[str, str] = field(default_factory=dict)


_STRICT_READ_OPTIONS = {"mode": "FAILFAST", "timeZone": "UTC"}
_MICROSECOND_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}
_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# Spark reads an unquoted empty field as this sentinel, then converts the sentinel to null. With
# the default nullValue (an empty string), quoted empty fields would become null too.
_CSV_NULL = uuid.uuid4().hex
# Multiline CSV files are not splittable, so disable multiLine for very large files.
_CSV_READ_OPTIONS = {
    "enforceSchema": "false",
    "multiLine": "true",
    "nullValue": _CSV_NULL,
}

FORMATS = {
    "parquet": Format(names_its_types=True),
    "orc": Format(names_its_types=True),
    "json": Format(False, _STRICT_READ_OPTIONS, _MICROSECOND_TIMESTAMP_OPTIONS),
    "csv": Format(
        False,
        _CSV_OPTIONS | _CSV_READ_OPTIONS | _STRICT_READ_OPTIONS,
        _CSV_OPTIONS | _MICROSECOND_TIMESTAMP_OPTIONS,
    ),
}


@dataclass(frozen=True)
class FileSource(Source):
    """A source that reads a file or directory.

    Attributes:
        schema: DDL schema string. Required for text formats, as the schema is never inferred.
        options: Reader options that extend or override the format's defaults.
    """

    location: str
    format: str = "parquet"
    schema: str | None = None
    options: Mapping[str, str] = field(default_factory=dict)

    def __post_init__(self) -> None:
        if not _get_format(self.format).names_its_types and self.schema is None:
            raise SettingsError(f"source {self.name} needs a declared schema")

    def _scan(self, spark: SparkSession) -> DataFrame:
        options = {**_get_format(self.format).read_options, **self.options}
        return spark.read.load(self.location, self.format, self.schema, **options)


def export(df: DataFrame, location: str, file_format: str) -> None:
    """Write ``df`` to a new directory that a matching ``FileSource`` reads back unchanged."""
    df.write.format(file_format).options(**_get_format(file_format).write_options).save(
        location
    )


def _get_format(name: str) -> Format:
    if name not in FORMATS:
        raise SettingsError(f"unknown format {name!r}; known: {', '.join(FORMATS)}")
    return FORMATS[name]
