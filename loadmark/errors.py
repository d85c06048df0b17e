"""Exceptions raised by the library."""

from collections.abc import Iterable

from pyspark.sql import DataFrame


class LoadmarkError(Exception):
    """Base class for all loadmark exceptions."""


class SettingsError(LoadmarkError):
    """A setting or argument is unknown, malformed or conflicts with another."""


class MissingColumnError(SettingsError):
    """A setting references a column that does not exist in the table."""


class QualityError(LoadmarkError):
    """The data failed a quality check and must not be published."""


class NoMarkError(LoadmarkError):
    """An incremental run was requested for a target that has never been loaded."""


class TableError(LoadmarkError):
    """A stored table is missing or is not in the expected state."""


class ConcurrentWriteError(TableError):
    """Another writer published the table after this writer read it."""


def require_columns(df: DataFrame, columns: Iterable[str], required_by: str) -> None:
    """Fail fast if any of ``columns`` is missing from ``df``.

    A dotted name refers to a struct field; only its top-level column is checked.
    """
    existing = set(df.columns)
    missing = [name for name in columns if not {name, name.split(".")[0]} & existing]
    if missing:
        raise MissingColumnError(
            f"{required_by} needs missing column(s): {', '.join(missing)}"
        )
