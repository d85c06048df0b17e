"""Config-driven cleaning, type conversion and validation of a batch."""

from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field, fields, replace
from typing import Any, Self

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, greatest, lit, struct, when
from pyspark.sql.types import ArrayType, DataType, MapType, StringType, StructType

from loadmark.errors import QualityError, SettingsError, require_columns
from loadmark.functions import convert, text
from loadmark.functions.convert import Conversion
from loadmark.functions.dates import strftime
from loadmark.functions.payloads import to_json_string
from loadmark.operators.checks import is_missing, require_unique
from loadmark.operators.dedupe import first_per_key

FAULT, UNREADABLE = "_fault", "_unreadable"
DUPLICATE_ACTIONS = ("raise", "drop")


@dataclass(frozen=True)
class Transform:
    """Column transformations for a batch, applied in the order of the attributes.

    Steps refer to columns by their renamed, lowercased names. A step with no columns is a no-op,
    and every step preserves nulls.

    Attributes:
        rename: Mapping from source column name to new name.
        lowercase: Whether to lowercase all column names.
        strip: Columns to trim of surrounding whitespace; non-string columns are skipped.
        replace_backslashes: Columns in which each backslash becomes ``backslash_replacement``.
        escape_backslashes: Columns in which each backslash is doubled.
        sanitize: Columns in which each sequence of CR, LF and tab becomes ``placeholder``.
        format_dates: Mapping from column to the strftime pattern that formats it as a UTC string.
        timestamps: Columns to convert to timestamps; values without a time zone are read as UTC.
        dates: Columns to convert to dates.
        date_formats: Patterns such as ``MM/dd/yyyy`` that the three steps above use to parse
            non-ISO dates. The first pattern that yields a valid date is used.
        integers: Mapping from column to the integer type to convert it to.
        floats: Columns to convert to finite doubles.
        null_if_unreadable: Columns whose conversion failures do not invalidate the row. A load
            reports the failed values in the ``<target>_unreadable`` table.
        json: Columns to serialize as JSON if they are structs, arrays or maps.
        required: Columns that must not be null.
        unique: Columns that form a unique key. ``on_duplicates`` is ``raise`` or ``drop``;
            ``drop`` keeps the first row ordered by ``first_by`` (default: all other columns).
    """

    rename: Mapping[str, str] = field(default_factory=dict)
    lowercase: bool = True
    strip: Sequence[str] = ()
    replace_backslashes: Sequence[str] = ()
    backslash_replacement: str = ""
    escape_backslashes: Sequence[str] = ()
    sanitize: Sequence[str] = ()
    placeholder: str = " "
    format_dates: Mapping[str, str] = field(default_factory=dict)
    timestamps: Sequence[str] = ()
    dates: Sequence[str] = ()
    date_formats: Sequence[str] = ()
    integers: Mapping[str, str] = field(default_factory=dict)
    floats: Sequence[str] = ()
    null_if_unreadable: Sequence[str] = ()
    json: Sequence[str] = ()
    required: Sequence[str] = ()
    unique: Sequence[str] = ()
    on_duplicates: str = "raise"
    first_by: Sequence[str] = ()

    def __post_init__(self) -> None:
        if self.on_duplicates not in DUPLICATE_ACTIONS:
            raise SettingsError(
                f"unknown action {self.on_duplicates!r} for duplicates; "
                f"known: {', '.join(DUPLICATE_ACTIONS)}"
            )

    @classmethod
    def from_settings(cls, settings: Mapping[str, Any]) -> Self:
        """Build a transform from a parsed TOML, JSON or YAML mapping keyed by attribute name."""
        unknown = sorted(set(settings) - {step.name for step in fields(cls)})
        if unknown:
            raise SettingsError(f"unknown transform setting(s): {', '.join(unknown)}")
        return cls(**settings)

    def apply(self, df: DataFrame) -> DataFrame:
        """Transform ``df``, raising ``QualityError`` on invalid rows or duplicate keys."""
        flagged_df = self.flag(df)
        if errors := describe_faults(dict(flagged_df.groupBy(FAULT).count().collect())):
            raise QualityError("; ".join(errors))
        return self.deduplicate(flagged_df.drop(FAULT, UNREADABLE))

    def deduplicate(self, df: DataFrame) -> DataFrame:
        """Run only the final step: enforce the ``unique`` key on already transformed rows."""
        if not self.unique:
            return df
        if self.on_duplicates == "raise":
            require_unique(df, self.unique)
            return df
        non_key_columns = [name for name in df.columns if name not in self.unique]
        if not non_key_columns:
            return df.distinct()
        return first_per_key(df, self.unique, self.first_by or non_key_columns)

    def flag(self, df: DataFrame, *, raw_as: str | None = None) -> DataFrame:
        """Transform all rows in a single projection and flag the invalid ones.

        The added ``FAULT`` column holds one validation error per invalid row, or null if valid.
        Values that fail conversion become null. For ``null_if_unreadable`` columns, the added
        ``UNREADABLE`` column lists each ``column_name`` with its failed ``value`` (null if none).

        Args:
            raw_as: Name of an extra column that holds the original row as a struct.
        """
        source_names = self._original_names(df)
        renamed_df = df.toDF(*source_names)
        require_columns(renamed_df, self._configured_columns(), "the transform")
        types = {column.name: column.dataType for column in renamed_df.schema}
        exprs = {new: col(f"`{old}`") for new, old in source_names.items()}

        strip_columns = [
            name for name in self.strip if isinstance(types[name], StringType)
        ]
        for columns, clean in self._text_steps(strip_columns):
            for name in columns:
                exprs[name], types[name] = (
                    clean(exprs[name].cast("string")),
                    StringType(),
                )

        errors, failures = [], []
        for name, conversion in self._conversions(exprs, types):
            if name in self.null_if_unreadable:
                value = when(conversion.failed, exprs[name].cast("string"))
                failures.append(
                    struct(lit(name).alias("column_name"), value.alias("value"))
                )
            else:
                errors.append(when(conversion.failed, f"unreadable {name}"))
            exprs[name] = conversion.value
        for name in self.json:
            if isinstance(types[name], (StructType, ArrayType, MapType)):
                exprs[name] = to_json_string(exprs[name])
        for name in self.required:
            errors.append(when(is_missing(exprs[name], types[name]), f"null {name}"))

        extra_columns = [struct("*").alias(raw_as)] if raw_as else []
        extra_columns += [array(*failures).alias(UNREADABLE)] if failures else []
        # Unlike coalesce, greatest evaluates all its arguments, so Spark reuses each conversion
        # for both the value and the error. Pad with nulls, as it needs at least two arguments.
        no_error = lit(None).cast("string")
        error = greatest(*errors, no_error, no_error).alias(FAULT)
        return df.select(
            *(expr.alias(name) for name, expr in exprs.items()), error, *extra_columns
        )

    def new_name(self, column: str) -> str:
        """Return the output name of a source column."""
        name = self.rename.get(column, column)
        return name.lower() if self.lowercase else name

    def unchanged_columns(self, df: DataFrame) -> dict[str, str]:
        """Map source names to output names for columns whose values pass through unchanged."""
        changed = self._changed_columns()
        return {
            old: new
            for new, old in self._original_names(df).items()
            if new not in changed
        }

    def _original_names(self, df: DataFrame) -> dict[str, str]:
        require_columns(df, self.rename, "renaming")
        names = [self.new_name(column) for column in df.columns]
        duplicates = sorted(name for name, count in Counter(names).items() if count > 1)
        if duplicates:
            raise SettingsError(
                f"the transform gives several columns the name {', '.join(duplicates)}"
            )
        return dict(zip(names, df.columns))

    def _configured_columns(self) -> list[str]:
        return [*self._changed_columns(), *self.required, *self.unique, *self.first_by]

    def _changed_columns(self) -> list[str]:
        cleaned = [
            *self.strip,
            *self.replace_backslashes,
            *self.escape_backslashes,
            *self.sanitize,
        ]
        temporal = [*self.format_dates, *self.timestamps, *self.dates]
        converted = [
            *temporal,
            *self.integers,
            *self.floats,
            *self.null_if_unreadable,
            *self.json,
        ]
        return [*cleaned, *converted]

    def _text_steps(
        self, strip_columns: Sequence[str]
    ) -> list[tuple[Sequence[str], Callable[[Column], Column]]]:
        return [
            (strip_columns, text.strip),
            (
                self.replace_backslashes,
                lambda value: text.replace_backslashes(
                    value, self.backslash_replacement
                ),
            ),
            (self.escape_backslashes, text.escape_backslashes),
            (self.sanitize, lambda value: text.sanitize(value, self.placeholder)),
        ]

    def _conversions(
        self, exprs: Mapping[str, Column], types: Mapping[str, DataType]
    ) -> list[tuple[str, Conversion]]:
        def as_string(name: str) -> Column:
            return exprs[name].cast("string")

        def as_timestamp(name: str) -> Conversion:
            return convert.coerce_to_timestamp(
                exprs[name], types[name], self.date_formats
            )

        conversions = []
        for name, pattern in self.format_dates.items():
            parsed = as_timestamp(name)
            conversions.append(
                (name, replace(parsed, value=strftime(parsed.value, pattern)))
            )
        conversions += [(name, as_timestamp(name)) for name in self.timestamps]
        conversions += [
            (name, convert.to_date(as_string(name), self.date_formats))
            for name in self.dates
        ]
        conversions += [
            (name, convert.to_integer(as_string(name), integer_type))
            for name, integer_type in self.integers.items()
        ]
        return conversions + [
            (name, convert.to_float(as_string(name))) for name in self.floats
        ]


def describe_faults(error_counts: Mapping[str | None, int]) -> list[str]:
    """Return a message with the row count for each non-null ``FAULT`` value."""
    return sorted(
        f"{error} in {count} row(s)" for error, count in error_counts.items() if error
    )
