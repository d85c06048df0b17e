"""Declarative data quality checks that are evaluated together.

All row-level and aggregate checks share a single pass over the data. Each key check needs its
own shuffle, limited to the key columns and preceded by a map-side partial count.
"""

import operator
from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    explode,
    inline,
    isnan,
    lit,
    struct,
    when,
)
from pyspark.sql.types import AtomicType, DataType, DoubleType, FloatType, StructType

from loadmark.errors import QualityError, require_columns
from loadmark.functions.amounts import sum_or_zero
from loadmark.functions.text import is_full_match
from loadmark.operators.combine import union_all


def any_null(columns: Sequence[str]) -> Column:
    """Return true if any of the columns is null."""
    return reduce(operator.or_, (col(name).isNull() for name in columns))


def is_missing(value: Column, data_type: DataType) -> Column:
    """Return true for null or floating-point NaN. Empty strings do not count as missing."""
    is_float = isinstance(data_type, (FloatType, DoubleType))
    return value.isNull() | isnan(value) if is_float else value.isNull()


@dataclass(frozen=True)
class Check(ABC):
    """Base class for data quality checks on a table."""

    name: str

    @property
    def needs(self) -> Sequence[str]:
        """The columns required by the check."""
        return ()


class AggregateCheck(Check):
    """A check evaluated as a single aggregate over the whole table."""

    @abstractmethod
    def violations(self, df: DataFrame) -> Column:
        """Return an aggregate expression for the violation count, 0 if the check passes."""


class RowRule(AggregateCheck):
    """A check evaluated independently for each row."""

    @abstractmethod
    def broken(self, df: DataFrame) -> Column:
        """Return true for violating rows. A null result, e.g. from a null input, passes."""

    def violations(self, df: DataFrame) -> Column:
        return count_if(self.broken(df))


class KeyCheck(Check):
    """A check evaluated on rows grouped by key columns."""

    @abstractmethod
    def assess(
        self, key_counts: DataFrame, parents: Mapping[str, DataFrame]
    ) -> DataFrame:
        """Add ``violations`` to ``key_counts``, which has the key columns and a ``rows`` count."""


@dataclass(frozen=True)
class HasColumns(AggregateCheck):
    """Check the schema against a DDL string, counting missing columns and type mismatches."""

    declared: str

    def violations(self, df: DataFrame) -> Column:
        actual_types = dict(df.dtypes)
        expected = StructType.fromDDL(self.declared)
        return lit(
            sum(actual_types.get(c.name) != c.dataType.simpleString() for c in expected)
        )


@dataclass(frozen=True)
class RowCount(AggregateCheck):
    """Check that the row count is within the inclusive bounds."""

    at_least: int = 0
    at_most: int | None = None

    def violations(self, df: DataFrame) -> Column:
        count = F.count("*")
        exceeds_max = lit(False) if self.at_most is None else count > self.at_most
        return ((count < self.at_least) | exceeds_max).cast("int")


@dataclass(frozen=True)
class SumEquals(AggregateCheck):
    """Check that a column sums exactly to a control total."""

    column: str
    expected: Any

    @property
    def needs(self) -> Sequence[str]:
        return (self.column,)

    def violations(self, df: DataFrame) -> Column:
        return (sum_or_zero(self.column) != lit(self.expected)).cast("int")


@dataclass(frozen=True)
class NotNull(RowRule):
    """Check that none of the columns is null or NaN."""

    columns: Sequence[str]

    @property
    def needs(self) -> Sequence[str]:
        return self.columns

    def broken(self, df: DataFrame) -> Column:
        fields = df.select(*self.columns).schema
        missing = (is_missing(col(n), f.dataType) for n, f in zip(self.columns, fields))
        return reduce(operator.or_, missing)


@dataclass(frozen=True)
class ValueRule(RowRule):
    """A row-level rule on the value of a single column."""

    column: str

    @property
    def needs(self) -> Sequence[str]:
        return (self.column,)


@dataclass(frozen=True)
class InRange(ValueRule):
    """Check that the value satisfies every specified bound."""

    at_least: Any = None
    at_most: Any = None
    below: Any = None

    def broken(self, df: DataFrame) -> Column:
        value = col(self.column)
        bounds = {
            operator.lt: self.at_least,
            operator.gt: self.at_most,
            operator.ge: self.below,
        }
        out_of_range = (
            op(value, bound) for op, bound in bounds.items() if bound is not None
        )
        return reduce(operator.or_, out_of_range, lit(False))


@dataclass(frozen=True)
class Matches(ValueRule):
    """Check that the entire string matches a regular expression."""

    pattern: str

    def broken(self, df: DataFrame) -> Column:
        return ~is_full_match(col(self.column), self.pattern)


@dataclass(frozen=True)
class OneOf(ValueRule):
    """Check that the value exactly matches one of the allowed values."""

    values: Sequence[Any]

    def broken(self, df: DataFrame) -> Column:
        return ~col(self.column).isin(*self.values)


@dataclass(frozen=True)
class NotBefore(ValueRule):
    """Check that the value is not less than that of another column."""

    other: str

    @property
    def needs(self) -> Sequence[str]:
        return (self.column, self.other)

    def broken(self, df: DataFrame) -> Column:
        return col(self.column) < col(self.other)


@dataclass(frozen=True)
class NoDuplicates(KeyCheck):
    """Check for duplicate keys, counting all but one row per key. Nulls compare equal."""

    columns: Sequence[str]

    @property
    def needs(self) -> Sequence[str]:
        return self.columns

    def assess(
        self, key_counts: DataFrame, parents: Mapping[str, DataFrame]
    ) -> DataFrame:
        return key_counts.withColumn("violations", col("rows") - 1)


@dataclass(frozen=True)
class UniqueConstraint(NoDuplicates):
    """Check a SQL UNIQUE or PRIMARY KEY constraint, counting all rows with a duplicate key.

    A key containing a null satisfies UNIQUE but violates PRIMARY KEY.
    """

    primary: bool = False

    def assess(
        self, key_counts: DataFrame, parents: Mapping[str, DataFrame]
    ) -> DataFrame:
        is_violation = when(any_null(self.columns), self.primary).otherwise(
            col("rows") > 1
        )
        return key_counts.withColumn(
            "violations", when(is_violation, col("rows")).otherwise(0)
        )


@dataclass(frozen=True)
class ForeignKey(KeyCheck):
    """Check that every non-null value exists in ``parent_column`` of the ``parent`` table."""

    column: str
    parent: str
    parent_column: str

    @property
    def needs(self) -> Sequence[str]:
        return (self.column,)

    def assess(
        self, key_counts: DataFrame, parents: Mapping[str, DataFrame]
    ) -> DataFrame:
        parent_df = parents[self.parent]
        require_columns(parent_df, [self.parent_column], f"check {self.name}")
        parent_keys = parent_df.select(
            col(self.parent_column).alias("_parent")
        ).distinct()
        value = col(self.column)
        is_orphan = value.isNotNull() & col("_parent").isNull()
        return key_counts.join(parent_keys, value == col("_parent"), "left").withColumn(
            "violations", when(is_orphan, col("rows")).otherwise(0)
        )


def run_checks(
    df: DataFrame,
    checks: Sequence[Check],
    parents: Mapping[str, DataFrame] | None = None,
    *,
    witness: str | None = None,
) -> DataFrame:
    """Return one row per check: ``check_name``, ``rows_checked``, ``violations`` and ``passed``.

    A ``HasColumns`` failure does not stop the other checks. They treat a missing column as all
    null. A column of the wrong type is cast to the declared type, with null where the cast fails.
    Only checks compatible with its actual type see the raw values: null, duplicate and string
    checks.

    Args:
        parents: The tables referenced by foreign keys, by name.
        witness: A column whose minimum value among the violating rows is reported as ``witness``.
    """
    conformed_df, checks = _with_declared_columns(df, checks)
    for check in checks:
        require_columns(conformed_df, check.needs, f"check {check.name}")
    witness_col = col(witness) if witness else lit(None).cast("bigint")

    results = [
        _evaluate_key_check(conformed_df, check, parents or {}, witness_col)
        for check in checks
        if isinstance(check, KeyCheck)
    ]
    aggregate_checks = [check for check in checks if isinstance(check, AggregateCheck)]
    if aggregate_checks:
        agg_exprs = [
            _check_result(
                check,
                df if isinstance(check, HasColumns) else conformed_df,
                witness_col,
            )
            for check in aggregate_checks
        ]
        results.append(
            conformed_df.agg(array(*agg_exprs).alias("all")).select(inline("all"))
        )
    report = union_all(results).withColumn("passed", col("violations") == 0)
    return report if witness else report.drop("witness")


def require_passed(results: DataFrame, subject: str) -> int:
    """Return the row count from ``run_checks`` results; raise ``QualityError`` on any failure."""
    result_rows = results.collect()
    failed = sorted(
        f"{row.check_name} ({row.violations})" for row in result_rows if not row.passed
    )
    if failed:
        raise QualityError(f"{subject} failed: {', '.join(failed)}")
    return result_rows[0].rows_checked if result_rows else 0


def primary_key(columns: Sequence[str]) -> Check:
    """Build a check that the columns form a unique, non-null key."""
    return UniqueConstraint(
        f"null or repeated {', '.join(columns)}", columns, primary=True
    )


def require_key(df: DataFrame, columns: Sequence[str], subject: str) -> int:
    """Return the row count; raise ``QualityError`` if the columns are not a valid primary key."""
    return require_passed(run_checks(df, [primary_key(columns)]), subject)


def require_unique(df: DataFrame, columns: Sequence[str]) -> None:
    """Raise ``QualityError`` on duplicate keys, reporting the key columns and excess row count."""
    check = NoDuplicates(f"excess rows by {', '.join(columns)}", columns)
    require_passed(run_checks(df, [check]), "the uniqueness check")


def require_filled(df: DataFrame, columns: Sequence[str]) -> None:
    """Raise ``QualityError`` on null or NaN values, listing each affected column."""
    checks = [NotNull(f"nulls in {name}", [name]) for name in columns]
    if checks:
        require_passed(run_checks(df, checks), "the null check")


def find_rule_violations(
    df: DataFrame, rules: Sequence[RowRule], columns: Sequence[str]
) -> DataFrame:
    """Return the selected ``columns`` of each row, once per violated ``rule_name``."""
    for rule in rules:
        require_columns(df, rule.needs, f"rule {rule.name}")
    rule_names = array(*(when(rule.broken(df), rule.name) for rule in rules))
    return df.select(*columns, explode(rule_names).alias("rule_name")).dropna(
        subset="rule_name"
    )


def find_orphans(
    df: DataFrame, foreign_key: ForeignKey, parents: Mapping[str, DataFrame]
) -> DataFrame:
    """Return the orphaned foreign key values as strings, each with its ``child_rows`` count."""
    require_columns(df, foreign_key.needs, f"relation {foreign_key.name}")
    key_counts = df.groupBy(foreign_key.column).agg(F.count("*").alias("rows"))
    return (
        foreign_key.assess(key_counts, parents)
        .filter(col("violations") > 0)
        .select(
            lit(foreign_key.name).alias("relation"),
            col(foreign_key.column).cast("string").alias("orphan_value"),
            col("violations").alias("child_rows"),
        )
    )


def _with_declared_columns(
    df: DataFrame, checks: Sequence[Check]
) -> tuple[DataFrame, list[Check]]:
    """Conform ``df`` to the declared schema and return it with the checks adapted to match."""
    schemas = (
        StructType.fromDDL(c.declared) for c in checks if isinstance(c, HasColumns)
    )
    declared_types = {
        field.name: field.dataType for schema in schemas for field in schema
    }
    dtypes = dict(df.dtypes)
    column_exprs = {}
    raw_names = {}
    for name, data_type in declared_types.items():
        if dtypes.get(name) != data_type.simpleString():
            is_castable = name in dtypes and isinstance(data_type, AtomicType)
            string_value = col(name).cast("string") if is_castable else lit(None)
            column_exprs[name] = string_value.try_cast(data_type)
            if name in dtypes:
                raw_names[name] = f"_untouched_{name}"
                column_exprs[raw_names[name]] = col(name)

    def use_raw_columns(check: Check) -> Check:
        if isinstance(check, NotNull | NoDuplicates):
            return replace(
                check, columns=[raw_names.get(name, name) for name in check.columns]
            )
        is_string_enum = isinstance(check, OneOf) and all(
            isinstance(v, str) for v in check.values
        )
        if (is_string_enum or isinstance(check, Matches)) and dtypes.get(
            check.column
        ) == "string":
            return replace(check, column=raw_names.get(check.column, check.column))
        return check

    return df.withColumns(column_exprs), list(map(use_raw_columns, checks))


def _check_result(check: AggregateCheck, df: DataFrame, witness_col: Column) -> Column:
    is_violation = check.broken(df) if isinstance(check, RowRule) else lit(False)
    return struct(
        lit(check.name).alias("check_name"),
        F.count("*").alias("rows_checked"),
        check.violations(df).cast("bigint").alias("violations"),
        F.min(when(is_violation, witness_col)).alias("witness"),
    )


def _evaluate_key_check(
    df: DataFrame,
    check: KeyCheck,
    parents: Mapping[str, DataFrame],
    witness_col: Column,
) -> DataFrame:
    key_counts = df.groupBy(*check.needs).agg(
        F.count("*").alias("rows"), F.min(witness_col).alias("witness")
    )
    return check.assess(key_counts, parents).agg(
        lit(check.name).alias("check_name"),
        sum_or_zero("rows").alias("rows_checked"),
        sum_or_zero("violations").alias("violations"),
        F.min(when(col("violations") > 0, col("witness"))).alias("witness"),
    )
