"""Helpers for null-safe joins and multi-way unions, which have no DataFrame API shorthand."""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col


def join_on(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str,
    *,
    null_is_key: bool,
) -> DataFrame:
    """Equi-join on ``keys``, keeping the key columns of ``left``; null-safe if ``null_is_key``."""
    if not null_is_key:
        return left.join(right, list(keys), how)
    aliases = {key: f"_other_{key}" for key in keys}
    condition = reduce(
        operator.and_, (col(key).eqNullSafe(col(aliases[key])) for key in keys)
    )
    return left.join(right.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def union_all(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
