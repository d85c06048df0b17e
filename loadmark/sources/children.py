"""Expose multiple child tables as a single parent view."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from loadmark.operators.combine import union_all


def create_parent_view(view_name: str, children: Mapping[str, DataFrame]) -> DataFrame:
    """Register a temp view that unions the children, with each row's source table in ``child``.

    Columns are matched by name and widened to a common type; missing columns are null.
    Filtering on ``child`` lets Spark skip scanning the other child tables.
    """
    labelled_dfs = [
        df.select(lit(child).alias("child"), "*") for child, df in children.items()
    ]
    parent_df = union_all(labelled_dfs)
    parent_df.createOrReplaceTempView(view_name)
    return parent_df.sparkSession.table(view_name)
