"""Dry run that reports what a load would do without writing anything."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, least, lit, when

from loadmark.errors import NoMarkError
from loadmark.operators.transform import FAULT
from loadmark.plans.arguments import NEXT_WINDOW, LoadRequest
from loadmark.plans.batches import key_profile
from loadmark.plans.load import LoadJob
from loadmark.session import create_small_df

PREVIEW_COLUMNS = (
    "finding string, records bigint, data_min_date timestamp, data_max_date timestamp"
)


def preview(job: LoadJob, request: LoadRequest = NEXT_WINDOW) -> DataFrame:
    """Count the rows in the load window by ``finding``: bad, repeated, insert or update.

    The data dates are clamped to the window. The result is empty if a missing watermark would
    prevent the run from starting.
    """
    settings = job.settings
    spark = job.warehouse.spark
    key_cols = list(job.settings.target.key)
    now = job.ledger.clock()
    try:
        target_state = job.ledger.position(settings.target.name)
        window = settings.windows.next_window(request, target_state, now)
    except NoMarkError:
        return create_small_df(spark, [], PREVIEW_COLUMNS)

    finding = (
        when(col(FAULT).isNotNull(), "bad")
        .when(col("rows") > 1, "repeated")
        .when(col("_is_stored"), "update")
        .otherwise("insert")
    )
    return (
        key_profile(settings.clean(settings.extract(spark, window, now)), settings)
        .join(
            job.target.read().select(*key_cols, lit(True).alias("_is_stored")),
            key_cols,
            "left",
        )
        .groupBy(finding.alias("finding"))
        .agg(
            F.sum("rows").alias("records"),
            greatest(F.min("first"), lit(window.start)).alias("data_min_date"),
            least(F.max("last"), lit(window.end)).alias("data_max_date"),
        )
    )
