"""Slowly changing dimensions.

A dimension has one row per version of a member. A version is valid from ``valid_from``
(inclusive) to ``valid_to`` (exclusive); the latest one is open-ended and has ``is_current`` set.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    least,
    lit,
    max_by,
    struct,
    when,
)

from loadmark.operators.combine import union_all
from loadmark.operators.dedupe import first_per_key, last_per_key
from loadmark.operators.keys import assign_surrogate_keys
from loadmark.operators.ordered import (
    KeyOrder,
    final_value,
    next_value,
    max_before,
    position,
    previous_value,
)
from loadmark.operators.skew import lookup_join
from loadmark.operators.versions import OPEN_END, validity_range_micros

UNKNOWN_MEMBER = -1


@dataclass(frozen=True)
class Dimension:
    """The roles of a dimension's columns.

    Attributes:
        key: The natural key of a member.
        surrogate_key: The key of one version, which facts refer to.
        tracked: Type 2 attributes: a change opens a new version.
        overwritten: Type 1 attributes: a change replaces the value in all versions.
    """

    key: str
    surrogate_key: str
    tracked: tuple[str, ...]
    overwritten: tuple[str, ...] = ()


def versions_from_changes(
    changes_df: DataFrame,
    dimension: Dimension,
    change_time_col: str,
    tiebreakers: Sequence[str],
) -> DataFrame:
    """Build SCD Type 2 history from a change log of full row images, in any arrival order.

    Changes with the same key and timestamp are deduplicated to the highest by ``tiebreakers``.
    Only changes to tracked attributes open a new version. Columns other than Type 1 attributes
    keep the values of the opening change; ``version_no`` numbers a member's versions from 1.
    """
    key = dimension.key
    deduped_df = last_per_key(
        changes_df, [key, change_time_col], tiebreakers
    ).withColumnRenamed(change_time_col, "valid_from")
    key_order = KeyOrder(deduped_df, [key], ["valid_from"])

    state = struct(*dimension.tracked)
    window_funcs = {"_state_before": previous_value(state)}
    if dimension.overwritten:
        window_funcs["_last_image"] = final_value(struct(*dimension.overwritten))
    version_starts_df = (
        key_order.extend(deduped_df, **window_funcs)
        .filter(~state.eqNullSafe(col("_state_before")))
        .withColumns({name: col("_last_image")[name] for name in dimension.overwritten})
        .drop(*window_funcs)
    )
    next_start = next_value(col("valid_from"))
    versions_df = key_order.extend(
        version_starts_df, valid_to=next_start, version_no=position()
    )
    return versions_df.withColumn("is_current", col("valid_to").isNull())


def apply_change_images(
    versions_df: DataFrame,
    images_df: DataFrame,
    dimension: Dimension,
    change_time_col: str,
    max_key: int,
) -> DataFrame:
    """Apply the latest change images, at most one per member, and return the updated dimension.

    An image that is no newer than its member's latest version is ignored, which makes this
    idempotent. A member whose latest version is closed gets a new version even if its
    attributes are unchanged.
    """
    key = dimension.key
    attributes = [*dimension.overwritten, *dimension.tracked]
    state = struct(*dimension.tracked)
    order_by = ["valid_from", dimension.surrogate_key]
    states_df = versions_df.select(key, *order_by, "valid_to", state.alias("_state"))
    latest_df = last_per_key(states_df, [key], order_by)
    is_new = col("valid_from").isNull()
    opens_version = is_new | col("valid_to").isNotNull() | (state != col("_state"))
    accepted_df = (
        images_df.select(key, change_time_col, *attributes)
        .join(latest_df, key, "left")
        .filter(is_new | (col(change_time_col) > col("valid_from")))
        .select(
            key,
            struct(change_time_col, *attributes, opens_version.alias("opens")).alias(
                "_image"
            ),
        )
    )

    image = col("_image")
    closed_at = when(image["opens"], image[change_time_col])
    updates = {
        name: when(image.isNull(), col(name)).otherwise(image[name])
        for name in dimension.overwritten
    }
    updates["valid_to"] = least("valid_to", closed_at)
    updates["is_current"] = col("is_current") & closed_at.isNull()
    existing_df = (
        lookup_join(versions_df, accepted_df, [key])
        .withColumns(updates)
        .select(*versions_df.columns)
    )

    inserts_df = accepted_df.filter(image["opens"]).select(
        key,
        *(image[name].alias(name) for name in attributes),
        image[change_time_col].alias("valid_from"),
        lit(True).alias("is_current"),
    )
    return union_all(
        [
            existing_df,
            assign_surrogate_keys(inserts_df, dimension.surrogate_key, [key], max_key),
        ]
    )


def rebuild_history(
    versions_df: DataFrame,
    changes_df: DataFrame,
    dimension: Dimension,
    change_time_col: str,
    change_id_col: str,
    max_key: int,
) -> DataFrame:
    """Rebuild the history of the tracked attributes, applying each change at its effective time.

    A change overrides a stored version with the same timestamp. A version with the same
    ``valid_from`` as a stored one keeps its surrogate key, so fact references stay valid.
    """
    key = dimension.key
    surrogate_key = dimension.surrogate_key

    def to_change_log(
        df: DataFrame, time_col: str, priority: int, tiebreaker: str
    ) -> DataFrame:
        return df.select(
            key,
            *dimension.tracked,
            col(time_col).alias("_at"),
            lit(priority).alias("_rank"),
            col(tiebreaker).alias("_tie"),
        ).dropna(subset=[key, "_at"])

    change_log_df = to_change_log(versions_df, "valid_from", 0, surrogate_key).union(
        to_change_log(changes_df, change_time_col, 1, change_id_col)
    )
    type2_dimension = Dimension(key, surrogate_key, dimension.tracked)
    history_df = versions_from_changes(
        change_log_df, type2_dimension, "_at", ["_rank", "_tie"]
    )
    existing_keys_df = versions_df.groupBy(key, "valid_from").agg(
        F.max(surrogate_key).alias(surrogate_key)
    )
    keyed_df = history_df.join(existing_keys_df, [key, "valid_from"], "left").select(
        surrogate_key, key, *dimension.tracked, "valid_from", "valid_to", "is_current"
    )
    return assign_surrogate_keys(keyed_df, surrogate_key, [key, "valid_from"], max_key)


def inferred_members(
    facts_df: DataFrame,
    fact_time_col: str,
    versions_df: DataFrame,
    changes_df: DataFrame,
    dimension: Dimension,
    change_time_col: str,
    change_id_col: str,
) -> DataFrame:
    """Infer a first version, without a surrogate key, for each fact key missing from the dimension.

    It starts at the member's earliest fact and takes the attributes of its earliest change. If no
    change has arrived yet, ``is_placeholder`` is set. ``waiting_facts`` counts the member's facts.
    """
    key = dimension.key
    missing_members_df = (
        facts_df.dropna(subset=[key, fact_time_col])
        .groupBy(key)
        .agg(
            F.min(fact_time_col).alias("valid_from"), count("*").alias("waiting_facts")
        )
        .join(versions_df.select(key).distinct(), key, "left_anti")
    )
    images_df = changes_df.select(
        key, change_time_col, change_id_col, *dimension.overwritten, *dimension.tracked
    )
    first_images_df = first_per_key(
        images_df.dropna(subset=[key, change_time_col]),
        [key],
        [change_time_col, change_id_col],
    )
    return (
        missing_members_df.join(first_images_df, key, "left")
        .withColumns(
            {
                "valid_to": lit(None).cast("timestamp"),
                "is_current": lit(True),
                "is_placeholder": col(change_time_col).isNull(),
            }
        )
        .drop(change_time_col, change_id_col)
    )


def rechain_validity_ranges(versions_df: DataFrame, dimension: Dimension) -> DataFrame:
    """Set ``valid_to`` to the member's next ``valid_from`` and mark its latest version as current.

    If versions share a start time, all but the one with the highest surrogate key get empty ranges.
    """
    key_order = KeyOrder(
        versions_df, [dimension.key], ["valid_from", dimension.surrogate_key]
    )
    chained_df = key_order.extend(
        versions_df.drop("valid_to"), valid_to=next_value(col("valid_from"))
    )
    return chained_df.withColumn("is_current", col("valid_to").isNull()).select(
        *versions_df.columns
    )


def find_range_defects(versions_df: DataFrame, dimension: Dimension) -> DataFrame:
    """Check validity ranges and ``is_current`` flags, returning one row per version and ``defect``.

    An ``inverted`` version has an empty range, so it causes neither ``overlap`` nor ``gap``.
    ``no_current`` and ``many_current`` are reported on the member's latest version.
    """
    key = dimension.key
    surrogate_key = dimension.surrogate_key
    start, end = col("_start"), col("_end")
    ranges_df = versions_df.select(
        surrogate_key, key, "valid_from", "is_current", *validity_range_micros()
    )
    with_prior_end_df = KeyOrder(ranges_df, [key], ["_start"]).extend(
        ranges_df, _reach=max_before(when(start < end, end), skip_ties=True)
    )
    range_defect = (
        when(end <= start, "inverted")
        .when(col("_reach") > start, "overlap")
        .when(col("_reach") < start, "gap")
    )
    flag_defect = when(col("is_current") != (end == OPEN_END), "flag")
    version_defects_df = with_prior_end_df.select(
        surrogate_key,
        key,
        "valid_from",
        explode(array(range_defect, flag_defect)).alias("defect"),
    )

    current_count = count_if("is_current")
    member_defects_df = versions_df.groupBy(key).agg(
        max_by(surrogate_key, struct("valid_from", surrogate_key)).alias(surrogate_key),
        F.max("valid_from").alias("valid_from"),
        when(current_count == 0, "no_current")
        .when(current_count > 1, "many_current")
        .alias("defect"),
    )
    return version_defects_df.unionByName(member_defects_df).dropna(subset="defect")
