"""Incrementally maintain per-group counts and sums from batches of change events."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, lit, posexplode, struct, when

from loadmark.functions.amounts import (
    AMOUNT_TYPE,
    add_amounts,
    subtract_amounts,
    sum_or_zero,
)
from loadmark.operators.combine import join_on
from loadmark.operators.dedupe import last_per_key
from loadmark.operators.merge import replace_groups
from loadmark.sources.layout import Layout
from loadmark.sources.storage import WorkFolder
from loadmark.sources.table import BatchId, TableSpec
from loadmark.sources.warehouse import Warehouse


@dataclass(frozen=True)
class Summary:
    """Aggregates ``transactions`` and ``total_amount`` by ``group`` over each item's latest state.

    Two tables accompany the summary table ``name``. ``<name>_states`` stores each item's
    contribution so it can be retracted later, and ``<name>_changes`` is the per-batch changelog.

    Attributes:
        newest_by: The columns that order an item's change events.
        states_by: The partitioning of the state table. A batch rewrites only the partitions
            that it changes.
    """

    name: str
    item: str
    group: str
    amount: str
    newest_by: tuple[str, ...]
    states_by: Layout | None = None

    @property
    def changes_table(self) -> str:
        """The name of the changelog table, which holds each batch's new values and deltas."""
        return f"{self.name}_changes"

    def refresh(self, warehouse: Warehouse, batch_df: DataFrame, batch_no: int) -> None:
        """Apply the next batch. Replaying a batch or resuming an interrupted one is safe.

        The changelog is written first, while the summary and state tables are unchanged. The
        remaining two steps depend only on the changelog and the batch.
        """
        events_df = batch_df.select(self.item, self.group, self.amount, *self.newest_by)
        schema = events_df.schema.toNullable()
        spec = TableSpec(
            f"{self.name}_states", schema, (self.item,), partition_by=self.states_by
        )
        state_table = warehouse.create(spec)
        batch_id = BatchId(batch_no, self.name)
        if state_table.has_batch(batch_id):
            return
        group_type = events_df.schema[self.group].dataType.simpleString()
        summary_ddl = f"{self.group} {group_type}, transactions bigint, total_amount {AMOUNT_TYPE}"
        summary = warehouse.create(TableSpec(self.name, summary_ddl, key=(self.group,)))

        with WorkFolder(warehouse.spark, "summary") as work_dir:
            updates_df = work_dir.keep(
                self._newer_states(events_df, state_table.read())
            )
            changes_df = self._changes(
                self._deltas(updates_df), summary.read(), batch_no
            )
            warehouse.append(self.changes_table, changes_df, batch=batch_id)
            changelog_df = warehouse.read(self.changes_table).filter(
                col("batch_no") == batch_no
            )
            nonempty_df = changelog_df.filter(col("transactions") > 0)
            replace_groups(
                summary, changelog_df.select(self.group), nonempty_df, batch_id=batch_id
            )
            replace_groups(
                state_table, updates_df.select(self.item), updates_df, batch_id=batch_id
            )

    @property
    def _share(self) -> Column:
        return struct(self.group, self.amount)

    def _newer_states(self, events_df: DataFrame, states_df: DataFrame) -> DataFrame:
        """Return each item's latest event if it is newer than the stored state.

        The ``old_share`` column holds the item's previous contribution, if any.
        """
        rank = struct(*self.newest_by)
        old_df = states_df.select(
            self.item, rank.alias("old_rank"), self._share.alias("old_share")
        )
        return (
            last_per_key(events_df, [self.item], self.newest_by)
            .join(old_df, self.item, "left")
            .filter(col("old_rank").isNull() | (rank > col("old_rank")))
            .drop("old_rank")
        )

    def _deltas(self, df: DataFrame) -> DataFrame:
        contributions_df = df.select(
            posexplode(array(self._share, "old_share")).alias("side", "share")
        )
        is_added = col("side") == 0
        amount = col("share")[self.amount]
        added, retracted = (
            sum_or_zero(when(cond, amount)) for cond in (is_added, ~is_added)
        )
        return (
            contributions_df.dropna(subset="share")
            .groupBy(col("share")[self.group].alias(self.group))
            .agg(
                F.sum(when(is_added, 1).otherwise(-1)).alias("delta_transactions"),
                subtract_amounts(added, retracted).alias("delta_amount"),
            )
            .filter((col("delta_transactions") != 0) | (col("delta_amount") != 0))
        )

    def _changes(
        self, deltas_df: DataFrame, summary_df: DataFrame, batch_no: int
    ) -> DataFrame:
        transactions = coalesce("transactions", lit(0)) + col("delta_transactions")
        return join_on(
            deltas_df, summary_df, [self.group], "left", null_is_key=True
        ).select(
            lit(batch_no).alias("batch_no"),
            self.group,
            transactions.alias("transactions"),
            add_amounts(col("total_amount"), col("delta_amount")).alias("total_amount"),
            "delta_transactions",
            "delta_amount",
        )
