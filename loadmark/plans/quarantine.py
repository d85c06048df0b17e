"""Reprocess quarantined rows after they have been corrected.

The step order makes a release safe to retry after a failure at any point. Outcomes are recorded
first, while the target is unchanged. The rows are then upserted into the target, which is
idempotent, and only after that are they removed from quarantine.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, max_by, struct, when

from loadmark.operators.dedupe import last_per_key
from loadmark.operators.merge import upsert
from loadmark.operators.skew import lookup_join
from loadmark.operators.transform import FAULT
from loadmark.plans.batches import REPEATED, SUPERSEDED, quarantine_name
from loadmark.plans.load import LoadJob
from loadmark.sources.storage import WorkFolder
from loadmark.sources.table import Table, TableSpec

WAITING = "waiting"
STILL_BAD = "still_bad"
INSERTED = "inserted"
UPDATED = "updated"


def latest_corrections(
    corrections_df: DataFrame, id_col: str, order_cols: list[str]
) -> DataFrame:
    """Return one row per ``id_col`` with each column's latest non-null value by ``order_cols``."""
    latest_values = [
        max_by(name, when(col(name).isNotNull(), struct(*order_cols))).alias(name)
        for name in corrections_df.drop(id_col, *order_cols).columns
    ]
    return corrections_df.groupBy(id_col).agg(*latest_values)


@dataclass(frozen=True)
class QuarantineRelease:
    """Applies corrections to the invalid rows that ``job`` quarantined and reloads them.

    Attributes:
        corrections: At most one row per ``row_id``, with new raw values under the source column
            names. A null leaves the raw value unchanged.
        row_id: The column that identifies a source row. It must keep this name after cleaning.
    """

    job: LoadJob
    corrections: DataFrame
    row_id: str

    def run(self) -> None:
        """Load the rows that are sound now, and move them to ``<target>_quarantine_released``.

        Per key the newest is merged, unless the stored row is newer still. The ledger gets a run
        with the number of rows written, which leaves the mark alone.
        """
        target = self.job.settings.target.name
        source = self._quarantine.spec.name
        self.job.ledger.run_beside_mark(target, [source], self._release)

    def outcomes(self) -> DataFrame:
        """Return the ``outcome`` of every row that was ever quarantined as invalid.

        Released rows also include ``released_at`` and the target key.
        """
        outcome = when(col("_corrected"), STILL_BAD).otherwise(WAITING).alias("outcome")
        pending_df = self._repaired(self._quarantine.read()).select(
            self.row_id, outcome
        )
        columns = dict.fromkeys([self.row_id, "outcome", "released_at", *self._key])
        df = (
            self._released.read()
            .select(*columns)
            .unionByName(pending_df, allowMissingColumns=True)
        )
        return last_per_key(df, [self.row_id], ["released_at"])

    @property
    def _key(self) -> list[str]:
        return list(self.job.settings.target.key)

    @property
    def _quarantine(self) -> Table:
        return self.job.warehouse.table(quarantine_name(self.job.settings))

    @property
    def _released(self) -> Table:
        target = self.job.settings.target
        quarantine = self._quarantine
        schema = quarantine.version().schema
        for name in dict.fromkeys([self.row_id, *self._key]):
            schema.add(name, target.schema[name].dataType)
        schema.add("outcome", "string").add("released_at", "timestamp").add(
            "released_by", "long"
        )
        return self.job.warehouse.create(
            TableSpec(f"{quarantine.spec.name}_released", schema)
        )

    def _release(self, run_key: int) -> int:
        job = self.job
        quarantine = self._quarantine
        order_cols = self.job.settings.newest_by
        base_version = quarantine.version()
        with WorkFolder(job.warehouse.spark, "release") as work_dir:
            corrected_df = work_dir.keep(
                self._repaired(quarantine.read(base_version)).filter("_corrected")
            )
            valid_df = corrected_df.filter(col(FAULT).isNull())
            if valid_df.isEmpty():
                return 0
            records_df = valid_df.drop("_entry", "_corrected", FAULT)
            latest_df = work_dir.keep(last_per_key(records_df, self._key, order_cols))
            self._record(valid_df, latest_df, run_key)

            updates_df = job.stamped(latest_df, run_key)
            rank = struct(order_cols[0])
            counts = upsert(job.target, updates_df, keep=["created_at"], rank=rank)
            entries_df = quarantine.read(base_version).withColumn("_entry", struct("*"))
            remaining_df = entries_df.join(
                valid_df.select("_entry"), "_entry", "left_anti"
            )
            quarantine.publish(quarantine.draft(remaining_df, base=base_version))
        return counts.matched + counts.inserted

    def _repaired(self, quarantined_df: DataFrame) -> DataFrame:
        """Correct and clean invalid rows, adding the original ``_entry`` and a ``_corrected`` flag."""
        invalid_df = quarantined_df.filter(~col("reason").isin(SUPERSEDED, REPEATED))
        raw_df = invalid_df.select("raw.*", struct("*").alias("_entry"))
        value_cols = self.corrections.drop(self.row_id).columns
        corrections_df = self.corrections.select(
            self.row_id, struct(*value_cols).alias("_new")
        )
        values = {name: coalesce(col("_new")[name], name) for name in value_cols}
        corrected_df = raw_df.join(corrections_df, self.row_id, "left").withColumns(
            values
        )
        flagged_df = corrected_df.withColumn(
            "_corrected", col("_new").isNotNull()
        ).drop("_new")
        return self.job.settings.clean(flagged_df)

    def _record(self, valid_df: DataFrame, latest_df: DataFrame, run_key: int) -> None:
        job = self.job
        released = self._released
        key_cols = self._key
        rank = struct(job.settings.newest_by[0])
        target_rank = col("_stored")
        target_df = job.target.read().select(*key_cols, rank.alias("_stored"))
        target_df = target_df.join(latest_df.select(*key_cols), key_cols, "left_semi")
        action = when(target_rank.isNull(), INSERTED).when(target_rank <= rank, UPDATED)
        actions_df = latest_df.join(target_df, key_cols, "left").select(
            *key_cols, col(self.row_id).alias("_winner"), action.alias("_effect")
        )
        row_action = when(col(self.row_id) == col("_winner"), col("_effect"))
        outcomes_df = lookup_join(valid_df, actions_df, key_cols).select(
            "_entry.*",
            *dict.fromkeys([self.row_id, *key_cols]),
            coalesce(row_action, lit(SUPERSEDED)).alias("outcome"),
            lit(job.ledger.clock()).alias("released_at"),
            lit(run_key).alias("released_by"),
        )
        join_key = ["etl_runs_key", self.row_id]
        released.append(
            outcomes_df.join(released.read().select(*join_key), join_key, "left_anti")
        )
