"""What a lenient load writes to its stage. The codes and the unreadable amount are made up."""

from pathlib import Path

from pyspark.sql.functions import col

from loadmark.operators.transform import Transform
from loadmark.plans.batches import quarantine_name, stage_valid
from loadmark.plans.settings import LoadSettings
from loadmark.sources.files import FileSource
from loadmark.sources.storage import WorkFolder
from loadmark.sources.table import TableSpec
from tests.support import to_multiset, collect_row_multiset

SETTINGS = LoadSettings(
    FileSource("shop.raw", "unread"),
    TableSpec("shop.orders", "code string, amount int", key=("code",)),
    transform=Transform(rename={"Order No.": "code"}, integers={"amount": "int"}),
    newest_by=("amount",),
)


def get_parquet_size(folder):
    return sum(file.stat().st_size for file in Path(folder.path).rglob("*.parquet"))


def test_unchanged_values_are_staged_once_and_preserved_in_quarantine(
    spark, warehouse, frame
):
    edge_case_rows = [
        ("a", "01"),
        ("a", "02"),
        ("a", "02"),
        ("b", "many"),
        (None, None),
    ]
    valid_df = spark.range(0, 20_000, 1, 1).selectExpr("sha2(string(id), 256)", "'07'")
    extract_df = frame("`Order No.` string, Amount string", edge_case_rows).union(
        valid_df
    )
    with WorkFolder(spark, "once") as baseline_folder, WorkFolder(
        spark, "lenient"
    ) as staging_folder:
        baseline_folder.keep(extract_df)
        batch = stage_valid(extract_df, SETTINGS, staging_folder, warehouse, 1)
        assert collect_row_multiset(batch.staged, "amount") == {(7,): 20_000, (2,): 1}
        assert get_parquet_size(staging_folder) < 1.2 * get_parquet_size(
            baseline_folder
        )
    quarantine_df = warehouse.read(quarantine_name(SETTINGS))
    assert quarantine_df.select("raw.*").dtypes == extract_df.dtypes
    assert collect_row_multiset(
        quarantine_df, "reason", col("raw")["Order No."], "raw.Amount"
    ) == to_multiset(
        ("superseded", "a", "01"),
        ("repeated", "a", "02"),
        ("unreadable amount", "b", "many"),
        ("null code", None, None),
    )
