"""Tests for config-driven cleaning and validation. All dirty values are synthetic."""

from datetime import date

import pytest

from loadmark.errors import MissingColumnError, QualityError, SettingsError
from loadmark.operators.transform import FAULT, Transform
from tests.support import to_multiset, collect_row_multiset


def test_steps_run_in_order_on_renamed_columns(frame):
    transform = Transform(
        rename={"Raw": "Note"},
        strip=["note", "n"],
        escape_backslashes=["note"],
        sanitize=["note"],
        placeholder="_",
        format_dates={"shown": "%d/%m/%Y"},
        dates=["day"],
        integers={"count": "int"},
        floats=["rate"],
        json=["extra", "note"],
    )
    df = frame(
        "Raw string, N int, shown date, day string, count string, rate string, extra struct<a:int>",
        [
            (
                " a\\b\t\tc\n",
                1,
                date(2025, 1, 2),
                "2025-01-02T03:04:05",
                "1e1",
                ".5",
                {"a": None},
            ),
            (None,) * 7,
        ],
    )
    cleaned_df = transform.apply(df)
    assert cleaned_df.columns == ["note", "n", "shown", "day", "count", "rate", "extra"]
    assert collect_row_multiset(cleaned_df) == to_multiset(
        ("a\\\\b_c", 1, "02/01/2025", date(2025, 1, 2), 10, 0.5, '{"a":null}'),
        (None,) * 7,
    )


def test_invalid_rows_are_flagged_or_fail_the_batch(frame):
    transform = Transform(integers={"n": "int"}, required=["x"])
    df = frame(
        "n string, x double",
        [("1", 1.0), ("1.5", 1.0), ("2", float("nan")), ("", None)],
    )
    assert collect_row_multiset(transform.flag(df), "n", FAULT) == to_multiset(
        (1, None), (None, "unreadable n"), (2, "null x"), (None, "null x")
    )
    with pytest.raises(
        QualityError, match=r"null x in 2 row\(s\); unreadable n in 1 row"
    ):
        transform.apply(df)


def test_duplicates_fail_or_are_dropped(frame):
    df = frame("k string, n int", [(None, 2), (None, 1), ("x", 3)])
    with pytest.raises(QualityError, match=r"by k \(1\)"):
        Transform(unique=["k"]).apply(df)
    dedupe_transform = Transform(unique=["k"], on_duplicates="drop")
    assert collect_row_multiset(dedupe_transform.apply(df)) == to_multiset(
        (None, 1), ("x", 3)
    )
    assert collect_row_multiset(dedupe_transform.apply(df.select("k"))) == to_multiset(
        (None,), ("x",)
    )


@pytest.mark.parametrize(
    "settings",
    [
        {"rename": {"gone": "x"}},
        {"strip": ["gone"]},
        {"json": ["gone"]},
        {"unique": ["gone"]},
    ],
)
def test_missing_column_error_includes_column_name(frame, settings):
    with pytest.raises(MissingColumnError, match="gone"):
        Transform.from_settings(settings).flag(frame("a int", []))


def test_rejects_case_insensitive_column_name_collisions(frame):
    with pytest.raises(SettingsError, match="several columns the name a"):
        Transform(rename={"b": "A"}).flag(frame("a int, b int", []))


@pytest.mark.parametrize("settings", [{"on_duplicates": "ignore"}, {"trim": ["a"]}])
def test_rejects_unknown_settings(settings):
    with pytest.raises(SettingsError, match="unknown"):
        Transform.from_settings(settings)
