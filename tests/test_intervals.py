"""Test time interval lookups and counts against a brute-force reference."""

import random
from collections import Counter
from datetime import timedelta

import pytest

from loadmark.functions.dates import EPOCH
from loadmark.operators import intervals
from loadmark.operators.ordered import KeyOrder
from loadmark.operators.versions import SHORT_HISTORY_THRESHOLD, VersionLookup
from tests.support import to_multiset, collect_row_multiset


def make_timestamp(offset):
    """Map offsets to timestamps a microsecond apart around the epoch, so boundaries are often hit."""
    return None if offset is None else EPOCH + timedelta(microseconds=offset - 100)


@pytest.mark.parametrize(
    "longest", [SHORT_HISTORY_THRESHOLD, 2 * SHORT_HISTORY_THRESHOLD]
)
def test_lookup_selects_matching_version_with_latest_start(frame, as_if_large, longest):
    rng = random.Random(longest)
    versions = []
    for version_no, key in enumerate([1] * longest + [2] * 9 + [3, None]):
        start = rng.randrange(200)
        end = (
            None if rng.random() < 0.03 else start + rng.choice([-1, 0, 1, 2, 3, 9, 40])
        )
        versions.append((key, version_no, make_timestamp(start), make_timestamp(end)))
    offsets = [None, *range(-2, 245)]
    facts = [
        (key, make_timestamp(offset), 0)
        for key in (1, 1, 2, 3, 4, None)
        for offset in offsets
    ]

    def compute_expected(key, ts):
        matches = [
            (start, version_no)
            for version_key, version_no, start, end in versions
            if key
            and ts
            and version_key == key
            and start <= ts
            and (end is None or ts < end)
        ]
        return key, ts, max(matches)[1] if matches else None, len(matches)

    dimension_df = frame(
        "key int, number int, valid_from timestamp, valid_to timestamp", versions
    )
    lookup = VersionLookup(dimension_df, "key", "number")
    result_df = lookup.attach(frame("key int, at timestamp, id int", facts), "at", "id")
    expected = Counter(compute_expected(key, ts) for key, ts, _ in facts)
    assert (
        collect_row_multiset(
            result_df, "key", "at", "version.number", "fitting_versions"
        )
        == expected
    )


def test_lookup_sorts_only_keys_with_long_history(frame, monkeypatch):
    versions = [
        (1, n, make_timestamp(n), make_timestamp(n + 1)) for n in range(10_000)
    ] + [(2, -1, make_timestamp(0), None)]
    dimension_df = frame(
        "key int, number int, valid_from timestamp, valid_to timestamp", versions
    )
    lookup = VersionLookup(dimension_df, "key", "number")
    sorted_keys = []
    original_extend = KeyOrder.extend

    def spy_extend(order, df, **columns):
        sorted_keys.extend(collect_row_multiset(df, "key"))
        return original_extend(order, df, **columns)

    monkeypatch.setattr(KeyOrder, "extend", spy_extend)
    facts_df = frame(
        "key int, at timestamp", [(key, make_timestamp(9876)) for key in (1, 2, 3)]
    )
    actual = collect_row_multiset(
        lookup.attach(facts_df, "at", "key"), "key", "version.number"
    )
    assert actual == to_multiset((1, 9876), (2, -1), (3, None)) and sorted_keys == [
        (1,)
    ]


@pytest.mark.parametrize("constant_borders", [intervals.MAX_CONSTANT_BORDERS, 5])
def test_rows_are_counted_once_per_window_when_any_timestamp_matches(
    frame, as_if_large, monkeypatch, constant_borders
):
    monkeypatch.setattr(intervals, "MAX_CONSTANT_BORDERS", constant_borders)
    rng = random.Random(3)
    offsets = [None] * 20 + list(range(200))
    rows = [
        (make_timestamp(rng.choice(offsets)), make_timestamp(rng.choice(offsets)))
        for _ in range(300)
    ]
    starts = rng.choices(range(-20, 220), k=60)
    windows = [
        (n, make_timestamp(s), make_timestamp(s + rng.choice([-3, 0, 5, 90])))
        for n, s in enumerate(starts)
    ]

    expected = Counter()
    for window_no, start, end in windows:
        matching_rows = [
            row for row in rows if any(ts and start <= ts <= end for ts in row)
        ]
        if timestamps := [ts for row in matching_rows for ts in row if ts]:
            expected[
                window_no, len(matching_rows), min(timestamps), max(timestamps)
            ] += 1

    events_df = frame("a timestamp, b timestamp", rows)
    windows_df = frame("number int, since timestamp, until timestamp", windows)
    result_df = intervals.rows_per_window(
        events_df, ("a", "b"), windows_df, "number", "since", "until"
    )
    assert collect_row_multiset(result_df) == expected


def test_adjacent_or_nested_intervals_have_no_gap(frame):
    rows = [
        (1, make_timestamp(start), make_timestamp(end))
        for start, end in [(0, 50), (10, 20), (30, 40), (50, 60), (61, 61)]
    ]
    gaps_df = intervals.find_gaps(
        frame("k int, a timestamp, b timestamp", rows), *"kab"
    )
    assert collect_row_multiset(gaps_df) == to_multiset(
        (1, make_timestamp(60), make_timestamp(61), 1e-6)
    )
