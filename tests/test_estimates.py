"""Tests that estimates stay within their error bounds and forecasts outperform a mean baseline."""

import math
from datetime import date, timedelta
from statistics import median

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import array, col, lit

from loadmark.jobs import estimates
from loadmark.jobs.sql import load_sql
from loadmark.operators import baselines, sketches
from tests.support import query_duckdb, to_multiset, collect_row_multiset


@pytest.fixture(params=["large_dir", "awkward_dir"])
def tables(request):
    return request.getfixturevalue(request.param)


def query_exact_rows(input_dir, query):
    return [tuple(row.values()) for row in query_duckdb(input_dir, query).to_pylist()]


def approx_count(count):
    return pytest.approx(count, rel=0.05, abs=2)


def test_estimates_distinct_count_per_column(spark, tables):
    counts_by_column = {
        name: counts
        for name, *counts in collect_row_multiset(
            estimates.approx_uniqueness(spark, tables)
        )
    }
    assert tuple(counts_by_column) == estimates.PROFILED_COLUMNS
    for name, (non_null_count, distinct_count) in counts_by_column.items():
        (exact_counts,) = query_exact_rows(
            tables, f"SELECT count({name}), count(DISTINCT {name}) FROM tx_source"
        )
        assert distinct_count <= non_null_count == exact_counts[
            0
        ] and distinct_count == approx_count(exact_counts[1])


def test_estimates_daily_and_monthly_active_senders(spark, tables):
    query = """
        WITH sent AS (
            SELECT source_created_at::DATE AS day, sender_address AS sender, count(*) AS n
            FROM tx_target WHERE day IS NOT NULL AND sender IS NOT NULL GROUP BY ALL
        )
        SELECT today, sum(n) FILTER (day = today), count(*) FILTER (day = today),
            count(DISTINCT sender)
        FROM (SELECT DISTINCT day AS today FROM sent) JOIN sent ON day BETWEEN today - 29 AND today
        GROUP BY today ORDER BY today
    """
    expected = [
        (day, n, approx_count(daily), approx_count(monthly))
        for day, n, daily, monthly in query_exact_rows(tables, query)
    ]
    assert (
        sorted(collect_row_multiset(estimates.approx_active_senders(spark, tables)))
        == expected
    )


def test_incremental_run_reuses_stored_sketches(spark, data_dir, warehouse, tmp_path):
    def run_with_date_filter(condition, since=None):
        filtered_table = query_duckdb(
            data_dir, f"FROM tx_target WHERE source_created_at::DATE {condition}"
        )
        pq.write_table(filtered_table, tmp_path / "tx_target.parquet")
        return estimates.approx_active_senders(spark, str(tmp_path), warehouse, since)

    run_with_date_filter("<= '2025-11-01'")
    incremental_df = run_with_date_filter(">= '2025-11-01'", since=date(2025, 11, 1))
    assert collect_row_multiset(incremental_df) == collect_row_multiset(
        estimates.approx_active_senders(spark, data_dir)
    )


def test_delay_percentile_rank_error_is_within_half_a_percent(spark, tables):
    query = """
        SELECT date_trunc('week', received_at)::DATE,
            list_sort(list((epoch_us(received_at) - epoch_us(changed_at)) / 1e6))
        FROM (SELECT DISTINCT * FROM tx_feed) WHERE changed_at <= received_at GROUP BY 1
    """
    delays_by_week = dict(query_exact_rows(tables, query))
    for week, count, max_delay, *percentiles in collect_row_multiset(
        estimates.approx_delay_percentiles(spark, tables)
    ):
        delays = delays_by_week.pop(week)
        assert (count, max_delay) == (
            len(delays),
            delays[-1],
        ) and percentiles == sorted(percentiles)
        for estimate, quantile in zip(
            percentiles, estimates.DELAY_QUANTILES.values(), strict=True
        ):
            min_rank = max(math.floor((quantile - 0.005) * count), 1)
            max_rank = min(math.ceil((quantile + 0.005) * count) + 1, count)
            assert delays[min_rank - 1] <= estimate <= delays[max_rank - 1]
    assert not delays_by_week


HOLDOUT_DAYS_SQL = f"""
    WITH volumes AS ({load_sql("parts/daily_volumes")})
    SELECT target_table, run_date, count(*) FILTER (is_training) OVER same_target AS days, volume,
        avg(volume) FILTER (is_training) OVER same_target
    FROM (SELECT *, run_date < '2025-12-18' AS is_training FROM volumes)
    WINDOW same_target AS (PARTITION BY target_table)
    QUALIFY days >= 14 AND NOT is_training
    ORDER BY ALL
"""


def test_forecast_outperforms_mean_baseline_on_holdout(spark, large_dir, warehouse):
    forecast_rows = sorted(
        collect_row_multiset(
            estimates.learned_volume_forecast(spark, large_dir, warehouse)
        )
    )
    baseline_rows = query_exact_rows(large_dir, HOLDOUT_DAYS_SQL)
    assert [row[:4] for row in forecast_rows] == [row[:4] for row in baseline_rows]

    def median_relative_error(rows):
        return median(
            abs(predicted - actual) / actual
            for *_, actual, predicted in rows
            if actual > 0
        )

    assert median_relative_error(forecast_rows) <= 0.9 * median_relative_error(
        baseline_rows
    )
    reported_errors = warehouse.read("quality.volume_model_error").first()
    assert reported_errors[1:] == pytest.approx(
        (median_relative_error(forecast_rows), median_relative_error(baseline_rows)),
        rel=0.01,
    )


def test_holdout_data_does_not_leak_into_forecast(spark, awkward_dir, tmp_path):
    inflated_holdout_sql = """
        SELECT * REPLACE (
            num_of_records * if(script_execution_start_time < '2025-12-18', 1, 50) AS num_of_records
        )
        FROM etl_runs
    """
    pq.write_table(
        query_duckdb(awkward_dir, inflated_holdout_sql), tmp_path / "etl_runs.parquet"
    )
    original, perturbed = (
        collect_row_multiset(
            estimates.learned_volume_forecast(spark, input_dir).drop("actual")
        )
        for input_dir in (awkward_dir, str(tmp_path))
    )
    assert (
        original == perturbed
        and original.total() == len(query_exact_rows(awkward_dir, HOLDOUT_DAYS_SQL)) > 0
    )
    assert all(0 <= predicted < math.inf for *_, predicted in original)


def day(offset):
    return date(2025, 1, 1) + timedelta(days=offset)


def test_low_cardinality_counts_are_exact_and_exclude_nulls(frame):
    df = frame(
        "text string, nothing int", [(text, None) for text in ("", " ", "a", "a", None)]
    )
    estimates_df = sketches.distinct_estimates(df, df.columns)
    assert collect_row_multiset(estimates_df) == to_multiset(
        ("text", 4, 3), ("nothing", 0, 0)
    )


def test_trailing_distinct_window_uses_calendar_days(frame):
    events = [(day(0), "a"), (day(0), "a"), (day(29), "b"), (day(30), "b")]
    events += [(day(31), None), (None, "c")]
    sketches_df = sketches.daily_sketches(
        frame("sent date, who string", events), col("sent"), "who"
    )
    assert collect_row_multiset(
        sketches.trailing_distinct(sketches_df, days=30)
    ) == to_multiset((day(0), 2, 1, 1), (day(29), 1, 1, 2), (day(30), 1, 1, 1))


def test_fits_trend_and_seasonality_despite_gaps_and_outliers(frame):
    def true_volume(offset):
        return round(10_000 * 1.01**offset * (0.7 if day(offset).weekday() > 4 else 1))

    outliers = {10: 0, 20: 10**12, 30: -5}
    history = [
        ("t", day(n), outliers.get(n, true_volume(n))) for n in range(56) if n % 9
    ]
    history += [("idle", day(n), 0) for n in range(14)] + [("young", day(0), 1)]
    volumes_df = frame("key string, day date, volume bigint", history)
    models_df = baselines.learn_volumes(
        volumes_df, "key", "day", "volume", least_days=14
    )

    horizon = range(60, 67)
    forecast = array(
        *(baselines.expected_volume(lit(day(offset))) for offset in horizon)
    )
    assert dict(models_df.select("key", forecast).collect()) == {
        "t": pytest.approx([true_volume(offset) for offset in horizon], rel=0.01),
        "idle": [0] * 7,
    }


def test_volume_exactly_at_threshold_is_not_an_outlier(frame):
    # The seven-day baseline has a mean of 100 and a standard deviation of 1.
    baseline = [99, 99, 99, 100, 101, 101, 101]
    expected_findings = {103: "normal", 104: "spike", 97: "normal", 96: "drop"}
    rows = [
        (last_volume, day(n), volume)
        for last_volume in expected_findings
        for n, volume in enumerate([*baseline, last_volume])
    ]
    volumes_df = frame("key int, day date, volume bigint", rows)
    findings_df = baselines.detect_rolling_outliers(
        volumes_df, "key", "day", "volume", days=7, deviations=3
    )
    assert collect_row_multiset(findings_df, "key", "finding") == to_multiset(
        *expected_findings.items()
    )
