"""Physical plans stay on the JVM and avoid all-pairs joins."""

from __future__ import annotations

import contextlib
import io

import pytest

from stationrain import jobs

BATCH_QUERIES = [
    "daily_weather", "daily_humidity", "hourly_day_coverage", "station_catalog",
    "validate_stations", "catalog_audit", "plan_top_up", "archive_requests", "join_humidity",
    "dedupe_humidity_cache", "sort_history", "history_gaps", "station_attribute_conflicts",
    "panel_duplicate_keys", "state_season_rainfall", "payload_audit", "decode_archive_weather",
    "decode_live_flat", "decode_live_nested", "enrichment_coverage", "feature_table",
    "label_codes", "holdout_split", "merge_audit", "missing_humidity_stations",
]
FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"]


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


@pytest.mark.parametrize("name", BATCH_QUERIES)
def test_no_python_udfs_or_cross_products(spark, sf001, name):
    plan = _plan(getattr(jobs, name)(spark, sf001))
    for node in FORBIDDEN:
        assert node not in plan, f"{name} uses {node}"


def test_rollup_combines_before_shuffling_and_prunes_columns(spark, sf001):
    df = jobs.daily_weather(spark, sf001)
    plan = _plan(df)
    # Keep-latest per hour, partial then final; daily aggregate, partial then final.
    assert plan.count("Exchange") == 2
    assert plan.count("SortAggregate") + plan.count("HashAggregate") >= 4
    scan = [line for line in plan.splitlines() if "FileScan" in line][0]
    assert "relative_humidity_2m" not in scan.split("ReadSchema")[-1]


def test_backfill_filter_reaches_the_scan(spark, sf001):
    from stationrain.plans.backfill import in_days
    from stationrain.sources.tables import Tables
    import datetime as dt

    df = in_days(Tables(spark, sf001).hourly_readings, dt.date(2024, 1, 1), dt.date(2024, 1, 31))
    assert "PushedFilters: [IsNotNull(time), GreaterThanOrEqual(time" in _plan(df)


def test_only_bounded_label_codes_are_always_broadcast(spark, sf001):
    """Seasons and states are; districts grow, so their join is planned by size."""
    plan = _plan(jobs.feature_table(spark, sf001))
    assert plan.count("BroadcastHashJoin") == 2
    assert plan.count("SortMergeJoin") == 1
