"""Results do not depend on the number of shuffle partitions."""

from __future__ import annotations

import pytest

from stationrain import jobs

QUERIES = ["daily_weather", "daily_humidity", "station_catalog", "state_season_rainfall",
           "holdout_split", "enrichment_coverage", "panel_duplicate_keys", "wet_spells"]


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple((x is None, str(x)) for x in r))


@pytest.mark.parametrize("name", QUERIES)
def test_same_rows_at_any_partition_count(spark, odd, name):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for parts in ("1", "3", "13"):
            spark.conf.set("spark.sql.shuffle.partitions", parts)
            results.append(_rows(getattr(jobs, name)(spark, odd)))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results[0] == results[1] == results[2]
