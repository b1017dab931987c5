"""Resumable and insert-only jobs: resume, rounds, idempotence and backups."""

from __future__ import annotations

import datetime as dt
import os
import threading

import pytest
from pyspark.sql import functions as F

from stationrain.operators.catalog import station_catalog, validate_stations
from stationrain.plans import backfill, enrich, top_up
from stationrain.schemas import KEY, PANEL_COLUMNS
from stationrain.sources.sinks import (append_table, publish_with_backup, published_versions,
                                       read_published)
from stationrain.sources.tables import Tables, completed_stations, read_daily


def _rows(df, cols=PANEL_COLUMNS):
    return sorted(tuple(r) for r in df.select(*cols).collect())


@pytest.fixture
def tables(spark, sf001):
    return Tables(spark, sf001)


def _full(spark, t, path):
    backfill.build_daily(spark, t.hourly_readings, read_daily(spark, t.path("station_days")),
                         t.station_allowlist, t.state_allowlist, path)
    return spark.read.parquet(path)


def test_backfill_resumes_after_a_stop(spark, tables, tmp_path):
    t = tables
    full = _rows(_full(spark, t, str(tmp_path / "full")))
    assert full, "the backfill produced rows"
    keys = [r[3] for r in full]
    assert len(set(zip(keys, [r[0] for r in full]))) == len(full)

    # A run that stopped after appending one station, then restarted.
    panel = read_daily(spark, t.path("station_days"))
    valid = validate_stations(station_catalog(panel), t.station_allowlist, t.state_allowlist)
    first = valid.orderBy("station_name").limit(1)
    partial = str(tmp_path / "partial")
    append_table(backfill.backfill_rows(t.hourly_readings, first), partial)
    report = backfill.build_daily(spark, t.hourly_readings, panel, t.station_allowlist,
                                  t.state_allowlist, partial)
    assert report["done"] == 1
    assert _rows(spark.read.parquet(partial)) == full

    # A rerun over a finished output changes nothing.
    backfill.build_daily(spark, t.hourly_readings, panel, t.station_allowlist,
                         t.state_allowlist, partial)
    assert _rows(spark.read.parquet(partial)) == full


@pytest.mark.parametrize("size", [1, 2, 50])
def test_rounds_equal_one_full_run(spark, tables, tmp_path, size):
    t = tables
    full = _rows(_full(spark, t, str(tmp_path / "full")))
    out = str(tmp_path / "rounds")
    panel = read_daily(spark, t.path("station_days"))
    # Stop after one round, then restart the loop.
    backfill.backfill_in_rounds(spark, t.hourly_readings, panel, t.station_allowlist,
                                t.state_allowlist, out, size, max_rounds=1)
    backfill.backfill_in_rounds(spark, t.hourly_readings, panel, t.station_allowlist,
                                t.state_allowlist, out, size)
    assert _rows(spark.read.parquet(out)) == full


def test_rounds_read_only_their_own_copy(spark, tables, tmp_path, monkeypatch):
    t, read = tables, []
    rows = backfill.backfill_rows

    def counted(readings, *args):
        read.append(readings.count())
        return rows(readings, *args)

    monkeypatch.setattr(backfill, "backfill_rows", counted)
    made = set(os.listdir(spark.conf.get("spark.checkpoint.dir")))
    n = backfill.backfill_in_rounds(spark, t.hourly_readings, read_daily(spark, t.path("station_days")),
                                    t.station_allowlist, t.state_allowlist, str(tmp_path / "out"), 1)
    assert len(read) == n > 1 and sum(read) <= t.hourly_readings.count()
    left = set(os.listdir(spark.conf.get("spark.checkpoint.dir"))) - made
    assert not [name for name in left if name.startswith("rounds-")]


def test_next_round_is_rolled_up_meanwhile(spark, tables, tmp_path, monkeypatch):
    t, begun, second = tables, [], threading.Event()
    rows = backfill.backfill_rows

    def waiting(*args):
        begun.append(args)
        if len(begun) > 1:
            second.set()
        assert second.wait(60), "the first round runs alone"
        return rows(*args)

    monkeypatch.setattr(backfill, "backfill_rows", waiting)
    n = backfill.backfill_in_rounds(spark, t.hourly_readings, read_daily(spark, t.path("station_days")),
                                    t.station_allowlist, t.state_allowlist, str(tmp_path / "out"), 1)
    assert len(begun) == n > 1


def test_top_up_is_insert_only_and_idempotent(spark, tables, tmp_path):
    t = tables
    published = str(tmp_path / "panel")
    history = t.station_days
    first = top_up.top_up(spark, history, t.hourly_readings, t.station_allowlist,
                          t.state_allowlist, dt.date(2025, 1, 7), published)
    assert first["published"] and first["added_rows"] > 0
    assert len(published_versions(spark, published)) == 1
    result = read_published(spark, published)
    assert result.count() == first["new_total"]
    assert result.select(*KEY).distinct().count() == result.count()
    # History wins: every history key keeps the row with its lowest sheet_row.
    lowest = t.station_days.groupBy(*KEY).agg(F.min("sheet_row").alias("sheet_row"))
    kept = result.where(F.col("sheet_row").isNotNull()).select(*KEY, "sheet_row")
    assert sorted(kept.collect()) == sorted(lowest.collect())
    # Output is sorted by station, then day.
    rows = [(r[0], r[1]) for r in result.select("station_name", "date_of_record").collect()]
    assert rows == sorted(rows)

    second = top_up.top_up(spark, read_published(spark, published), t.hourly_readings,
                           t.station_allowlist, t.state_allowlist, dt.date(2025, 1, 7),
                           published)
    assert second["added_rows"] == 0 and not second["published"]
    assert len(published_versions(spark, published)) == 1


def test_publish_keeps_previous_version(spark, tmp_path):
    path = str(tmp_path / "t")
    v1 = spark.createDataFrame([(1, "a"), (1, "a")], "k int, v string")
    v2 = spark.createDataFrame([(2, "b")], "k int, v string")
    assert publish_with_backup(v1, path) is None
    backup = publish_with_backup(v2, path)
    assert sorted(read_published(spark, path).collect()) == sorted(v2.collect())
    assert sorted(read_published(spark, path, backup).collect()) == sorted(v1.collect())
    # Republishing from the published table itself is safe: it is staged first.
    publish_with_backup(read_published(spark, path), path)
    assert sorted(read_published(spark, path).collect()) == sorted(v2.collect())


@pytest.mark.parametrize("step", ["_write", "_commit"])
def test_a_failed_publish_leaves_the_previous_version(spark, tmp_path, monkeypatch, step):
    from stationrain.sources import sinks

    def fail(*args):
        raise IOError("made-up failure")

    path = str(tmp_path / "t")
    publish_with_backup(spark.createDataFrame([(1,)], "k int"), path)
    monkeypatch.setattr(sinks, step, fail)
    with pytest.raises(IOError):
        publish_with_backup(spark.createDataFrame([(2,)], "k int"), path)
    assert [r["k"] for r in read_published(spark, path).collect()] == [1]


def test_enrichment_needs_a_cache(spark, tables, tmp_path):
    t = tables
    with pytest.raises(FileNotFoundError):
        enrich.enrich_daily(spark, t.station_days, None, t.archive_payloads,
                            str(tmp_path / "o"), str(tmp_path / "c"), str(tmp_path / "r"))


def test_enrichment_keeps_rows_and_extends_the_cache(spark, tables, tmp_path):
    t = tables
    out, added = str(tmp_path / "enriched"), str(tmp_path / "added")
    report = enrich.enrich_daily(spark, t.station_days, t.humidity_cache, t.archive_payloads,
                                 out, added, str(tmp_path / "rejects"))
    enriched = read_published(spark, out)
    assert enriched.count() == t.station_days.count() == report["total"]
    assert os.path.exists(added)
    # A second run finds the payload stations in the extended cache: same result.
    cache = t.humidity_cache.unionByName(spark.read.parquet(added))
    out2 = str(tmp_path / "enriched2")
    enrich.enrich_daily(spark, t.station_days, cache, t.archive_payloads, out2,
                        str(tmp_path / "added2"), str(tmp_path / "rejects2"))
    cols = ["sheet_row", "humidity", "dew_point"]
    assert _rows(read_published(spark, out2), cols) == _rows(enriched, cols)


def test_completed_stations_of_missing_output_is_empty(spark, tmp_path):
    df = completed_stations(spark, str(tmp_path / "does-not-exist"))
    assert df.columns == ["station_name"] and df.count() == 0


def test_positions_follow_the_global_order(spark):
    from stationrain.operators.merge import with_position

    # Many partitions of uneven size, with ties broken by the second column.
    rows = [(i % 37, (i * 7919) % 1000, i) for i in range(3000)]
    df = spark.createDataFrame(rows, "a int, b int, c int").repartition(11)
    out = with_position(df, [F.col("a"), F.col("b"), F.col("c")]).collect()
    assert [r["position"] for r in out] == list(range(1, 3001))
    assert [(r["a"], r["b"], r["c"]) for r in out] == sorted(rows)


def test_csv_panel_scan_turns_markers_into_nulls(spark, tmp_path):
    # A made-up panel export with pandas-style missing markers.
    header = ("sheet_row,date_of_record,month,season,station_name,state,district,avg_temp,"
              "min_temp,max_temp,wind_speed,air_pressure,elevation,latitude,longitude,rainfall")
    lines = [header,
             "1,2024-02-14,February,Winter,Kasunpur ,VK,D,15.1,9.8,20.8,NA,1007.1,130,21.6,89.0,0.0",
             "2,2024-02-15,February,Winter,Kasunpur,VK,D,None,,20.8,nan,1013.4,130.5,21.6,89.0,x"]
    path = tmp_path / "panel.csv"
    path.write_text("\n".join(lines) + "\n")
    rows = read_daily(spark, str(path), format="csv").orderBy("sheet_row").collect()
    assert rows[0]["station_name"] == "Kasunpur " and rows[0]["wind_speed"] is None
    assert rows[0]["date_of_record"] == dt.date(2024, 2, 14) and rows[0]["elevation"] == 130.0
    assert rows[1]["avg_temp"] is None and rows[1]["min_temp"] is None
    assert rows[1]["wind_speed"] is None and rows[1]["rainfall"] is None
    # Written back and read again, the padded label keeps its space.
    from stationrain.sources.sinks import write_table

    again = str(tmp_path / "again")
    write_table(read_daily(spark, str(path), format="csv"), again, format="csv")
    names = sorted(r["station_name"] for r in read_daily(spark, again, format="csv").collect())
    assert names == ["Kasunpur", "Kasunpur "]


@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_panel_round_trips_through_csv(spark, request, tmp_path, scale):
    from stationrain.sources.sinks import write_table

    panel = read_daily(spark, Tables(spark, request.getfixturevalue(scale)).path("station_days"))
    path = str(tmp_path / "panel_csv")
    write_table(panel, path, format="csv")
    back = read_daily(spark, path, format="csv")
    assert _rows(back, panel.columns) == _rows(panel, panel.columns)


def test_backfill_report_counts_add_up(spark, tables, tmp_path):
    t = tables
    panel = read_daily(spark, t.path("station_days"))
    report = backfill.build_daily(spark, t.hourly_readings, panel, t.station_allowlist,
                                  t.state_allowlist, str(tmp_path / "out"))
    assert report["found"] == panel.select("station_name").distinct().count()
    assert report["skipped"] + report["done"] + report["to_fetch"] == report["found"]
    assert report["done"] == 0
    again = backfill.build_daily(spark, t.hourly_readings, panel, t.station_allowlist,
                                 t.state_allowlist, str(tmp_path / "out"))
    stored = spark.read.parquet(str(tmp_path / "out")).select("station_name").distinct().count()
    # Stations without readings in range stay pending; all others are done now.
    assert again["done"] == stored
    assert again["done"] + again["to_fetch"] == report["to_fetch"]
