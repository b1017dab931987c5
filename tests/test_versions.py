"""Published tables: numbered versions, shared files, writers that stop or collide."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from stationrain.plans import top_up
from stationrain.schemas import KEY
from stationrain.sources import sinks
from stationrain.sources.sinks import (publish_added, publish_slices, publish_with_backup, published_progress,
                                       published_versions, read_published)
from stationrain.sources.tables import Tables


def _numbers(spark, *values):
    return spark.createDataFrame([(v,) for v in values], "v int")


def _values(spark, path, version=None):
    return sorted(r["v"] for r in read_published(spark, path, version).collect())


def _files(path):
    """Data files under a folder with the time they were written."""
    return {os.path.join(folder, name): os.stat(os.path.join(folder, name)).st_mtime_ns
            for folder, _, names in os.walk(path) for name in names if name.endswith(".parquet")}


def test_versions_are_numbered_and_stay_readable(spark, tmp_path):
    path = str(tmp_path / "t")
    for v in range(3):
        publish_with_backup(_numbers(spark, v), path)
    assert published_versions(spark, path) == [1, 2, 3]
    assert [_values(spark, path, n) for n in (None, 1, 2, 3)] == [[2], [0], [1], [2]]
    with pytest.raises(FileNotFoundError):
        read_published(spark, path, 4)
    assert published_versions(spark, str(tmp_path / "nothing")) == []


def test_a_version_without_its_list_is_skipped(spark, tmp_path):
    path = str(tmp_path / "t")
    publish_with_backup(_numbers(spark, 1), path)
    # Made up: a writer that stopped right after it created the file.
    open(f"{path}/_versions/{2:010d}", "w").close()
    assert _values(spark, path) == [1]
    publish_added(_numbers(spark, 2), path)
    assert published_versions(spark, path) == [1, 3] and _values(spark, path) == [1, 2]


def test_of_two_writers_the_later_one_fails(spark, tmp_path, monkeypatch):
    path = str(tmp_path / "t")
    publish_with_backup(_numbers(spark, 1), path)
    write = sinks._write

    def overtaken(*args):
        monkeypatch.setattr(sinks, "_write", write)
        publish_with_backup(_numbers(spark, 2), path)
        write(*args)

    monkeypatch.setattr(sinks, "_write", overtaken)
    with pytest.raises(Exception, match="exists"):
        publish_added(_numbers(spark, 3), path)
    assert _values(spark, path) == [2]


def test_additions_share_files_until_there_are_many(spark, tmp_path, monkeypatch):
    path = str(tmp_path / "t")
    publish_with_backup(_numbers(spark, 0), path)
    monkeypatch.setattr(sinks, "MAX_PARTS", 3)
    for v in range(1, 5):
        before = _files(path)
        publish_added(_numbers(spark, v), path)
        assert before.items() < _files(path).items()
        assert _values(spark, path) == list(range(v + 1))
    assert len(sinks._describe(spark, path)["parts"]) == 2


def test_slices_replace_only_their_own_rows(spark, tmp_path):
    path, schema = str(tmp_path / "t"), "day date, v int"
    one, two, three = (dt.date(2024, 1, d) for d in (1, 2, 3))
    publish_slices(spark.createDataFrame([], schema), path, "day", 0)
    assert published_versions(spark, path) == [] and published_progress(spark, path) is None
    publish_slices(spark.createDataFrame([(one, 1), (one, 2), (two, 3)], schema), path, "day", 1)
    before = _files(path)
    publish_slices(spark.createDataFrame([(two, 4), (three, 5), (None, 6)], schema), path, "day", 2)
    assert before.items() < _files(path).items()
    assert read_published(spark, path).columns == ["day", "v"]
    assert _values(spark, path) == [1, 2, 4, 5, 6] and _values(spark, path, 1) == [1, 2, 3]
    assert published_progress(spark, path) == 2


def test_a_later_top_up_writes_only_its_days(spark, sf001, tmp_path):
    t = Tables(spark, sf001)
    path, whole = str(tmp_path / "steps"), str(tmp_path / "whole")

    def run(as_of, path):
        return top_up.top_up(spark, t.station_days, t.hourly_readings, t.station_allowlist, t.state_allowlist, as_of, path)

    first = run(dt.date(2024, 6, 16), path)
    before = _files(path)
    second = run(dt.date(2025, 1, 7), path)
    assert first["published"] and second["published"] and second["removed"] == 0
    new = _files(path).keys() - before.keys()
    assert before.items() < _files(path).items()
    assert spark.read.parquet(*new).count() == second["added_rows"] < second["old_rows"] == first["new_total"]
    run(dt.date(2025, 1, 7), whole)
    steps = read_published(spark, path)
    assert steps.select(*KEY).distinct().count() == steps.count()
    assert sorted(map(str, steps.collect())) == sorted(map(str, read_published(spark, whole).collect()))
