"""The command line lists jobs and runs one into a new folder."""

from __future__ import annotations

import datetime as dt

import pytest

from stationrain.__main__ import job_names, main


def test_lists_every_job(capsys):
    assert main(["--list"]) == 0
    listed = capsys.readouterr().out.split()
    assert "daily_weather" in listed and "score_live_flat" in listed
    assert listed == job_names()


def test_writes_a_job_result_without_replacing(spark, sf001, tmp_path):
    out = str(tmp_path / "summary")
    assert main(["dataset_summary", sf001, "--out", out]) == 0
    assert spark.read.parquet(out).count() == 1
    with pytest.raises(Exception):
        main(["dataset_summary", sf001, "--out", out])
    assert main(["dataset_summary", sf001, "--out", out, "--replace"]) == 0


def test_backfills_a_range_of_days(spark, sf001, tmp_path):
    out = str(tmp_path / "june")
    assert main(["build_daily_panel", sf001, "--start", "2024-06-01", "--end", "2024-06-30", "--out", out]) == 0
    first, last = spark.read.parquet(out).selectExpr("min(date_of_record)", "max(date_of_record)").first()
    assert dt.date(2024, 6, 1) <= first <= last <= dt.date(2024, 6, 30)
    with pytest.raises(SystemExit):
        main(["daily_weather", sf001, "--start", "2024-06-01"])
