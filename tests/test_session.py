"""Working folders are per input folder and per state version."""

from __future__ import annotations

from stationrain.session import STATE_VERSION, input_key, workspace


def test_workspace_is_per_input_and_versioned(spark):
    a = workspace(spark, "/data/one/sf0.1", "backfill")
    b = workspace(spark, "/data/two/sf0.1", "backfill")
    assert a != b and a.endswith("/backfill") and f"state-v{STATE_VERSION}" in a
    assert input_key("/data/one/sf0.1") == input_key("/data/one/sf0.1/")
    assert input_key("/data/one/sf0.1").startswith("sf0.1-")
