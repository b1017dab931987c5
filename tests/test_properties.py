"""Generated inputs checked against brute-force Python versions."""

from __future__ import annotations

import datetime as dt
import math
from collections import defaultdict
from decimal import ROUND_HALF_EVEN, Decimal
from fractions import Fraction

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from stationrain.operators.merge import keep_first
from stationrain.operators.rollup import daily_weather
from stationrain.schemas import HOURLY_READINGS

TENTHS = st.integers(min_value=-50, max_value=400).map(lambda n: n / 10)
VALUE = st.one_of(st.none(), st.just(float("nan")), TENTHS)
READING = st.tuples(
    st.sampled_from(["A", "B", "Ä "]),                      # station, with an odd name
    st.integers(min_value=0, max_value=47),                 # hour offset over two days
    st.integers(min_value=0, max_value=2),                  # delivery number
    VALUE, VALUE, VALUE, VALUE)


def _round(q: Fraction) -> float:
    d = Decimal(q.numerator) / Decimal(q.denominator)
    return float(d.quantize(Decimal("0.1"), rounding=ROUND_HALF_EVEN)) + 0.0


def _present(v):
    return v is not None and not math.isnan(v)


def brute_daily(rows):
    latest = {}
    for rid, st_, time, t, p, w, r, fetched in rows:
        key = (st_, time)
        if key not in latest or (fetched, rid) > latest[key][0]:
            latest[key] = ((fetched, rid), (t, p, w, r))
    days = defaultdict(list)
    for (st_, time), (_, vals) in latest.items():
        days[(st_, time.date())].append(vals)
    out = {}
    for key, vals in days.items():
        def col(i):
            return [Fraction(str(v[i])) for v in vals if _present(v[i])]
        t, p, w, r = col(0), col(1), col(2), col(3)
        mean = (lambda xs: _round(sum(xs) / len(xs)) if xs else None)
        out[key] = (mean(t), _round(min(t)) if t else None, _round(max(t)) if t else None,
                    mean(w), mean(p), _round(sum(r)) if r else 0.0, len(vals))
    return out


def _as_rows(generated):
    base = dt.datetime(2024, 3, 1)
    rows = []
    for i, (st_, hour, delivery, t, p, w, r) in enumerate(generated):
        rows.append((i, st_, base + dt.timedelta(hours=hour), t, p, w, r,
                     base + dt.timedelta(days=10 + delivery)))
    return rows


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(READING, min_size=1, max_size=60), st.integers(min_value=1, max_value=7))
def test_daily_weather_matches_brute_force(spark, generated, parts):
    rows = _as_rows(generated)
    spark_rows = [(rid, s, time, t, p, w, r, None, None, fetched)
                  for rid, s, time, t, p, w, r, fetched in rows]
    df = spark.createDataFrame(spark_rows, HOURLY_READINGS).repartition(parts)
    got = {(r["station_name"], r["date_of_record"]):
           (r["avg_temp"], r["min_temp"], r["max_temp"], r["wind_speed"], r["air_pressure"],
            r["rainfall"], r["readings"]) for r in daily_weather(df).collect()}
    assert got == brute_daily(rows)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.sampled_from(["x", "y", "z"]), st.integers(0, 5),
                          st.one_of(st.none(), TENTHS)), min_size=1, max_size=40),
       st.integers(min_value=1, max_value=5))
def test_keep_first_matches_brute_force(spark, rows, parts):
    indexed = [(k, o, v, i) for i, (k, o, v) in enumerate(rows)]
    df = spark.createDataFrame(indexed, "k string, o int, v double, i int").repartition(parts)
    got = {r["k"]: (r["o"], r["i"]) for r in keep_first(df, ["k"], ["o", "i"]).collect()}
    best = {}
    for k, o, v, i in indexed:
        if k not in best or (o, i) < best[k]:
            best[k] = (o, i)
    assert got == best


ATTR = st.one_of(st.none(), st.just(float("nan")), st.integers(0, 3).map(float))
LABEL = st.one_of(st.none(), st.sampled_from(["KA", "TN", "ka"]))


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.sampled_from(["P", "Q"]), ATTR, LABEL, st.integers(0, 30)),
                min_size=1, max_size=40, unique_by=lambda r: (r[0], r[3])),
       st.permutations(list(range(40))), st.integers(1, 5))
def test_station_catalog_matches_brute_force(spark, rows, order, parts):
    from stationrain.operators.catalog import station_catalog

    sheet = order[:len(rows)]
    base = dt.date(2024, 1, 1)
    data = [(sheet[i], s, lat, state, base + dt.timedelta(days=day))
            for i, (s, lat, state, day) in enumerate(rows)]
    df = spark.createDataFrame(data, "sheet_row long, station_name string, latitude double, "
                                     "state string, date_of_record date").withColumns(
        {"longitude": F.lit(None).cast("double"), "district": F.lit("D"),
         "elevation": F.lit(1.0)}).repartition(parts)
    got = {r["station_name"]: (r["latitude"], r["state"], r["first_date"], r["last_date"], r["rows"])
           for r in station_catalog(df).collect()}
    expected = {}
    for s in {r[1] for r in data}:
        mine = sorted((r for r in data if r[1] == s), key=lambda r: r[0])
        lat = next((r[2] for r in mine if _present(r[2])), None)
        state = next((r[3] for r in mine if r[3] is not None), None)
        days = [r[4] for r in mine]
        expected[s] = (lat, state, min(days), max(days), len(mine))
    assert got == expected
