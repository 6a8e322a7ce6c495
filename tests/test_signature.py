"""Energy signatures, meter checks, benchmarks, restated months and point audits on small made-up rows."""

import datetime as dt
import random
from zoneinfo import ZoneInfo

import numpy as np
import pytest
from gridkeep.operators import catalog as cat
from gridkeep.operators import consumption as cons
from gridkeep.operators import signature
from gridkeep.tables import SCHEMAS

T, D, UTC, MADRID = dt.datetime, dt.date, dt.timezone.utc, ZoneInfo("Europe/Madrid")


def _day(cups, day, kwh, data_type="data_1h", skip=0):
    """A local day's readings that sum to ``kwh``, the first ``skip`` of them missing."""
    at, end = (T(d.year, d.month, d.day, tzinfo=MADRID).astimezone(UTC) for d in (day, day + dt.timedelta(days=1)))
    step = dt.timedelta(seconds=3600 if data_type == "data_1h" else 900)
    slots = int((end - at) / step)
    return [(cups, at + i * step, kwh / slots if i >= skip else None, "Real", data_type, "r", at) for i in range(slots)]


def test_signature_of_complete_days(spark):
    draw, first = random.Random(3), D(2023, 1, 1)
    warmth = {first + dt.timedelta(days=i): round(draw.uniform(0, 30), 2) for i in range(120)}
    use = {d: 10 + 1.5 * max(0, 16 - t) + 0.5 * max(0, t - 16) for d, t in warmth.items()}
    landed = [r for i, d in enumerate(warmth) for r in _day("a", d, use[d], skip=int(i % 10 == 0))]  # also when clocks change
    landed += [r for d in list(warmth)[:9] for r in _day("b", d, 5.0, "data_15m")]
    landed += _day("c", first, 5.0)  # no weather near it
    supplies = spark.createDataFrame([(c, None, None, None, None, n, None) for c, n in [("a", "u"), ("a", "v"), ("b", "v"), ("c", "w")]], SCHEMAS["supplies"])
    positions = spark.createDataFrame([("u", "p"), ("v", "p"), ("v", "q")], "username string, station_id string")
    temperatures = [(p, d, t + shift) for d, t in warmth.items() for p, shift in (("p", 1.0), ("q", -1.0))]
    temperatures = spark.createDataFrame(temperatures, "station_id string, day date, mean_temperature double")
    stored = spark.createDataFrame(landed, SCHEMAS["consumption"])
    found = {r.cups: r for r in signature.energy_signature(stored, supplies, positions, temperatures).collect()}
    assert set(found) == {"a", "b"}
    assert tuple(found["b"]) == ("b", "data_15m", 9, *(None,) * 5)
    a = found["a"]
    assert (a.days, a.balance, a.rmse) == (108, 16, 0.0)
    assert (a.base, a.heating, a.cooling) == (pytest.approx(10), pytest.approx(1.5), pytest.approx(0.5))


def test_signature_has_the_least_error():
    draw = np.random.default_rng(1)
    for n in (10, 11, 40):
        t, kwh = draw.uniform(-5, 25, n).round(1), draw.uniform(0, 9, n)
        fits = {}
        for balance in range(-10, 40):
            if (t < balance).sum() >= 5 and (t > balance).sum() >= 5:
                # Normal equations instead of the function's own solver.
                x = np.column_stack([np.ones(n), np.clip(balance - t, 0, None), np.clip(t - balance, 0, None)])
                fits[balance] = np.sqrt(np.mean((x @ np.linalg.solve(x.T @ x, x.T @ kwh) - kwh) ** 2))
        found = signature.best_signature(t, kwh)
        if not fits:
            assert found is None
        else:
            assert found[-1] == pytest.approx(min(fits.values())) and fits[found[0]] == pytest.approx(found[-1])
    assert signature.best_signature(np.full(50, 7.0), np.ones(50)) is None


def _records(spark, rows):
    columns = [c.split("`")[1] for c in SCHEMAS["site_records"].split(", ")]
    return spark.createDataFrame([tuple({"imported_at": T(2023, 1, 1), **r}.get(c) for c in columns) for r in rows], SCHEMAS["site_records"])


def test_months_restated_since_their_report(spark):
    early, late, report = T(2023, 11, 20), T(2023, 12, 5), T(2023, 12, 1, tzinfo=UTC)

    def row(cups, at, kwh, fetched, run="r"):
        return (cups, at, kwh, "Real", "data_1h", run, fetched)

    rows = [row("a", T(2023, 10, 1), 1.0, early), row("a", T(2023, 10, 1), 1.0, late, "r2"),  # fetched again, unchanged
            row("b", T(2023, 10, 1), 1.0, early), row("b", T(2023, 10, 1), None, late), row("b", T(2023, 10, 2), 4.0, late),
            row("c", T(2023, 10, 1), None, early), row("c", T(2023, 10, 1), None, late),
            row("d", T(2023, 10, 1), 1.0, late),  # never reported
            row("e", T(2023, 11, 30, 23), 1.0, early), row("e", T(2023, 11, 30, 23), 2.0, late)]  # December in Madrid
    found = cons.restated_months(spark.createDataFrame(rows, SCHEMAS["consumption"]), report).collect()
    assert [tuple(r) for r in found] == [("b", D(2023, 10, 1), 1, 1, 1.0, 4.0)]


def test_points_that_are_dead_undeclared_or_never_polled(spark):
    def listed(kind, type, object_id, name="n"):
        return (f"{kind}.csv", 1, "b", "B", kind, name, type, object_id, None, None, None)

    def polled(visit, no, type, object_id, ok, value=None, day=1):
        return (visit, no, "b", "B", T(2023, 1, day), "p", object_id, type, ok, value)

    points = [listed("template", "analog-value", "7"), listed("export", "analogValue", "(x, 7)"), listed("ede", "2", "7", None),
              listed("ede", "99", "8"), listed("template", "file", "1"), listed("template", None, None)]
    outcomes = [polled("v1", 0, "analogValue", 7, True, "1"), polled("v1", 0, "analogValue", 7, True, "1"), polled("v2", 0, "analogValue", 7, False, day=2),
                polled("v1", 1, "binaryInput", 3, False), polled("v3", -1, None, None, False), polled("v3", 1, "device", 1, True)]
    found = cat.point_audit(spark.createDataFrame(points, SCHEMAS["points"]), spark.createDataFrame(outcomes, SCHEMAS["poll_outcomes"])).collect()
    assert sorted(map(tuple, found), key=str) == sorted([
        ("b", "analogValue", 7, "n", True, True, True, 2, 1, T(2023, 1, 1), "1"),
        ("b", "binaryInput", 3, "p", False, False, False, 1, 1, None, None),
        ("b", None, None, "n", True, False, False, 0, 0, None, None),
    ], key=str)
