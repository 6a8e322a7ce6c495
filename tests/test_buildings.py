"""Outages, savings, peak power and certificates on small made-up rows."""

import datetime as dt
import random

import pytest
from gridkeep.operators import consumption as cons
from gridkeep.operators.outages import connection_outages
from gridkeep.tables import SCHEMAS

T, D = dt.datetime, dt.date


def _outages(visits):
    worked = {}
    for building, at, ok in visits:
        worked[building, at] = worked.get((building, at), False) or ok
    found, failing = [], []
    for (building, at), ok in sorted(worked.items()) + [((None, None), True)]:
        if failing and (ok or failing[0][0] != building):
            restored = at if failing[0][0] == building else None
            found.append((failing[0][0], failing[0][1], failing[-1][1], restored, len(failing)))
            failing = []
        if not ok:
            failing.append((building, at))
    return found


@pytest.mark.parametrize("slice_unit", ["hour", "day", "year"])
def test_outages_do_not_depend_on_the_slices(spark, slice_unit):
    draw = random.Random(2)
    start = T(2022, 12, 30)
    visits = []
    for building, share in (("a", 0.5), ("b", 0.9), ("c", 0.1), ("d", 1.0), ("e", 0.0)):
        for _ in range(80):
            at = start + dt.timedelta(minutes=30 * draw.randrange(200))
            visits += [(building, at, draw.random() >= share)] * draw.choice([1, 1, 2])
    rows = [(b, None, at, ok, []) for b, at, ok in visits]
    found = connection_outages(spark.createDataFrame(rows, SCHEMAS["poll_logs"]), slice_unit).collect()
    assert sorted(map(tuple, found), key=str) == sorted(_outages(visits), key=str)


def test_outage_example(spark):
    rows = [("b", None, T(2023, 1, 1, h), h not in (2, 3), []) for h in (1, 2, 3, 5)]
    found = connection_outages(spark.createDataFrame(rows, SCHEMAS["poll_logs"])).collect()
    assert [tuple(r) for r in found] == [("b", T(2023, 1, 1, 2), T(2023, 1, 1, 3), T(2023, 1, 1, 5), 2)]


def _records(spark):
    at = T(2023, 1, 1)
    columns = [c.split("`")[1] for c in SCHEMAS["site_records"].split(", ")]
    rows = [
        dict(id="d1", kind="supply", id_centres_consum="b1", imported_at=at),
        dict(id="d1", kind="supply", id_centres_consum="b2", imported_at=T(2022, 1, 1)),
        dict(id="d2", kind="supply", id_centres_consum="b1", imported_at=at),
        dict(id="d3", kind="supply", id_centres_consum="gone", imported_at=at),
        dict(id="b1", kind="building", name="School", inventory_code="C1", area=0.0, id_entity="e", imported_at=at),
        dict(id="b2", kind="building", name="Other", inventory_code="C1", area=10.0, imported_at=at),
        dict(id="p1", kind="solar_plant", id_centres_consum="b1", peak_kw=2.5, imported_at=at),
        dict(id="p2", kind="solar_plant", id_centres_consum="b1", imported_at=at),
    ]
    return spark.createDataFrame([tuple(r.get(c) for c in columns) for r in rows], SCHEMAS["site_records"])


def _metering(spark, readings):
    rows = [(*r, "r", T(2023, 6, 1)) for r in readings]
    return spark.createDataFrame(rows, SCHEMAS["metering"])


def test_peak_power_uses_the_time_of_each_period(spark):
    def record(month, *periods, fetched=T(2023, 9, 1)):
        wide = [v for p in periods for v in p] + [None, 0.0] * (6 - len(periods))
        return ("c", month, *wide, fetched)

    rows = [
        record(T(2023, 1, 1), (T(2023, 1, 5), 4.2), (None, 9.0)),
        record(T(2023, 2, 1), (T(2023, 2, 7), 4.2), (T(2023, 2, 8), None)),
        record(T(2023, 2, 1), (T(2023, 2, 7), 99.0), fetched=T(2023, 8, 1)),
        record(T(2022, 12, 1), (T(2022, 12, 31, 23, 30), 1.0)),  # 2023 in Madrid
    ]
    found = [tuple(r) for r in cons.peak_power(spark.createDataFrame(rows, SCHEMAS["max_power"])).collect()]
    assert found == [("c", 2023, 1, 4.2, T(2023, 1, 5), 3)]
