"""Drift, correlation, growing splits and backtests, against brute force on rows made up for these tests."""

import datetime as dt
import math
import random

import pytest

from cellarlab.operators import distributions
from cellarlab.schema import MEASUREMENTS

SCHEMA = "sample_id bigint, wine_type string, quality int, measured_at timestamp_ntz, loaded_at timestamp_ntz, " + ", ".join(f"{m} double" for m in MEASUREMENTS)


def _rows(n: int, seed: int = 4) -> list[tuple]:
    """Samples over seven months: coarse values with ties, gaps, a constant column, copies, and one month without pH."""
    draw = random.Random(seed)
    out = []
    for i in range(n):
        day = dt.datetime(2022, 11, 3) + dt.timedelta(days=draw.randint(0, 200))
        values = [round(draw.gauss(5 + day.month / 4, 1), 1) for _ in MEASUREMENTS]
        values[0] = draw.choice([None, math.nan, -0.0, 0.0, 1.0, 2.0, 2.0])
        values[1] = 7.0
        values[8] = None if day.month == 2 else values[8]
        out.append((i, draw.choice(["red", "white"]), draw.choice([None, 5, 6, 7, 8]), day, day + dt.timedelta(days=draw.choice([0, 1, 60])), *values))
    return out + out[:9]


def _valid(v):
    return v is not None and not math.isnan(v)


@pytest.mark.parametrize("pairs_per_range", [1_000_000, 7])
def test_monthly_drift(spark, pairs_per_range):
    rows = _rows(400)
    found = {(r.month, r.feature): (r.n_month, r.n_earlier, r.drift) for r in distributions.monthly_drift(spark.createDataFrame(rows, SCHEMA), pairs_per_range).collect()}
    rows = list({r[0]: r for r in rows}.values())
    months = sorted({r[3].date().replace(day=1) for r in rows})
    assert len(found) == 11 * len(months)
    for month in months:
        for k, name in enumerate(MEASUREMENTS):
            own = [r[5 + k] for r in rows if _valid(r[5 + k]) and r[3].date().replace(day=1) == month]
            earlier = [r[5 + k] for r in rows if _valid(r[5 + k]) and r[3].date().replace(day=1) < month]
            n, m, drift = found[month, name]
            assert (n, m) == (len(own), len(earlier))
            if own and earlier:
                assert drift == pytest.approx(max(abs(sum(x <= v for x in own) / n - sum(x <= v for x in earlier) / m) for v in own + earlier))
            else:
                assert drift is None
    assert distributions.monthly_drift(spark.createDataFrame([], SCHEMA)).collect() == []


def _ranks(values):
    return [sum(w < v for w in values) + (sum(w == v for w in values) + 1) / 2 for v in values]


@pytest.mark.parametrize("pairs_per_range", [1_000_000, 7])
def test_feature_correlations(spark, pairs_per_range):
    rows = _rows(250)
    found = {(r.variable_a, r.variable_b): r.correlation for r in distributions.feature_correlations(spark.createDataFrame(rows, SCHEMA), pairs_per_range).collect()}
    rows = [r for r in {r[0]: r for r in rows}.values() if all(map(_valid, r[5:]))]
    columns = {m: [r[5 + k] for r in rows] for k, m in enumerate(MEASUREMENTS)}
    columns |= {"is_red": [r[1] == "red" for r in rows], "label": [(r[2] or 0) >= 7 for r in rows]}
    assert len(found) == 78 and all(a < b for a, b in found)
    for (a, b), correlation in found.items():
        x, y = _ranks(columns[a]), _ranks(columns[b])
        mean = (len(x) + 1) / 2
        spread = math.sqrt(sum((v - mean) ** 2 for v in x) * sum((v - mean) ** 2 for v in y))
        if "volatile_acidity" in (a, b):
            assert correlation is None
        else:
            assert correlation == pytest.approx(sum((v - mean) * (w - mean) for v, w in zip(x, y, strict=True)) / spread, abs=1e-12)
