"""Drought index and countries' temperature change over the long station records."""

from __future__ import annotations

import math
from statistics import NormalDist

import numpy as np
import pytest

from tests.conftest import assert_same_rows, duck
from wxlake.plans import rainfall


def test_gamma_tails_match_closed_forms():
    x = np.array([1e-9, 0.3, 1.0, 2.9, 3.1, 8.0, 60.0])
    lower, upper = rainfall.gamma_tails(np.full(7, 3.0), x)
    np.testing.assert_allclose(upper, np.exp(-x) * (1 + x + x * x / 2), rtol=1e-12)
    np.testing.assert_allclose(lower[0], 1e-27 / 6, rtol=1e-8)
    lower, upper = rainfall.gamma_tails(np.full(7, 0.5), x)
    np.testing.assert_allclose(lower, [math.erf(math.sqrt(v)) for v in x], rtol=1e-12)
    np.testing.assert_allclose(upper, [math.erfc(math.sqrt(v)) for v in x], rtol=1e-12)


@pytest.mark.parametrize("folder", ["tiny_dir", "odd_dir"])
def test_drought_index_follows_the_rainfall(spark, request, folder):
    tables_dir = request.getfixturevalue(folder)
    found = rainfall.run_drought_index(spark, tables_dir).cache()
    assert_same_rows(found.drop("spi"), duck(tables_dir), rainfall.THREE_MONTH_SUMS_SQL)
    records = {}
    for r in found.collect():
        records.setdefault((r.station_id, r.month), []).append((r.precip_3m_mm, r.spi))
    rated = 0
    for sums in records.values():
        sums.sort()
        rain = [mm for mm, _ in sums if mm > 0]
        if len(rain) < 10 or rain[0] == rain[-1]:
            assert all(spi is None for _, spi in sums)
            continue
        assert all(a[1] <= b[1] for a, b in zip(sums, sums[1:]))
        rated += 1
    assert rated > 10


def test_dry_months_take_their_share(spark):
    # Made-up station: 20 Marches of which 5 ended a dry quarter, the others with steadily more rain.
    rows = [("VM1", "PRCP", 2000 + y, m, [float(10 * max(0, y - 4))] * 28 + [None] * 3) for y in range(20) for m in (1, 2, 3)]
    months = spark.createDataFrame(rows, "station_id string, element string, year int, month int, daily array<double>")
    found = {r.year: r.spi for r in rainfall.drought_index(months.union(months)).collect()}
    assert len(found) == 20
    assert all(abs(found[2000 + y] - NormalDist().inv_cdf(0.25)) < 1e-12 for y in range(5))
    assert found[2005] > found[2004] and found[2019] > 1
