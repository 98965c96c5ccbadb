"""Payment punctuality, unusual readings and reviewed text files against plain-Python versions."""

import math
from collections import defaultdict
from statistics import NormalDist, mean, stdev

import pytest
from tidemark.plans import climate


def test_unusual_temperatures(spark, small):
    groups = defaultdict(list)
    rows = climate.unusual_temperatures(spark, small).collect()
    for r in climate.temperatures(spark, small).where("average_temperature is not null").collect():
        groups[r.city, r.country, r.latitude, r.longitude, int(r.dt[5:7])].append(r.average_temperature)
    assert len(rows) == sum(map(len, groups.values())) and {r.verdict for r in rows} == {"cold", "usual", "warm"}
    for r in rows[::7]:
        values = groups[r.city, r.country, r.latitude, r.longitude, r.dt.month]
        normal = NormalDist(mean(values), stdev(values))
        assert r.share_below == pytest.approx(normal.cdf(r.average_temperature), abs=1e-9)
        assert (r.low_limit, r.high_limit) == pytest.approx((normal.inv_cdf(0.05), normal.inv_cdf(0.95)))
        assert r.verdict == ("cold" if r.average_temperature < r.low_limit else "warm" if r.average_temperature > r.high_limit else "usual")
