"""As-of joins against a brute-force search on random small inputs, including keys nobody probes."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from mirrorfolio.operators.temporal import asof_backward, asof_forward

BASE = dt.date(2024, 1, 1)
KEYS = ["A", "B", "C", None]

bar_rows = st.lists(
    st.tuples(st.sampled_from(KEYS[:3]), st.integers(0, 30),
              st.one_of(st.none(), st.floats(-5, 50, allow_nan=False))),
    max_size=40, unique_by=lambda r: (r[0], r[1]),
)
probe_rows = st.lists(
    st.tuples(st.sampled_from(KEYS), st.one_of(st.none(), st.integers(-3, 33))),
    max_size=25,
)


def _day(i):
    return None if i is None else BASE + dt.timedelta(days=i)


def _frames(spark, bars, probes):
    b = spark.createDataFrame([(k, _day(d), v) for k, d, v in bars], "key string, bar_date date, v double")
    p = spark.createDataFrame([(k, _day(d)) for k, d in probes], "key string, probe_date date")
    return b, p


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(bars=bar_rows, probes=probe_rows)
def test_forward_and_backward_match_brute_force(spark, bars, probes):
    b, p = _frames(spark, bars, probes)
    wanted = {(k, _day(d)) for k, d in probes if k is not None and d is not None}

    forward = {(r.key, r.probe_date): (r.bar_date, r.v)
               for r in asof_forward(p, b, "key", "probe_date", "bar_date", ["v"]).collect()}
    expect_forward = {}
    for k, d in wanted:
        later = sorted((_day(bd), v) for bk, bd, v in bars if bk == k and _day(bd) >= d)
        expect_forward[(k, d)] = later[0] if later else (None, None)
    assert forward == expect_forward

    backward = {(r.key, r.probe_date): r.v
                for r in asof_backward(p, b, "key", "probe_date", "bar_date", "v").collect()}
    expect_backward = {}
    for k, d in wanted:
        earlier = sorted((_day(bd), v) for bk, bd, v in bars if bk == k and _day(bd) <= d and v is not None)
        expect_backward[(k, d)] = earlier[-1][1] if earlier else None
    assert backward == expect_backward


def test_the_greatest_of_several_bars_on_a_day_counts(spark):
    b, p = _frames(spark, [("A", 5, 3.0), ("A", 5, 9.0), ("A", 5, 4.0), ("A", 6, 50.0)], [("A", 2), ("A", 5)])
    found = asof_forward(p, b, "key", "probe_date", "bar_date", ["v"]).collect()
    assert sorted((r.probe_date, r.bar_date, r.v) for r in found) == [(_day(2), _day(5), 9.0), (_day(5), _day(5), 9.0)]
