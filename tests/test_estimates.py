"""Tests for reports with no plain SQL equivalent, using brute-force results or error bounds."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import pytest

from perdiem import schema as c
from perdiem.audit import queries
from tests import brute_force
from tests.support import sql_tuples, tuples


def values_by_agency(data_dir: str) -> dict[str | None, list[float]]:
    values = defaultdict(list)
    for agency, value in sql_tuples("measured_trips", data_dir, c.AGENCY, c.VALUE):
        values[agency].append(value)
    return {agency: sorted(agency_values) for agency, agency_values in values.items()}


def test_approx_frequent_destinations_are_within_error_bounds(spark, data_dir):
    destinations = sql_tuples("silver_legs", data_dir, c.TO_CITY, c.TO_STATE)
    exact_counts = Counter(dest for dest in destinations if dest[0] is not None)
    total_legs = exact_counts.total()
    rows = tuples(queries.approx_frequent_destinations(spark, data_dir))
    estimates = {(city, state): count for city, state, count in rows}

    assert {
        dest for dest, count in exact_counts.items() if count >= 0.005 * total_legs
    } <= estimates.keys()
    for dest, count in estimates.items():
        assert exact_counts[dest] >= 0.004 * total_legs
        assert abs(count - exact_counts[dest]) <= 0.001 * total_legs


def test_hub_ranks_match_brute_force(spark, data_dir):
    legs = sql_tuples(
        "silver_legs", data_dir, c.FROM_CITY, c.FROM_STATE, c.TO_CITY, c.TO_STATE
    )
    edges = [
        (leg[:2], leg[2:])
        for leg in legs
        if None not in leg[::2] and leg[:2] != leg[2:]
    ]
    rows = tuples(queries.city_hub_rank(spark, data_dir))
    expected = brute_force.pagerank(edges, 0.85, 20)
    assert len(rows) == len(expected)
    scores = {(city, state): score for city, state, score in rows}
    assert scores == pytest.approx(expected, rel=1e-9)
