"""Sketch estimates against exact counts over the same rows."""

from __future__ import annotations

import os

import pytest

from lexidex.operators import analytics, search
from lexidex.sources.tables import read_table

from .conftest import data_root


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    return os.path.join(data_root(), request.param)


def test_hourly_counts_add_up(spark, folder):
    queries = search.query_normalize(read_table(spark, folder, "search_log"))
    rows = analytics.hourly_counts(queries).collect()
    assert all(r.n_valid + r.n_invalid == r.n_queries for r in rows)
    assert sum(r.n_queries for r in rows) == queries.count()
    assert all(r.hour_start.minute == 0 and r.hour_start.second == 0 for r in rows)
