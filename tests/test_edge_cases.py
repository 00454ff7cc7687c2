"""Inputs at the edges of what the jobs promise, with answers written by hand."""

from __future__ import annotations

import datetime as dt

import pytest
from lexidex.operators import corpus


def test_line_ends_are_found_as_bytes(spark):
    rows = [(1, 1, "u", dt.datetime(2026, 1, 1), 200, b"caf\xe9\r\nend"), (2, 2, "u", dt.datetime(2026, 1, 1), 200, b"a\nb\r")]
    fetches = spark.createDataFrame(
        rows, "fetch_id long, book_id long, url string, fetched_at timestamp, http_status int, content binary")
    assert {r["fetch_id"]: r["has_crlf"] for r in corpus.encoding_check(fetches).collect()} == {1: True, 2: False}
    plan = corpus.fetch_rejects(fetches)._jdf.queryExecution().executedPlan().toString()
    shuffled = [line for line in plan.splitlines() if "Aggregate" in line or "Exchange" in line]
    assert not any("content" in line for line in shuffled)
