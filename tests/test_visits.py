"""Tests for selecting the latest prediction per stop visit with at most one chunk in memory."""

import random
from functools import partial

import pytest

from delayline.operators import groups
from delayline.operators.chunks import CHUNK_BYTES, per_chunk
from delayline.plans.visits import stop_visits
from tests.comparing import assert_rows, collect_rows
from tests.datasets import MIDNIGHT


def test_stop_visits_does_not_sort_before_shuffle(table):
    event = {"route_id": "A", "trip_id": "t", "stop_id": "s", "poll_epoch": MIDNIGHT}
    visits = stop_visits(
        table("trip_updates", [{**event, "delay_seconds": n} for n in (9, 4)])
    )
    plan = visits._jdf.queryExecution().executedPlan().toString()
    assert "Sort" not in plan.rpartition("Exchange")[2]
    assert collect_rows(visits, "delay_seconds") == [(4,)]


@pytest.mark.parametrize("chunk_bytes", [500, CHUNK_BYTES])
def test_chunked_last_per_key_matches_unchunked_with_ties_and_nulls(
    frame, settings, monkeypatch, chunk_bytes
):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "10"})
    monkeypatch.setattr(
        groups, "per_chunk", partial(per_chunk, chunk_bytes=chunk_bytes)
    )
    column_values = [None, *range(80)], [None, -1, 0], [None, "", "Z", "a", "é"]
    choose = random.Random(1).choice
    random_rows = [tuple(map(choose, column_values)) for _ in range(300)]
    df = frame("key int, time long, name string", random_rows).coalesce(1)
    expected = collect_rows(groups.last_per_key(df, ["key"], ["time"]))
    assert_rows(groups.last_per_key(df, ["key"], ["time"], in_chunks=True), expected)
