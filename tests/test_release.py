"""Releases of the catalog: what they report, that they hold together after a crash, and that two streams both count."""

from __future__ import annotations

from datetime import datetime

import pytest

from lexora import jobs
from lexora.operators.changes import CHANGES_SCHEMA
from lexora.streaming import index_upkeep

NOON = datetime(2024, 5, 1, 12)
# Made up: a renamed schema with two tables and three columns, a new table with a column, a table that loses its schema.
FEED = [
    (1, 10, "schema", "update", 1, None, None, "trade", "Customer orders and invoices", None, NOON, NOON),
    (2, 11, "table", "insert", 2, 90, None, "logins", None, 1, NOON, NOON),
    (3, 12, "column", "insert", None, 90, 91, "moment", None, None, NOON, NOON),
    (4, 13, "table", "update", 77, 4, None, "sessions", "Login history of each user", 1, NOON, NOON),
    (5, 14, "view", "insert", 1, None, None, "not a level", None, None, NOON, NOON),
]
REPORT = {
    # entities, added, changed, removed, view_changed, postings_added, postings_removed
    "schema": (3, 0, 1, 0, 1, 1, 1),
    "table": (5, 1, 0, 1, 2, 1, 4),
    "column": (7, 1, 0, 1, 3, 1, 3),
}


def _report(rows) -> dict:
    return {r.entity_type: tuple(r)[1:] for r in rows.collect()}


def test_a_release_reports_changes_and_survives_crashes(spark, golden, tmp_path, monkeypatch):
    feed = spark.createDataFrame(FEED, CHANGES_SCHEMA)
    state = index_upkeep.IndexState.create(spark, golden, str(tmp_path), with_view=True)
    before = sorted(state.read_view().collect()), state.read_postings().count()
    store = index_upkeep.IndexState._store
    for last in ("entities", "postings", "view"):

        def fail(self, segment, part, *rest, last=last):
            store(self, segment, part, *rest)
            if part == last:
                raise RuntimeError("stopped")

        with monkeypatch.context() as broken:
            broken.setattr(index_upkeep.IndexState, "_store", fail)
            with pytest.raises(RuntimeError):
                state.release(feed, "a")
        assert (sorted(state.read_view().collect()), state.read_postings().count()) == before
    assert _report(state.release(feed, "a")) == REPORT
    again = {k: (v[0], 0, 0, 0, 0, 0, 0) for k, v in REPORT.items()}
    assert _report(state.release(feed, "a")) == _report(state.release(feed, "b")) == again
    found = jobs.search(spark, "", "trade", index=str(tmp_path)).collect()
    assert [(r.result_type, r.entity_id, r.rank) for r in found] == [("schema", 1, 10.0)]


def test_a_column_change_reads_no_other_columns(spark, golden, tmp_path, monkeypatch):
    state = index_upkeep.IndexState.create(spark, golden, str(tmp_path), with_view=True)
    looked_up = []
    children = index_upkeep.IndexState._children

    def watched(self, part, segments, level, parents):
        looked_up.append(parents.count())
        return children(self, part, segments, level, parents)

    monkeypatch.setattr(index_upkeep.IndexState, "_children", watched)
    one = [(1, 10, "column", "update", None, 1, 2, "mail", "Email of the user", None, NOON, NOON)]
    state.apply_batch(spark.createDataFrame(one, CHANGES_SCHEMA), "a")
    assert set(looked_up) == {0}
    assert state.read_view().where("result_type = 'column' and entity_id = 2").first().name == "mail"


def test_two_streams_into_one_index_both_count(spark, golden, tmp_path):
    state = index_upkeep.IndexState.create(spark, golden, f"{tmp_path}/state")
    for k, rows in enumerate((FEED[:1], FEED[1:3])):
        spark.createDataFrame(rows, CHANGES_SCHEMA).write.parquet(f"{tmp_path}/feed{k}")
        index_upkeep.start_stream(spark, state, f"{tmp_path}/feed{k}", f"{tmp_path}/checkpoint{k}").awaitTermination()
    names = {(r.entity_type, r.entity_id): r.name for r in state.read_entities().collect()}
    assert (names["schema", 1], names["table", 90], names["column", 91]) == ("trade", "logins", "moment")
