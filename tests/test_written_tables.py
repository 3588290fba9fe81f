"""Jobs that write tables: what they store and return for the golden catalog and a small feed."""

from datetime import datetime
from pathlib import Path
from urllib.parse import urlparse

import pytest

from lexora import session
from lexora.functions.highlight import fragments
from lexora.operators.changes import CHANGES_SCHEMA
from lexora.operators.index import POSTING_COLUMNS, postings_from_vectors
from lexora.plans.unified import current_snapshot
from lexora.session import cut_lineage, passing_scratch
from lexora.streaming import index_upkeep

NOON = datetime(2024, 5, 1, 12)
# Made up for the tests: change, version, type, op, schema, table, column, name, description, owner, times.
CHANGES = [
    (1, 10, "schema", "insert", 900, None, None, "billing", None, None, NOON, NOON),
    (2, 11, "table", "insert", 900, 901, None, "charges", "Card charges", 1, NOON, NOON),
    (3, 12, "column", "insert", None, 901, 902, "amount", None, None, NOON, NOON),
    (4, 13, "column", "insert", None, 1, 903, "phone", None, None, NOON, NOON),
    (5, 14, "table", "update", 77, 2, None, "orders", "Moved to no schema", 2, NOON, NOON),
    (6, 15, "view", "insert", 1, None, None, "not a level", "kept whole", None, NOON, NOON),
]
REQUESTS = [(k, NOON, q, None, None, None, None, None) for k, q in enumerate(["zebra", " Zebra", "customer"])]


def test_excerpts_share_no_word():
    text = " ".join(f"w{k}" for k in range(1, 121))
    shown = fragments(text, [1, 51]).replace("<mark>", "").replace("</mark>", "").replace(" ... ", " ").split()
    assert len(shown) == len(set(shown)) and {"w1", "w51"} <= set(shown)
    assert fragments("a b c d e f g h", [1, 8], max_words=3) == "<mark>a</mark> b c ... g <mark>h</mark>"


def test_upkeep_writes_changes_only_and_survives_a_crash(spark, golden, tmp_path, monkeypatch):
    feed = spark.createDataFrame(CHANGES, CHANGES_SCHEMA)
    root = str(tmp_path)
    state = index_upkeep.IndexState.create(spark, golden, root, with_view=True)

    def fail(*_):
        raise RuntimeError("stopped before the switch")

    with monkeypatch.context() as broken:
        broken.setattr(index_upkeep, "_write_pointer", fail)
        with pytest.raises(RuntimeError):
            state.apply_batch(feed.where("change_id <= 3"), "a")
    assert state.read_view().count() == 15
    state = index_upkeep.IndexState.create(spark, golden, root, with_view=True)
    state.apply_batch(feed.where("change_id <= 3"), "a")
    monkeypatch.setattr(index_upkeep, "MAX_SEGMENTS", 2)
    assert spark.read.parquet(f"{current_snapshot(spark, root)}/vectors").count() == 3
    state.apply_batch(feed.where("change_id > 3"), "b")  # the third segment, so all become one
    ids = {(r.result_type, r.entity_id) for r in state.read_view().collect()}
    assert ids == {("schema", k) for k in (1, 2, 3, 900)} | {("table", k) for k in (1, 3, 4, 5, 901)} | {
        ("column", k) for k in (1, 2, 5, 6, 7, 902, 903)
    }
    expected = postings_from_vectors(index_upkeep.entity_vectors(state.read_entities())).collect()
    assert sorted(state.read_postings().select(*POSTING_COLUMNS).collect()) == sorted(expected)


def test_passing_scratch_goes_with_its_block(spark):
    kept = cut_lineage(spark.range(3))
    with passing_scratch():
        outer = cut_lineage(spark.range(4))
        files = outer.inputFiles()
        with passing_scratch():
            inner = cut_lineage(spark.range(5)).inputFiles()
        assert outer.count() == 4 and not any(Path(urlparse(f).path).exists() for f in inner)
    assert not any(Path(urlparse(f).path).exists() for f in files)
    assert kept.count() == 3


def test_index_upkeep_leaves_no_scratch(spark, golden, tmp_path):
    before = set(session._made)
    index_upkeep.IndexState.create(spark, golden, f"{tmp_path}/state", with_view=True)
    assert set(session._made) == before
