"""Entity histories, the activity of owners and spelling suggestions on hand-worked rows and against plain versions."""

from __future__ import annotations

import os
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta

import pytest

from lexora import jobs
from lexora.functions.analyze import STOP_WORDS, english_lexeme, tokenize
from lexora.operators import history, spelling
from lexora.operators.changes import CHANGES_SCHEMA
from lexora.operators.fuzzy import trigram_set

NOON = datetime(2024, 5, 1, 12)


def _change(number, version, hour, kind, ids, name, owner=None, description=None):
    """A made-up change; ``ids`` are those of its schema, table and column."""
    at = NOON + timedelta(hours=hour)
    return (number, version, kind, "update", *ids, name, description, owner, at, at)


# Table 2 belongs to owner 2 in the catalog, to owner 1 from 13:00 and to nobody from 15:00.
CHANGES = [
    _change(1, 10, 0, "column", (None, 2, 3), "user_id"),
    _change(2, 20, 1, "table", (1, 2, None), "orders", 1, "Purchases made by a customer"),
    _change(3, 30, 2, "column", (None, 2, 3), "user_id"),
    _change(4, 31, 2, "column", (None, 2, 4), "notes", description="Free text from the user"),
    _change(5, 40, 3, "table", (1, 2, None), "orders"),
    _change(6, 50, 4, "column", (None, 2, 4), "remarks"),
    _change(7, 15, 5, "table", (1, 2, None), "late and older", 2),
    _change(8, 60, 24, "table", (2, 1, None), "users", 9),  # an unknown owner
]


@pytest.mark.parametrize("slice_size", [4096, 10])
def test_histories_number_states_across_ranges_of_versions(spark, golden, monkeypatch, slice_size):
    monkeypatch.setattr(history, "SLICE", slice_size)
    feed = spark.createDataFrame(CHANGES[::-1] + CHANGES[:3], CHANGES_SCHEMA)
    found = defaultdict(list)
    for r in sorted(history.catalog_history(golden, feed).collect()):
        found[r.entity_type, r.entity_id].append((r.state, r.version, r.name, r.owner_id, r.valid_to))
    hours = [NOON + timedelta(hours=k) for k in range(6)]
    assert found["table", 2] == [
        (1, None, "orders", 2, hours[5]), (2, 15, "late and older", 2, hours[1]), (3, 20, "orders", 1, hours[3]), (4, 40, "orders", None, None)
    ]
    assert found["column", 4] == [(1, None, "notes", None, hours[4]), (2, 50, "remarks", None, None)]  # change 4 repeats the state
    assert found["column", 3] == [(1, None, "user_id", None, hours[0]), (2, 10, "user_id", None, None)]
    assert found["schema", 1] == [(1, None, "sales", None, None)] and len(found) == 15


def test_a_table_that_changes_hands_counts_for_both_owners(spark, golden):
    feed = spark.createDataFrame(CHANGES + CHANGES[2:4], CHANGES_SCHEMA)
    found = {(r.owner_id, r.day): tuple(r)[2:] for r in history.owner_activity(golden, feed).collect()}
    assert found == {(1, date(2024, 5, 1)): ("Ada Park", 1, 2, 3), (2, date(2024, 5, 1)): ("Ben Ruiz", 1, 1, 2)}


def test_suggestions_equal_comparing_every_pair(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    names = Counter(w for r in jobs._named_entities(jobs.clean(spark, root)).collect() for w in set(tokenize(r.name)) - set(STOP_WORDS))
    lexemes = {r.lexeme for r in jobs.inverted_index_build(spark, root).select("lexeme").distinct().collect()}
    asked = Counter()
    for r in jobs.search_request_validate(spark, root).where("valid").collect():
        asked.update({w for w in tokenize(r.q) if w not in STOP_WORDS and english_lexeme(w) not in lexemes})
    grams = {w: set(trigram_set(w)) for w in [*names, *asked]}
    want = {}
    for word, n in asked.items():
        scored = [(len(grams[word] & grams[k]) / len(grams[word] | grams[k]), uses, k) for k, uses in names.items()]
        near = sorted((x for x in scored if x[0] >= 0.3), key=lambda x: (-x[0], -x[1], x[2].encode()))
        want[word] = (n, near[0][2], round(near[0][0], 6)) if near else (n, None, None)
    assert {r.word: tuple(r)[1:] for r in jobs.spelling_suggestions(spark, root).collect()} == want and want


def test_ties_go_to_the_more_used_word(spark):
    asked = spark.createDataFrame([("acount",), ("zzz",)], "word string")
    known = spark.createDataFrame([("account", 1), ("acountx", 5), ("acounty", 5), ("other", 9)], "word string, uses int")
    assert [(r.word, r.suggestion) for r in spelling.most_similar(asked, known).collect()] == [("acount", "acountx")]
    assert spelling.most_similar(asked, known.limit(0)).count() == 0
