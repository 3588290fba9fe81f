"""Hand-worked cases of query parsing, ranking, positions, similarity and request keys."""

import pytest
from pyspark.sql import functions as F
from lexora.functions.query import parse_query
from lexora.operators.fuzzy import with_similarity
from lexora.operators.order import page, with_positions
from lexora.plans.search import search
from lexora.plans.unified import _write_pointer, current_snapshot


def test_positions_of_wide_rows_are_complete(spark):
    rows = spark.range(300_000).withColumn("k", F.xxhash64("id") % 1000).withColumn("text", F.repeat(F.sha2(F.col("id").cast("string"), 256), 8))
    found = with_positions(rows, [F.col("k"), F.col("id")])
    assert found.agg(F.countDistinct("position"), F.min("position"), F.max("position")).first() == (300_000, 1, 300_000)
    deep = page(rows, [F.col("id")], 2501, 100).collect()
    assert sorted((r.id, r.position) for r in deep) == [(k, k + 1) for k in range(250_000, 250_100)]


@pytest.mark.parametrize("q", ['customer (-archived)', 'customer (-"archived")', "(customer) -archived"])
def test_exclusions_in_parentheses(q):
    (clause,) = parse_query(q).clauses
    assert [i.lexemes for i in clause.positive] == [i.lexemes for i in parse_query("customer").clauses[0].positive]
    assert len(clause.negative) == 1


def test_threshold_is_compared_before_rounding(spark):
    names = spark.createDataFrame([("abc",)], "name string")
    third = with_similarity(names, "name", "abx").first().similarity
    assert third == 1 / 3


def test_pointer_is_replaced(spark, tmp_path):
    for name in "first", "second":
        _write_pointer(spark, str(tmp_path), f"{tmp_path}/{name}")
        assert current_snapshot(spark, str(tmp_path)).endswith(name)
