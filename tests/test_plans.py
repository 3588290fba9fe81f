"""Plan checks: lexeme lookups reach the Parquet scan, and positions need no single-partition window."""

import tempfile

from pyspark.sql import functions as F

from lexora.operators.index import lookup, postings_from_vectors, write_postings
from lexora.operators.order import with_positions
from lexora.operators.vectors import vector_backfill


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_lookup_pushes_lexeme_filter(spark, golden):
    path = tempfile.mkdtemp(prefix="lexora-postings-") + "/p"
    write_postings(postings_from_vectors(vector_backfill(golden)), path)
    plan = _plan(lookup(spark.read.parquet(path), ["user", "account"]))
    assert "PushedFilters: [In(lexeme" in plan or "PushedFilters: [IsNotNull(lexeme), In(lexeme" in plan


def test_positions_avoid_single_partition_window(spark):
    df = spark.range(1000).withColumn("k", F.col("id") % 7)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # else so few rows end in one task
    try:
        assert len(with_positions(df, [F.col("k").asc(), F.col("id").asc()]).inputFiles()) > 1
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    rows = with_positions(df, [F.col("k").asc(), F.col("id").asc()]).orderBy("position").collect()
    assert [r.position for r in rows] == list(range(1, 1001))
    assert [(r.k, r.id) for r in rows] == sorted((i % 7, i) for i in range(1000))
