"""Laws between operators: JVM and per-pair evaluation agree, postings equal scans,
upserts equal rebuilds, and streams equal batches however they are split."""

import os
import random
import tempfile

import pytest
from pyspark.sql import functions as F

from lexora import jobs
from lexora.functions.match import filter_match
from lexora.functions.query import parse_query
from lexora.operators.index import lookup, postings_from_vectors

WORDS = ["user", "account", "order", "admin", "the", "email"]
QUERIES = [
    "user", "user account", '"user account"', "user OR admin", "user -admin", "-user", "user order account",
    '"user the account"', "account OR user email", '-"user account"', 'user "order email" OR admin',
]


def _random_vectors(n: int, seed: int = 3):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        entries = []
        for pos in range(1, rnd.randint(0, 12) + 1):
            if rnd.random() < 0.8:
                entries.append((rnd.choice(WORDS[:-2] + ["email"]), pos, rnd.choice("AABD")))
        rows.append((i, entries))
    return rows


def test_postings_lookup_equals_scan(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    vec = jobs.vectors(spark, root)
    post = postings_from_vectors(vec)
    exploded = post.select("lexeme", "entity_type", "entity_id", F.explode("positions").alias("p")).select(
        "entity_type", "entity_id", "lexeme", "p.pos", "p.weight")
    entries = vec.select("entity_type", "entity_id", F.explode("search_vector").alias("e")).select(
        "entity_type", "entity_id", "e.lexeme", "e.pos", "e.weight")
    assert sorted(exploded.collect()) == sorted(entries.collect())
    for q in ["customer", "account", "order"]:
        lex = parse_query(q).positive_lexemes
        by_postings = {(r.entity_type, r.entity_id) for r in lookup(post, lex).collect()}
        by_scan = {(r.entity_type, r.entity_id) for r in filter_match(vec, parse_query(q)).collect()}
        assert by_postings == by_scan


def _feed_in_parts(spark, root: str, parts: int, scratch: str) -> list[str]:
    """The feed in arrival order, cut into ``parts`` single Parquet files."""
    rows = jobs.changes(spark, root).orderBy("received_at", "change_id").collect()
    schema = jobs.changes(spark, root).schema
    size = max(1, len(rows) // parts + 1)
    files = []
    for k in range(parts):
        out = os.path.join(scratch, f"chunk-{k:03d}")
        spark.createDataFrame(rows[k * size:(k + 1) * size], schema).coalesce(1).write.parquet(out)
        (part,) = [f for f in os.listdir(out) if f.endswith(".parquet")]
        files.append(os.path.join(out, part))
    return files


def test_upsert_equals_rebuild_and_stream_equals_batch(spark, data_dir):
    from lexora.operators import changes as ch
    from lexora.streaming.index_upkeep import IndexState, start_stream

    root = os.path.join(data_dir, "sf0.001")
    scratch = tempfile.mkdtemp(prefix="lexora-test-")
    upserted = jobs.index_upsert(spark, root, os.path.join(scratch, "upsert"))
    cat = jobs.clean(spark, root)
    after = ch.entities_to_catalog(
        ch.apply_changes(ch.catalog_entities(cat), cat.owners, ch.latest_changes(jobs.changes(spark, root))), cat.owners)
    from lexora.operators.vectors import vector_backfill

    rebuilt = postings_from_vectors(vector_backfill(after))
    key = ["lexeme", "entity_type", "entity_id", "positions"]
    assert sorted(upserted.select(*key).collect()) == sorted(rebuilt.select(*key).collect())

    # the same feed, split into parts read one file per micro-batch, stopped after the first run and resumed
    files = _feed_in_parts(spark, root, 3, scratch)
    state = IndexState.create(spark, cat, os.path.join(scratch, "stream-state"))
    ckpt = os.path.join(scratch, "stream-ckpt")
    arrivals = os.path.join(scratch, "arrivals")
    os.makedirs(arrivals)
    schema = jobs.changes(spark, root).schema
    os.rename(files[0], os.path.join(arrivals, "part-000.parquet"))
    start_stream(spark, state, arrivals, ckpt, schema=schema, max_files=1).awaitTermination()
    for k, f in enumerate(files[1:], start=1):
        os.rename(f, os.path.join(arrivals, f"part-{k:03d}.parquet"))
    start_stream(spark, state, arrivals, ckpt, schema=schema, max_files=1).awaitTermination()
    streamed = state.read_postings()
    assert sorted(streamed.select(*key).collect()) == sorted(rebuilt.select(*key).collect())
