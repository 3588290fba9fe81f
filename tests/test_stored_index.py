"""Searches of the stored index return what a scan of the catalog returns, and read only what they need."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from lexora import jobs
from lexora.functions.analyze import analyze_text
from lexora.functions.match import filter_match
from lexora.functions.query import parse_query
from lexora.operators.documents import search_documents
from lexora.operators.index import postings_from_vectors
from lexora.operators.vectors import with_entity_vector
from lexora.plans import search as se
from lexora.plans import stored as stored_plans
from lexora.plans import unified as un
from lexora.plans.stored import CatalogIndex, kept_index


@pytest.fixture(scope="module")
def stored(spark, golden, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("index"))
    CatalogIndex.write(golden, folder)
    return CatalogIndex.read(spark, folder)


@pytest.mark.parametrize("q", ["user", '"user account" or customer', "-user", "the"])
def test_stored_search_equals_scan(stored, golden_index, q):
    assert sorted(map(repr, se.search(stored.for_query(q), q).collect())) == sorted(map(repr, se.search(golden_index, q).collect()))


def test_only_postings_of_the_query_are_read(stored):
    plan = se.search_unpaged(stored.for_query("user account"), "user account")
    assert plan.count() > 0
    rows = stored.for_query("user account").columns
    text = rows._jdf.queryExecution().executedPlan().toString()
    assert "In(lexeme, [account,user])" in text and "ArrowEvalPython" not in text


@pytest.mark.parametrize("q", ["user", '"user account" or customer', "order -user", "-user", "the"])
def test_stored_view_equals_scan(stored, golden_index, q):
    def found(view):
        return sorted(map(repr, filter_match(view, parse_query(q)).drop("search_vector").collect()))

    assert found(stored.view_for(q)) == found(un.unified_view(golden_index))


@pytest.mark.parametrize("job", [
    jobs.match_websearch, jobs.match_phrase, jobs.rank_cover_density, jobs.rank_tiered, jobs.rank_frequency, jobs.highlight_name,
    jobs.indirect_match, jobs.parent_expand, jobs.dedupe_best, jobs.union_entities, jobs.total_count,
])
def test_matching_jobs_read_postings(spark, stored, monkeypatch, job):
    monkeypatch.setattr(jobs, "search_index", lambda *_: stored)
    plan = job(spark, "unused", q="user account")._jdf.queryExecution().executedPlan().toString()
    assert "In(lexeme, [account,user])" in plan and "ArrowEvalPython" not in plan


def test_view_files_are_skipped_by_schema_and_by_owner(spark, tmp_path):
    shuffled = F.xxhash64("id")
    rows = spark.range(20_000).select(  # one schema and one owner hold a third of the rows
        F.when(F.col("id") % 3 == 0, 7).otherwise(F.pmod(shuffled, F.lit(200))).alias("schema_id"),
        F.when(F.col("id") % 3 == 1, 9).when(F.col("id") % 7 > 0, F.pmod(shuffled, F.lit(211))).alias("owner_id"),
        F.lit("column").alias("result_type"), F.col("id").alias("entity_id"),
    )
    settings = {"spark.sql.adaptive.coalescePartitions.enabled": "false", "spark.sql.shuffle.partitions": "32"}
    before = {k: spark.conf.get(k) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        un.write_clustered(rows, f"{tmp_path}/view")
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert spark.read.parquet(f"{tmp_path}/view").count() == 20_000
    groups = [pq.read_metadata(f).row_group(0) for f in Path(tmp_path, "view").glob("*.parquet")]
    for place in (0, 1):
        ranges = [g.column(place).statistics for g in groups]
        read = sum(r.has_min_max and r.min <= 150 <= r.max for r in ranges)
        assert 0 < read <= len(groups) / 2


def test_kept_index_follows_its_tables(spark, tmp_path):
    table, built = f"{tmp_path}/t.parquet", []

    def build(out):
        built.append(out)
        spark.read.parquet(table).write.parquet(out)

    spark.range(3).write.parquet(table)
    first = kept_index(spark, [table], build)
    assert kept_index(spark, [table], build) == first and len(built) == 1
    spark.range(5).write.mode("append").parquet(table)
    assert spark.read.parquet(kept_index(spark, [table], build)).count() == 8
    assert kept_index(spark, [table], build, anew=True) == built[2]


def test_document_search_through_postings(spark, tmp_path):
    texts = [(1, "red fox"), (2, "red"), (2, "fox"), (None, "red fox red"), (3, None), (4, "fox or hen")]
    spark.createDataFrame(texts, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    for q in ("red fox", "hen OR red", "fox -red", "-fox"):
        found = jobs.documents_search(spark, str(tmp_path), q)
        assert sorted(map(repr, found.collect())) == sorted(map(repr, search_documents(docs, q).collect())), q


def test_searches_store_only_the_parts_that_they_need(spark, golden, tmp_path, monkeypatch):
    for name, rows in golden.as_dict().items():
        rows.write.parquet(f"{tmp_path}/catalog_{name}.parquet")
    written = []
    for name in ("write_trigrams", "write_view"):
        monkeypatch.setattr(stored_plans, name, lambda cat, path, name=name, write=getattr(stored_plans, name): (written.append(name), write(cat, path)))
    assert jobs.match_all(spark, str(tmp_path), "user account").count() > 0 and written == []
    assert jobs.search_unified(spark, str(tmp_path), "user").count() > 0 and written == ["write_view"]
    assert jobs.search_hybrid(spark, str(tmp_path), "user", "usr").count() > 0 and written == ["write_view", "write_trigrams"]


def test_vectors_and_postings_of_odd_texts(spark):
    rows = [(1, "the user_id", "User of\tthe ids"), (2, None, None), (3, "", "the 名前 the"), (4, "the", ""), (5, "a b a", None)]
    vectors = with_entity_vector(spark.createDataFrame(rows, "entity_id long, name string, description string").coalesce(1))
    expected = {}
    for entity_id, *texts in rows:
        last, own = 0, []
        for text, weight in zip(texts, "AB"):
            own += [(lexeme, pos + last, weight) for lexeme, pos in analyze_text(text)]
            last = own[-1][1] if own else 0
        expected[entity_id] = own
    assert {r.entity_id: [tuple(e) for e in r.search_vector] for r in vectors.collect()} == expected
    found = {(r.lexeme, r.entity_id): [tuple(p) for p in r.positions] for r in postings_from_vectors(vectors, ("entity_id",)).collect()}
    keys = {(lexeme, k) for k, own in expected.items() for lexeme, _, _ in own}
    assert found == {(lexeme, k): [(pos, w) for lx, pos, w in expected[k] if lx == lexeme] for lexeme, k in keys}
