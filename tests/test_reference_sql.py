"""Jobs with reference SQL agree with DuckDB on the smallest tables and on the odd tables."""

import os

import pytest

from lexora import jobs, sql_reference
from lexora.testing.compare import difference, duckdb_over, rows_of_spark, rows_of_sql

CASES = {
    "catalog_validate": (jobs.catalog_validate, sql_reference.CATALOG_VALIDATE),
    "catalog_load": (jobs.catalog_load, sql_reference.CATALOG_LOAD),
    "change_feed_quarantine": (jobs.change_feed_quarantine, sql_reference.CHANGE_FEED_QUARANTINE),
    "change_feed_latest": (jobs.change_feed_latest, sql_reference.CHANGE_FEED_LATEST),
    "late_changes": (jobs.late_changes, sql_reference.LATE_CHANGES),
    "catalog_apply_changes": (jobs.catalog_apply_changes, sql_reference.CATALOG_APPLY_CHANGES),
    "catalog_diff": (jobs.catalog_diff, sql_reference.CATALOG_DIFF),
    "catalog_history": (jobs.catalog_history, sql_reference.CATALOG_HISTORY),
    "owner_activity": (jobs.owner_activity, sql_reference.OWNER_ACTIVITY),
    "catalog_append": (jobs.catalog_append, sql_reference.CATALOG_APPEND),
    "list_owners": (jobs.list_owners, sql_reference.LIST_OWNERS),
    "list_schemas": (jobs.list_schemas, sql_reference.LIST_SCHEMAS),
    "list_schemas_by_owner": (jobs.list_schemas_by_owner, sql_reference.LIST_SCHEMAS_BY_OWNER),
    "owner_schema_pairs": (jobs.owner_schema_pairs, sql_reference.OWNER_SCHEMA_PAIRS),
    "scope_filter": (jobs.scope_filter, sql_reference.SCOPE_FILTER),
    "table_context": (jobs.table_context_job, sql_reference.TABLE_CONTEXT),
    "column_context": (jobs.column_context_job, sql_reference.COLUMN_CONTEXT),
    "name_match_tier": (jobs.name_match_tier, sql_reference.NAME_MATCH_TIER),
    "trigram_similarity": (jobs.trigram_similarity, sql_reference.TRIGRAM_SIMILARITY),
    "trigram_index": (jobs.trigram_index, sql_reference.TRIGRAM_INDEX),
    "text_analyze_simple": (jobs.text_analyze_simple, sql_reference.TEXT_ANALYZE_SIMPLE),
    "documents_index": (jobs.documents_index, sql_reference.DOCUMENTS_INDEX),
    "documents_search": (jobs.documents_search, sql_reference.DOCUMENTS_SEARCH),
    "search_request_validate": (jobs.search_request_validate, sql_reference.SEARCH_REQUEST_VALIDATE),
    "popular_queries": (jobs.popular_queries, sql_reference.POPULAR_QUERIES),
}


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, data_dir):
    root = os.path.join(data_dir, request.param)
    if not os.path.isdir(root):
        pytest.skip(f"{root} is missing")
    return root, duckdb_over(root)


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_equals_sql(spark, tables, name):
    root, con = tables
    job, sql = CASES[name]
    assert difference(rows_of_spark(job(spark, root)), rows_of_sql(con, sql)) is None
