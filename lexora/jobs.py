"""Runnable jobs: each takes a SparkSession and the folder holding the input tables.

The folder holds ``catalog_owners``, ``catalog_schemas``, ``catalog_tables``,
``catalog_columns``, ``catalog_changes``, ``search_requests`` and
``documents`` as Parquet (``<name>.parquet``).  Jobs that write data take an
``out`` folder; by default they use a fresh folder under the session's
``spark.checkpoint.dir`` and return what they read back.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexora.functions.analyze import lexeme_array
from lexora.functions.match import drop_helpers, filter_match, mark_words, name_tier, tiered_rank, with_cover_density, with_match
from lexora.functions.query import parse_query
from lexora.operators import changes as ch
from lexora.operators import history as hi
from lexora.operators import spelling
from lexora.operators.context import column_context, table_context, union_all
from lexora.operators.documents import analyze_simple, document_postings, search_documents
from lexora.operators.fuzzy import trigram_postings, with_similarity
from lexora.operators.index import (
    consistency,
    hot_lexemes,
    lexeme_frequency,
    postings_from_vectors,
    vocabulary_size,
    write_postings,
)
from lexora.operators.order import with_positions
from lexora.operators.vectors import VECTOR_TYPE, vector_backfill, write_vectors
from lexora.plans import reports
from lexora.plans import requests as rq
from lexora.plans import search as se
from lexora.plans import unified as un
from lexora.plans.stored import CatalogIndex, kept_index
from lexora.session import cut_lineage
from lexora.sources.catalog import (
    RELATIONS,
    Catalog,
    clean_catalog,
    quarantined_rows,
    read_catalog_snapshot,
    read_raw_catalog,
    validate_catalog,
    write_catalog_snapshot,
)

TABLE_FILES = {
    "owners": "catalog_owners",
    "schemas": "catalog_schemas",
    "tables": "catalog_tables",
    "columns": "catalog_columns",
}


def table_path(root: str, name: str) -> str:
    return f"{root}/{name}.parquet"


def raw_catalog(spark: SparkSession, root: str) -> Catalog:
    return read_raw_catalog(spark, {r: table_path(root, TABLE_FILES[r]) for r in RELATIONS})


def clean(spark: SparkSession, root: str) -> Catalog:
    """The clean catalog of the raw tables in ``root``."""
    return clean_catalog(raw_catalog(spark, root)).clean


def indexed(spark: SparkSession, root: str) -> se.IndexedCatalog:
    return se.IndexedCatalog.build(clean(spark, root))


def build_search_index(spark: SparkSession, root: str, out: str) -> None:
    """Store the clean catalog and its postings in the folder ``out``, which the searches take as ``index``."""
    CatalogIndex.write(clean(spark, root), out)


def search_index(spark: SparkSession, root: str, index: str | None = None) -> CatalogIndex:
    """The stored index or release in ``index``; without a folder, the index that this process keeps for the tables in ``root``."""
    from lexora.streaming.index_upkeep import IndexState, exists

    if index and exists(spark, f"{index}/{un.POINTER}"):
        return IndexState(spark, index).index()
    tables = [table_path(root, TABLE_FILES[r]) for r in RELATIONS]
    return CatalogIndex.read(spark, index) if index else CatalogIndex.kept(spark, tables, lambda: clean(spark, root))


def changes(spark: SparkSession, root: str) -> DataFrame:
    return ch.read_changes(spark, table_path(root, "catalog_changes"))


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for a job's output under the session's checkpoint folder."""
    from lexora.session import checkpoint_dir

    return f"{checkpoint_dir(spark).rstrip('/')}/lexora-{name}-{uuid.uuid4().hex}"


# ------------------------------------------------------------------ catalog


def catalog_validate(spark: SparkSession, root: str) -> DataFrame:
    return validate_catalog(raw_catalog(spark, root))


def catalog_load(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the clean snapshot and the quarantine; return per-relation counts."""
    out = out or work_dir(spark, "catalog")
    raw = raw_catalog(spark, root)
    res = clean_catalog(raw, stored=True)  # read for the snapshot, the quarantine and the counts
    snap = f"{out}/snapshot-{uuid.uuid4().hex}"
    write_catalog_snapshot(res.clean, f"{snap}/clean")
    for r, df in quarantined_rows(res).items():
        df.write.mode("overwrite").parquet(f"{snap}/quarantine/{r}")
    un._write_pointer(spark, out, snap)
    stored = read_catalog_snapshot(spark, f"{snap}/clean")
    rows = []
    for r in RELATIONS:
        read = raw.relation(r).agg(F.count(F.lit(1)).alias("n"))
        distinct = res.distinct[r].agg(F.count(F.lit(1)).alias("n"))
        kept = stored.relation(r).agg(F.count(F.lit(1)).alias("n"))
        rows.append(
            read.select(
                F.lit(r).alias("relation"),
                F.col("n").cast("bigint").alias("rows_read"),
                kept.scalar().cast("bigint").alias("rows_kept"),
                (distinct.scalar() - kept.scalar()).cast("bigint").alias("rows_quarantined"),
            )
        )
    return union_all(rows)


def catalog_append(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the clean catalog to ``out``, add the feed's inserts as further files and return them."""
    out = out or work_dir(spark, "appended")
    write_catalog_snapshot(clean(spark, root), out)
    stored = read_catalog_snapshot(spark, out)
    added = cut_lineage(ch.append_inserts(stored, changes(spark, root)))
    ch.append_to_snapshot(added, out)
    return added


def change_feed_quarantine(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the feed's bad rows, whole and with their reason, to ``out``; return their ids and reasons."""
    out = out or work_dir(spark, "quarantine")
    ch.write_quarantine(changes(spark, root), out)
    return spark.read.parquet(out).select("change_id", "reason")


def change_feed_latest(spark: SparkSession, root: str) -> DataFrame:
    return ch.latest_changes(changes(spark, root))


def late_changes(spark: SparkSession, root: str) -> DataFrame:
    return ch.late_changes(changes(spark, root))


def _applied(spark: SparkSession, root: str) -> tuple[Catalog, DataFrame]:
    cat = clean(spark, root)
    after = ch.apply_changes(ch.catalog_entities(cat), cat.owners, ch.latest_changes(changes(spark, root)))
    return cat, after


def catalog_apply_changes(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Apply the feed to the clean catalog; ``out`` gets a new snapshot and the bad rows, and then points to them."""
    out = out or work_dir(spark, "applied")
    snap = f"{out}/snapshot-{uuid.uuid4().hex}"
    ch.write_quarantine(changes(spark, root), f"{snap}/quarantine")
    _, after = _applied(spark, root)
    after.write.parquet(f"{snap}/entities")
    un._write_pointer(spark, out, snap)
    stored = spark.read.parquet(f"{snap}/entities")
    return stored.select("entity_type", "entity_id", "name", "description", "parent_id", "owner_id", "version")


def catalog_diff(spark: SparkSession, root: str) -> DataFrame:
    cat, after = _applied(spark, root)
    return ch.catalog_diff(ch.catalog_entities(cat), after)


def catalog_history(spark: SparkSession, root: str) -> DataFrame:
    """Every state that each schema, table and column has had, and from when to when it held."""
    return hi.catalog_history(clean(spark, root), changes(spark, root))


def owner_activity(spark: SparkSession, root: str) -> DataFrame:
    """For every owner and day the number of tables and columns that the feed touched."""
    return hi.owner_activity(clean(spark, root), changes(spark, root))


def list_owners(spark: SparkSession, root: str) -> DataFrame:
    o = clean(spark, root).owners.select("id", "name", "email")
    return with_positions(o, [F.col("name").asc(), F.col("id").asc()]).withColumn(
        "position", F.col("position").cast("int")
    )


def _schema_list(schemas: DataFrame) -> DataFrame:
    s = schemas.select("id", "name", "description")
    return with_positions(s, [F.col("name").asc(), F.col("id").asc()]).withColumn(
        "position", F.col("position").cast("int")
    )


def list_schemas(spark: SparkSession, root: str) -> DataFrame:
    return _schema_list(clean(spark, root).schemas)


def schemas_of_owner(cat: Catalog, owner_id: int | None) -> DataFrame:
    """Schemas holding a table of the owner (every schema when ``owner_id`` is None)."""
    if owner_id is None:
        return _schema_list(cat.schemas)
    owned = cat.tables.where(F.col("owner_id") == F.lit(owner_id).cast("bigint")).select(
        F.col("schema_id").alias("id")
    )
    return _schema_list(cat.schemas.join(owned, "id", "left_semi"))


def list_schemas_by_owner(spark: SparkSession, root: str, owner_id: int | None = 1) -> DataFrame:
    return schemas_of_owner(clean(spark, root), owner_id)


def owner_schema_pairs(spark: SparkSession, root: str) -> DataFrame:
    cat = clean(spark, root)
    pairs = cat.tables.where(F.col("owner_id").isNotNull()).groupBy("owner_id", "schema_id").agg(
        F.count(F.lit(1)).alias("tables")
    )
    s = cat.schemas.select(F.col("id").alias("schema_id"), F.col("name").alias("schema_name"))
    j = pairs.join(s, "schema_id", "inner")
    ordered = with_positions(j, [F.col("owner_id").asc(), F.col("schema_name").asc(), F.col("schema_id").asc()], "_g")
    firsts = ordered.groupBy("owner_id").agg(F.min("_g").alias("_first"))
    return ordered.join(firsts, "owner_id").select(
        "owner_id", "schema_id", "schema_name", "tables", (F.col("_g") - F.col("_first") + 1).cast("int").alias("position")
    )


# ------------------------------------------------------------------ analysis and index


def text_analyze(spark: SparkSession, root: str) -> DataFrame:
    cols = clean(spark, root).columns.select("id", lexeme_array(F.col("description")).alias("lx"))
    return cols.select("id", F.posexplode("lx").alias("_i", "lexeme")).where(F.col("lexeme").isNotNull()).select(
        "id", "lexeme", (F.col("_i") + 1).cast("int").alias("pos")
    )


def text_analyze_simple(spark: SparkSession, root: str) -> DataFrame:
    return analyze_simple(spark.read.parquet(table_path(root, "documents")).select("doc_id", "text"))


def vectors(spark: SparkSession, root: str) -> DataFrame:
    return vector_backfill(clean(spark, root))


def vector_backfill_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    out = out or work_dir(spark, "vectors")
    write_vectors(vectors(spark, root), out)
    return spark.read.parquet(out).select("entity_type", "entity_id", F.col("search_vector").cast(VECTOR_TYPE))


def inverted_index_build(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    out = out or work_dir(spark, "postings")
    write_postings(postings_from_vectors(cut_lineage(vectors(spark, root))), out)  # range partitioning reads twice
    return spark.read.parquet(out)


def feed_tag(feed: DataFrame) -> str:
    """A name for a feed, so that only the same one is skipped when it comes again: another has other rows."""
    rows, seen = feed.agg(F.count("*"), F.bit_xor(F.xxhash64("change_id", "version"))).first()
    return f"feed-{rows}-{(seen or 0) & (1 << 64) - 1:x}"


def index_upsert(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Build the index of the clean catalog, then bring it up to date with the feed as one batch."""
    from lexora.streaming.index_upkeep import IndexState

    out = out or work_dir(spark, "index")
    state = IndexState.create(spark, clean(spark, root), out)
    feed = changes(spark, root)
    state.apply_batch(feed, feed_tag(feed))
    return state.read_postings().select("lexeme", "entity_type", "entity_id", "positions")


def catalog_release(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Apply the feed to the release in ``out`` and publish catalog, view and postings as the next one; count what changed.

    A new folder first gets the clean catalog as its release.  Searches take the folder as ``index``.
    """
    from lexora.streaming.index_upkeep import IndexState

    state = IndexState.create(spark, clean(spark, root), out or work_dir(spark, "release"), with_view=True)
    feed = changes(spark, root)
    return state.release(feed, feed_tag(feed))


def index_consistency_check(spark: SparkSession, root: str, index: str | None = None) -> DataFrame:
    """Compare the postings stored in ``index`` with a fresh analysis; without a folder, those of a new build."""
    stored = spark.read.parquet(index) if index else inverted_index_build(spark, root)
    v = vectors(spark, root)
    return consistency(stored, postings_from_vectors(v), v)


def lexeme_document_frequency(spark: SparkSession, root: str) -> DataFrame:
    return lexeme_frequency(postings_from_vectors(vectors(spark, root)))


def vocabulary_size_approx(spark: SparkSession, root: str) -> DataFrame:
    return vocabulary_size(vectors(spark, root))


def top_lexemes_approx(spark: SparkSession, root: str) -> DataFrame:
    return hot_lexemes(vectors(spark, root))


# ------------------------------------------------------------------ matching


def _matching_vectors(spark: SparkSession, root: str, q: str) -> DataFrame:
    """Entities that match q, with their entries of its lexemes, from the stored postings."""
    pq = parse_query(q)
    return filter_match(search_index(spark, root).vectors(pq), pq)


def _matching_rows(spark: SparkSession, root: str, q: str) -> DataFrame:
    """Rows of the stored view that match q."""
    return filter_match(search_index(spark, root).view_for(q), parse_query(q))


def _match(spark: SparkSession, root: str, q: str) -> DataFrame:
    return _matching_vectors(spark, root, q).select("entity_type", "entity_id")


def match_websearch(spark, root, q: str = 'customer OR "unit price" -archived'):
    return _match(spark, root, q)


def match_all(spark, root, q: str = "customer account"):
    return _match(spark, root, q)


def match_any(spark, root, q: str = "invoice OR payment"):
    return _match(spark, root, q)


def match_exclude(spark, root, q: str = "customer -archived"):
    return _match(spark, root, q)


def match_phrase(spark, root, q: str = '"unit price"'):
    return _match(spark, root, q)


def match_empty(spark, root, q: str = "the", page_no: int = 1, page_size: int = 20):
    hits = se.flagship_hits(search_index(spark, root).for_query(q), q)
    return se.page_summary(hits, q, page_no, page_size)


def scope_filter(spark, root, owner_id: int | None = 1, schema_id: int | None = None):
    t = se.scope_filter(clean(spark, root).tables, owner_id, schema_id)
    return t.select(F.col("id").alias("table_id"), "owner_id", "schema_id")


def _named_entities(cat: Catalog) -> DataFrame:
    return union_all([
        cat.schemas.select(F.lit("schema").alias("entity_type"), F.col("id").alias("entity_id"), "name"),
        cat.tables.select(F.lit("table").alias("entity_type"), F.col("id").alias("entity_id"), "name"),
        cat.columns.select(F.lit("column").alias("entity_type"), F.col("id").alias("entity_id"), "name"),
    ])


def name_match_tier(spark, root, q: str = "customer"):
    e = _named_entities(clean(spark, root))
    return e.select("entity_type", "entity_id", name_tier(F.col("name"), q).alias("tier"))


def table_context_job(spark, root):
    return table_context(clean(spark, root))


def column_context_job(spark, root):
    return column_context(clean(spark, root))


def rank_cover_density(spark, root, q: str = "customer account"):
    pq = parse_query(q)
    return with_cover_density(_matching_vectors(spark, root, q), pq).select("entity_type", "entity_id", "r")


def rank_tiered(spark, root, q: str = "customer"):
    hits = with_cover_density(_matching_rows(spark, root, q), parse_query(q))
    return hits.select(F.col("result_type").alias("entity_type"), "entity_id", "r", name_tier(F.col("name"), q).alias("tier")).withColumn(
        "rank", tiered_rank(F.col("entity_type"), F.col("tier"), F.col("r"))
    )


def highlight_name(spark, root, q: str = "customer"):
    return _matching_rows(spark, root, q).select(
        F.col("result_type").alias("entity_type"), "entity_id",
        mark_words(F.col("name"), F.col("search_vector"), parse_query(q).positive_lexemes).alias("name_highlight"),
    )


def highlight_fragments(spark, root, q: str = "customer"):
    """Excerpts of every match; only the matches' texts are analysed."""
    return se.with_excerpts(_matching_rows(spark, root, q), parse_query(q)).select(
        F.col("result_type").alias("entity_type"), "entity_id", "description_highlight"
    )


# ------------------------------------------------------------------ roll-up and searches


def _indirect(spark, root, q: str, owner_id, schema_id) -> DataFrame:
    """Via-column roll-up of the tables that pass the filters and do not match q themselves."""
    ic = search_index(spark, root).for_query(q)
    pq = parse_query(q)
    roll = se.rollup_via_columns(se.column_hits(ic, pq, owner_id, schema_id))
    t = drop_helpers(with_match(se.scope_filter(ic.tables, owner_id, schema_id), pq, out="matched"))
    t = t.where(~F.col("matched")).select(F.col("id").alias("table_id"))
    return roll.join(t, "table_id", "inner")


def indirect_match(spark, root, q: str = "customer", owner_id=None, schema_id=None):
    return _indirect(spark, root, q, owner_id, schema_id).select(
        "table_id", F.col("matching_columns").cast("bigint")
    )


def child_score_rollup(spark, root, q: str = "customer", owner_id=None, schema_id=None):
    return _indirect(spark, root, q, owner_id, schema_id).select(
        "table_id", F.round(5.5 + F.col("mean_r"), 6).alias("rank")
    )


def matched_columns(spark, root, q: str = "customer", owner_id=None, schema_id=None):
    return _indirect(spark, root, q, owner_id, schema_id).select("table_id", "matched_columns")


def parent_expand(spark, root, q: str = "customer"):
    return se.parent_rows(search_index(spark, root).for_query(q), parse_query(q)).select(
        "table_id", "rank", "name_highlight", "description_highlight", "schema_id", "schema_name", "owner_id",
        "owner_name",
    )


def dedupe_best(spark, root, q: str = "customer"):
    hits = with_cover_density(_matching_rows(spark, root, q), parse_query(q))
    direct = hits.select("result_type", "entity_id", F.col("r").alias("rank"), F.lit("direct").alias("source"))
    parents = hits.where("result_type = 'column'").groupBy("table_id").agg(F.max("r").alias("_m")).select(
        F.lit("table").alias("result_type"), F.col("table_id").alias("entity_id"),
        F.round(0.9 * F.col("_m"), 6).alias("rank"), F.lit("parent").alias("source"),
    )
    best = se.dedupe_best(direct.unionByName(parents), prefer=F.col("source").asc())
    return best.select("result_type", "entity_id", "rank", "source")


def union_entities(spark, root, q: str = "customer"):
    return _matching_rows(spark, root, q).drop("search_vector")


def total_count(spark, root, q: str = "customer", owner_id=None, schema_id=None):
    hits = se.flagship_hits(search_index(spark, root).for_query(q), q, owner_id, schema_id).select("result_type", "entity_id")
    from lexora.operators.order import attach_count

    return attach_count(hits, hits)


def paginate(spark, root, q: str = "customer", page_no: int = 2, page_size: int = 20):
    hits = se.flagship_hits(search_index(spark, root).for_query(q), q)
    from lexora.operators.order import page

    return page(hits, se.flagship_order(), page_no, page_size).select("result_type", "entity_id", "position")


def page_summary(spark, root, q: str = "customer", page_no: int = 1, page_size: int = 20):
    return se.page_summary(se.flagship_hits(search_index(spark, root).for_query(q), q), q, page_no, page_size)


def search_unpaged(spark, root, q: str = "customer", owner_id=None, schema_id=None, index: str | None = None):
    return se.search_unpaged(search_index(spark, root, index).for_query(q), q, owner_id, schema_id)


def search(spark, root, q: str = "customer", owner_id=None, schema_id=None, include_parent_tables=True,
           page_no: int = 1, page_size: int = 20, index: str | None = None):
    se.check_search_args(q, page_no, page_size)
    return se.search(search_index(spark, root, index).for_query(q), q, owner_id, schema_id, include_parent_tables, page_no, page_size)


def search_catalog(spark, root, q: str = "customer", owner_id=None, schema_id=None, include_parent_tables=True,
                   page_no: int = 1, page_size: int = 20, index: str | None = None):
    return se.search_catalog(search_index(spark, root, index).for_query(q), q, owner_id, schema_id, include_parent_tables, page_no, page_size)


# ------------------------------------------------------------------ unified view


def unified_view(spark, root):
    return un.unified_view(indexed(spark, root))


def materialized_index(spark, root, out: str | None = None):
    out = out or work_dir(spark, "view")
    un.write_snapshot(un.unified_view(indexed(spark, root)), out)
    return un.read_view(spark, out)


def search_unified(spark, root, q: str = "customer", owner_id=None, schema_id=None, page_no=1, page_size=20,
                   index: str | None = None):
    """Flat search of the stored view."""
    return un.search_unified(search_index(spark, root, index).view_for(q), q, owner_id, schema_id, page_no, page_size)


def search_with_parents(spark, root, q: str = "customer", owner_id=None, schema_id=None, page_no=1, page_size=20,
                        index: str | None = None):
    stored = search_index(spark, root, index)
    return un.search_with_parents(stored.view_for(q), q, owner_id, schema_id, page_no, page_size, tables=stored.view)


def trigram_similarity(spark, root, text: str = "custmer", threshold: float = 0.3):
    e = _named_entities(clean(spark, root))
    return with_similarity(e, "name", text).where(F.col("similarity") >= threshold).select(
        "entity_type", "entity_id", F.round("similarity", 6).alias("similarity")
    )


def trigram_index(spark, root, out: str | None = None):
    out = out or work_dir(spark, "trigrams")
    post = trigram_postings(_named_entities(clean(spark, root)))
    write_postings(post, out, ("trigram", "entity_type", "entity_id"))
    return spark.read.parquet(out)


def rank_frequency(spark, root, q: str = "customer account"):
    return un.rank_frequency(search_index(spark, root).vectors(parse_query(q)), q)


def search_hybrid(spark, root, q: str = "customer", fuzzy_text: str = "custmer", index: str | None = None):
    stored = search_index(spark, root, index)
    return un.search_hybrid(_named_entities(stored.cat), stored.vectors(parse_query(q)), stored.trigrams, q, fuzzy_text)


# ------------------------------------------------------------------ documents


def _documents_index(spark: SparkSession, root: str, anew: bool = False) -> str:
    """The folder of the document postings that this process keeps."""
    path = table_path(root, "documents")

    def build(out: str) -> None:
        write_postings(document_postings(spark.read.parquet(path).select("doc_id", "text")), out, ("token", "doc_id"))

    return kept_index(spark, [path], build, anew)


def documents_index(spark, root):
    """Build the token postings of all documents; later searches in this process read them."""
    return spark.read.parquet(_documents_index(spark, root, anew=True))


def documents_search(spark, root, q: str = "thon erin", index: str | None = None):
    """Search documents through their postings, stored in ``index`` or kept by this process."""
    docs = spark.read.parquet(table_path(root, "documents")).select("doc_id", "text")
    return search_documents(docs, q, postings=spark.read.parquet(index or _documents_index(spark, root)))


# ------------------------------------------------------------------ request log


def requests(spark: SparkSession, root: str) -> DataFrame:
    from lexora.sources.catalog import read_declared

    return read_declared(spark, table_path(root, "search_requests"), rq.REQUESTS_SCHEMA)


def search_request_validate(spark, root):
    return rq.validate_requests(requests(spark, root)).drop("received_at")


def popular_queries(spark, root):
    v = rq.validate_requests(requests(spark, root)).where(F.col("valid"))
    return rq.popular_queries(v)


def search_batch(spark, root, index: str | None = None):
    stored = search_index(spark, root, index)
    asked = rq.validate_requests(requests(spark, root))
    return rq.search_batch(stored.cat, asked, stored.postings)


def search_batch_summaries(spark, root, index: str | None = None):
    stored = search_index(spark, root, index)
    asked = rq.validate_requests(requests(spark, root))
    return rq.batch_summaries(stored.cat, asked, stored.postings)


def zero_result_queries(spark, root, index: str | None = None):
    stored = search_index(spark, root, index)
    asked = rq.validate_requests(requests(spark, root))
    return rq.zero_result_queries(stored.cat, asked, stored.postings)


def spelling_suggestions(spark, root, index: str | None = None):
    """For every word searched for that the catalog lacks, the most similar word in catalog names."""
    stored = search_index(spark, root, index)
    asked = rq.validate_requests(requests(spark, root)).where("valid")
    return spelling.spelling_suggestions(asked, _named_entities(stored.cat), stored.postings)


def _valid_requests(spark: SparkSession, root: str) -> DataFrame:
    return rq.validate_requests(requests(spark, root)).where("valid")


def search_latency_profile(spark, root, index: str | None = None):
    """For each normalised query its hits, the postings that it reads and the pages asked for."""
    stored = search_index(spark, root, index)
    return reports.latency_profile(stored.cat, _valid_requests(spark, root), stored.postings)


def query_completions(spark, root, out: str | None = None, index: str | None = None):
    """Store, in order of the typed text, the most asked searches that begin with it and find something."""
    out = out or work_dir(spark, "completions")
    found = cut_lineage(reports.query_completions(search_latency_profile(spark, root, index)))
    write_postings(found, out, ("typed", "position"))
    return spark.read.parquet(out)


def search_release_check(spark, root, index: str | None = None):
    """Before the feed is published: what it changes on the result page of every logged request."""
    stored = search_index(spark, root, index)
    return reports.release_check(stored.cat, stored.postings, changes(spark, root), _valid_requests(spark, root))


def documentation_backlog(spark, root, index: str | None = None):
    """Tables with missing descriptions and how many logged searches show them."""
    stored = search_index(spark, root, index)
    return reports.documentation_backlog(stored.cat, _valid_requests(spark, root), stored.postings)


def description_suggestions(spark, root):
    """A description for every column without one, from equally named columns."""
    return reports.description_suggestions(clean(spark, root))


# ------------------------------------------------------------------ streams


def index_stream(spark, root, out: str | None = None):
    """Keep the index current from the feed read as a stream; return the final postings."""
    from lexora.streaming.index_upkeep import IndexState, start_stream

    out = out or work_dir(spark, "index-stream")
    state = IndexState.create(spark, clean(spark, root), f"{out}/state")
    start_stream(spark, state, table_path(root, "catalog_changes"), f"{out}/checkpoint").awaitTermination()
    return state.read_postings().select("lexeme", "entity_type", "entity_id", "positions")


def materialized_index_stream(spark, root, out: str | None = None):
    """Keep the stored unified view current from the feed read as a stream; return the view."""
    from lexora.streaming.index_upkeep import IndexState, start_stream

    out = out or work_dir(spark, "view-stream")
    state = IndexState.create(spark, clean(spark, root), f"{out}/state", with_view=True)
    start_stream(spark, state, table_path(root, "catalog_changes"), f"{out}/checkpoint").awaitTermination()
    return state.read_view()


def search_stream(spark, root, out: str | None = None):
    """Answer the request log read as a stream against a fixed catalog snapshot."""
    from lexora.streaming.request_stream import RequestAnswerer, start_request_stream

    out = out or work_dir(spark, "request-stream")
    build_search_index(spark, root, f"{out}/index")
    fixed = search_index(spark, root, f"{out}/index")
    answerer = RequestAnswerer(spark, fixed.cat, fixed.postings, f"{out}/answers")
    start_request_stream(spark, answerer, table_path(root, "search_requests"), f"{out}/checkpoint").awaitTermination()
    return answerer.results()
