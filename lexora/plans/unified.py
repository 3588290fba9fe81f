"""The unified view: every schema, table and column in one denormalised relation.

It carries each entity's search vector and its full context, so flat searches
read one relation.  A stored copy (the materialized index) is written as a new
snapshot directory plus postings; a small pointer file names the complete
snapshot, and it is replaced only after the snapshot is fully written.
"""

from __future__ import annotations

import os
import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lexora.functions.match import filter_match, mark_words, with_cover_density, with_match, drop_helpers
from lexora.functions.query import parse_query
from lexora.operators.context import column_hit_shape, schema_hit_shape, table_context, union_all
from lexora.operators.fuzzy import frequency_rank, similar_by_postings
from lexora.operators.index import postings_from_vectors, write_postings
from lexora.operators.order import attach_count, page, with_positions
from lexora.operators.vectors import VECTOR_TYPE
from lexora.plans.search import IndexedCatalog, scope_filter, with_excerpts
from lexora.session import cut_lineage

VIEW_COLUMNS = [
    "result_type", "entity_id", "name", "description", "search_vector", "schema_id", "schema_name", "table_id",
    "table_name", "column_id", "column_name", "owner_id", "owner_name",
]


def unified_view(ic: IndexedCatalog) -> DataFrame:
    """One row per schema, table and column with vector and context (owners left-joined)."""
    ctx = table_context(ic.cat)
    s = schema_hit_shape(ic.schemas.select("id", "name", "description", "search_vector"))
    tables = ic.tables.select("id", "name", "description", "search_vector").join(
        ctx.withColumnRenamed("table_id", "id").drop("table_name"), "id", "inner"
    ).select(
        F.lit("table").alias("result_type"), F.col("id").alias("entity_id"), "name", "description", "search_vector",
        "schema_id", "schema_name", F.col("id").alias("table_id"), F.col("name").alias("table_name"),
        F.lit(None).cast("bigint").alias("column_id"), F.lit(None).cast("string").alias("column_name"),
        "owner_id", "owner_name",
    )
    c = column_hit_shape(ic.columns.select("id", "name", "description", "table_id", "search_vector"), ctx)
    return union_all([s.select(*VIEW_COLUMNS), tables.select(*VIEW_COLUMNS), c.select(*VIEW_COLUMNS)])


# ------------------------------------------------------------ stored snapshots

POINTER = "_CURRENT"
CLUSTER_BITS = 6  # of each of schema and owner in the order of stored rows


def _cluster(view: DataFrame) -> Column:
    """A number that is near for rows near in schema and in owner: the bits of both ranks take turns.

    Ranks are places among quantiles, so ids that hold many rows take up as much of the order as they need.
    """
    cuts = [k / (1 << CLUSTER_BITS) for k in range(1, 1 << CLUSTER_BITS)]
    ids = ("schema_id", "owner_id")
    bounds = view.agg(*(F.percentile_approx(c, cuts, 10_000).alias(c) for c in ids)).first()

    def bits(name: str, shift: int) -> Column:
        below = F.lit(0)
        for cut in sorted(set(bounds[name] or [])):
            below = below + (F.coalesce(name, F.lit(cut - 1)) > cut).cast("int")
        parts = [F.shiftleft(F.shiftright(below, k).bitwiseAND(1), 2 * k + shift) for k in range(CLUSTER_BITS)]
        return reduce(Column.__add__, parts)

    return bits("schema_id", 1) + bits("owner_id", 0)


def write_clustered(view: DataFrame, path: str) -> None:
    """Store rows of the view so that a filter on schema alone and one on owner alone both skip files.

    The rows are read three times, so they should be stored.
    """
    order = ["_cluster", "schema_id", "owner_id", "result_type", "entity_id"]
    rows = view.withColumn("_cluster", _cluster(view))
    rows.repartitionByRange(*order).sortWithinPartitions(*order).drop("_cluster").write.parquet(path)


def write_snapshot(view: DataFrame, root: str) -> str:
    """Write the view and its postings under a fresh directory, then switch the pointer.

    The view is clustered by schema and owner at once, the postings by lexeme.
    """
    spark = view.sparkSession
    snap = f"{root}/snapshot-{uuid.uuid4().hex}"
    write_clustered(cut_lineage(view), f"{snap}/view")
    stored = spark.read.parquet(f"{snap}/view")
    post = postings_from_vectors(
        stored.select(F.col("result_type").alias("entity_type"), "entity_id", "search_vector")
    )
    write_postings(post, f"{snap}/postings")
    _write_pointer(spark, root, snap)
    return snap


def _write_pointer(spark: SparkSession, root: str, *snaps: str) -> None:
    """Atomically replace the pointer file, which names the complete snapshots, newest first."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    path = jvm.org.apache.hadoop.fs.Path(f"{root}/{POINTER}")
    fs = path.getFileSystem(conf)
    tmp = jvm.org.apache.hadoop.fs.Path(f"{root}/{POINTER}.{uuid.uuid4().hex}")
    out = fs.create(tmp, True)
    out.write(bytearray("\n".join(map(os.path.basename, snaps)).encode("utf-8")))
    out.close()
    overwrite = spark.sparkContext._gateway.new_array(getattr(jvm.org.apache.hadoop.fs, "Options$Rename"), 1)
    overwrite[0] = getattr(jvm.org.apache.hadoop.fs, "Options$Rename").OVERWRITE
    path, tmp = fs.makeQualified(path), fs.makeQualified(tmp)
    jvm.org.apache.hadoop.fs.FileContext.getFileContext(path.toUri(), conf).rename(tmp, path, overwrite)


def current_snapshots(spark: SparkSession, root: str) -> list[str]:
    """Folders that the pointer file names, newest first."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    path = jvm.org.apache.hadoop.fs.Path(f"{root}/{POINTER}")
    fs = path.getFileSystem(conf)
    stream = fs.open(path)
    reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
    names = list(iter(reader.readLine, None))
    reader.close()
    return [f"{root}/{name}" for name in names]


def current_snapshot(spark: SparkSession, root: str) -> str:
    return current_snapshots(spark, root)[0]


def read_view(spark: SparkSession, root: str) -> DataFrame:
    snap = current_snapshot(spark, root)
    return spark.read.parquet(f"{snap}/view").select(*VIEW_COLUMNS).withColumn(
        "search_vector", F.col("search_vector").cast(VECTOR_TYPE)
    )


# ------------------------------------------------------------------ searches

FLAT_COLUMNS = [
    "result_type", "entity_id", "name", "name_highlight", "description_highlight", "rank", "schema_id",
    "table_id", "column_id", "owner_id", "total_count", "position",
]


def flat_order() -> list:
    return [F.col("rank").desc(), F.col("name").asc(), F.col("result_type").asc(), F.col("entity_id").asc()]


def flat_hits(view: DataFrame, q: str, owner_id=None, schema_id=None) -> DataFrame:
    """Rows of the view matching q and the filters (schemas and unowned rows fail an owner filter)."""
    pq = parse_query(q)
    v = scope_filter(view, owner_id, schema_id)
    hits = with_cover_density(filter_match(v, pq), pq).withColumn("rank", F.col("r"))
    return hits.withColumn(
        "name_highlight", mark_words(F.col("name"), F.col("search_vector"), pq.positive_lexemes)
    ).withColumn("description_highlight", F.coalesce(F.col("description"), F.lit("")))


def search_unified(view: DataFrame, q: str, owner_id=None, schema_id=None, page_no: int = 1,
                   page_size: int = 20) -> DataFrame:
    """Flat search on the view: base rank, filters on every row, no parent rows, paged."""
    hits = flat_hits(view, q, owner_id, schema_id)
    paged = attach_count(page(hits, flat_order(), page_no, page_size), hits)
    return with_excerpts(paged, parse_query(q)).select(*FLAT_COLUMNS)


def search_with_parents(view: DataFrame, q: str, owner_id=None, schema_id=None, page_no: int = 1,
                        page_size: int = 20, factor: float = 0.8, tables: DataFrame | None = None) -> DataFrame:
    """All flat hits plus the table of each matching column at ``factor`` x its best column rank, paged together.

    ``tables`` is a view with the rows of all tables, if ``view`` has only those that can match.
    """
    hits = flat_hits(view, q, owner_id, schema_id)
    cand_cols = hits.where(F.col("result_type") == "column")
    best = cand_cols.groupBy("table_id").agg(F.max("rank").alias("_best"))
    cand_tables = hits.where(F.col("result_type") == "table").select(F.col("entity_id").alias("table_id"))
    missing = best.join(cand_tables, "table_id", "left_anti")
    tables = (view if tables is None else tables).where(F.col("result_type") == "table")
    added = tables.join(missing.withColumnRenamed("table_id", "entity_id"), "entity_id", "inner").select(
        "result_type", "entity_id", "name",
        F.col("name").alias("name_highlight"),
        F.coalesce(F.col("description"), F.lit("")).alias("description_highlight"),
        F.round(F.lit(factor) * F.col("_best"), 6).alias("rank"),
        "schema_id", "table_id", "column_id", "owner_id",
    )
    cols = ["result_type", "entity_id", "name", "name_highlight", "description_highlight", "rank", "schema_id",
            "table_id", "column_id", "owner_id"]
    combined = hits.select(*cols).unionByName(added.select(*cols))
    paged = attach_count(page(combined, flat_order(), page_no, page_size), combined)
    return paged.select(*FLAT_COLUMNS)


def hybrid_order() -> list:
    return [F.col("score").desc(), F.col("entity_type").asc(), F.col("entity_id").asc()]


def search_hybrid(names: DataFrame, vectors: DataFrame, trigrams: DataFrame, q: str, fuzzy_text: str,
                  threshold: float = 0.3) -> DataFrame:
    """Entities matching q or with a name similar to ``fuzzy_text``, by the better score.

    ``vectors`` holds the entities that can match q, and ``trigrams`` the postings of the names.  Only
    entities found through one of them are compared, and only those that pass are looked up in ``names``.
    """
    pq = parse_query(q)
    keys = ["entity_type", "entity_id"]
    text = drop_helpers(with_match(vectors, pq, out="_m"))
    cand = text.join(similar_by_postings(trigrams, fuzzy_text, 0.0), keys, "full_outer").where(
        F.col("_m") | (F.col("similarity") >= threshold)
    )
    vector = F.coalesce("search_vector", F.array().cast(VECTOR_TYPE))
    scored = cand.withColumn("search_vector", vector).select(
        *keys,
        F.round(F.coalesce(F.col("similarity"), F.lit(0.0)), 6).alias("fuzzy_score"),
        frequency_rank(pq, F.col("search_vector")).alias("fts_score"),
    ).withColumn("score", F.round(F.greatest("fuzzy_score", "fts_score"), 6))
    return with_positions(scored.join(names, keys), hybrid_order()).select(
        "entity_type", "entity_id", "name", "fuzzy_score", "fts_score", "score", "position"
    )


def rank_frequency(vectors: DataFrame, q: str) -> DataFrame:
    """Frequency rank of every entity matching q."""
    pq = parse_query(q)
    hits = filter_match(vectors, pq)
    return hits.select("entity_type", "entity_id", frequency_rank(pq, F.col("search_vector")).alias("rank_f"))
