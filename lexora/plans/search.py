"""Catalog search: the flagship tiered search and the base-rank search.

Both searches are one lazy plan each.  The query string is parsed once on the
driver and folded into column expressions; then each level is filtered,
scored, joined to its context, rolled up, unioned, ordered and paged.
Excerpts are computed only for the returned page.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from lexora.functions.highlight import fragment_column
from lexora.functions.match import (
    drop_helpers,
    filter_match,
    mark_words,
    name_tier,
    prefilter,
    tiered_rank,
    with_cover_density,
    with_match,
)
from lexora.functions.query import ParsedQuery, parse_query
from lexora.operators.context import (
    column_hit_shape,
    schema_hit_shape,
    table_context,
    union_all,
)
from lexora.operators.order import attach_count, page, with_positions
from lexora.operators.vectors import with_entity_vector
from lexora.sources.catalog import Catalog

MATCHED_COLUMN = StructType(
    [StructField("id", LongType()), StructField("name", StringType()), StructField("name_highlight", StringType())]
)
MATCHED_COLUMNS_TYPE = ArrayType(MATCHED_COLUMN)
MAX_PAGE_SIZE = 100


@dataclass
class IndexedCatalog:
    """A clean catalog whose schemas, tables and columns carry ``search_vector``."""

    cat: Catalog
    schemas: DataFrame
    tables: DataFrame
    columns: DataFrame

    @classmethod
    def build(cls, cat: Catalog) -> IndexedCatalog:
        """Compute vectors on the fly (a narrow per-row job)."""
        return cls(
            cat,
            with_entity_vector(cat.schemas.select("id", "name", "description")),
            with_entity_vector(cat.tables.select("id", "name", "description", "schema_id", "owner_id")),
            with_entity_vector(cat.columns.select("id", "name", "description", "table_id")),
        )

    @classmethod
    def from_vectors(cls, cat: Catalog, vectors: DataFrame) -> IndexedCatalog:
        """Use stored vectors (entity_type, entity_id, search_vector)."""

        def level(df: DataFrame, t: str) -> DataFrame:
            v = vectors.where(F.col("entity_type") == t).select(F.col("entity_id").alias("id"), "search_vector")
            return df.join(v, "id", "inner")

        return cls(
            cat,
            level(cat.schemas.select("id", "name", "description"), "schema"),
            level(cat.tables.select("id", "name", "description", "schema_id", "owner_id"), "table"),
            level(cat.columns.select("id", "name", "description", "table_id"), "column"),
        )


def check_search_args(q: str | None, page_no: int, page_size: int) -> None:
    """The endpoint's argument rules."""
    if q is None or len(q) == 0:
        raise ValueError("q must have at least one character")
    if page_no < 1:
        raise ValueError("page must be at least 1")
    if not 1 <= page_size <= MAX_PAGE_SIZE:
        raise ValueError(f"page_size must be between 1 and {MAX_PAGE_SIZE}")


def scope_filter(df: DataFrame, owner_id: int | None = None, schema_id: int | None = None,
                 owner_col: str = "owner_id", schema_col: str = "schema_id") -> DataFrame:
    """Optional equality filters; only ``None`` means no filter, and NULL owners fail an owner filter."""
    if owner_id is not None:
        df = df.where(F.col(owner_col) == F.lit(owner_id).cast("bigint"))
    if schema_id is not None:
        df = df.where(F.col(schema_col) == F.lit(schema_id).cast("bigint"))
    return df


def _scored(df: DataFrame, pq: ParsedQuery, result_type: str) -> DataFrame:
    """Matching rows with base rank r, name tier, tiered rank and marked name."""
    hits = filter_match(df, pq)
    hits = with_cover_density(hits, pq)
    tier = name_tier(F.col("name"), pq.text)
    return (
        hits.withColumn("tier", tier)
        .withColumn("rank", tiered_rank(F.lit(result_type), F.col("tier"), F.col("r")))
        .withColumn("name_highlight", mark_words(F.col("name"), F.col("search_vector"), pq.positive_lexemes))
    )


def column_hits(ic: IndexedCatalog, pq: ParsedQuery, owner_id=None, schema_id=None) -> DataFrame:
    """Matching columns in hit shape (context from their table), filtered by their table's scope."""
    ctx = table_context(ic.cat)
    cols = _scored(ic.columns, pq, "column")
    shaped = column_hit_shape(cols, ctx)
    return scope_filter(shaped, owner_id, schema_id)


def rollup_via_columns(col_hits: DataFrame) -> DataFrame:
    """Per table with matching columns: mean and max r, count, and the nested matched columns.

    The nested list is ordered by r descending, then column id; its length is
    bounded by the table's width.
    """
    entry = F.struct(
        (-F.col("r")).alias("k"), F.col("entity_id").alias("id"), F.col("name"), F.col("name_highlight")
    )
    agg = col_hits.groupBy("table_id").agg(
        F.avg("r").alias("mean_r"),
        F.max("r").alias("max_r"),
        F.count(F.lit(1)).alias("matching_columns"),
        F.sort_array(F.collect_list(entry)).alias("_cols"),
    )
    return agg.withColumn(
        "matched_columns",
        F.transform("_cols", lambda e: F.struct(e["id"].alias("id"), e["name"].alias("name"),
                                                e["name_highlight"].alias("name_highlight"))).cast(MATCHED_COLUMNS_TYPE),
    ).drop("_cols")


def _table_rows(ic: IndexedCatalog, pq: ParsedQuery, rollup: DataFrame, owner_id=None, schema_id=None) -> DataFrame:
    """Tables that match q, or do not match but have matching columns, in one pass over tables.

    Adds ``matched`` (direct match), ``r``, ``tier`` and the rollup columns.
    """
    t = scope_filter(ic.tables, owner_id, schema_id)
    t = with_match(t, pq, out="matched")
    t = drop_helpers(t)
    t = t.join(rollup.withColumnRenamed("table_id", "id"), "id", "left").where(
        F.col("matched") | F.col("mean_r").isNotNull()
    )
    t = with_cover_density(t, pq)
    return t.withColumn("tier", name_tier(F.col("name"), pq.text))


def _null(type_name: str) -> Column:
    return F.lit(None).cast(type_name)


def _table_shape(t: DataFrame, cat: Catalog, extra: list[Column]) -> DataFrame:
    s = cat.schemas.select(F.col("id").alias("schema_id"), F.col("name").alias("schema_name"))
    o = cat.owners.select(F.col("id").alias("owner_id"), F.col("name").alias("owner_name"))
    j = t.join(s, "schema_id", "inner").join(o, "owner_id", "left")
    return j.select(
        F.lit("table").alias("result_type"), F.col("id").alias("entity_id"), "name", "description",
        "schema_id", "schema_name", F.col("id").alias("table_id"), F.col("name").alias("table_name"),
        _null("bigint").alias("column_id"), _null("string").alias("column_name"), "owner_id", "owner_name", *extra,
    )


def flagship_order() -> list[Column]:
    """rank descending, name length, name bytewise, then the hit key."""
    return [
        F.col("rank").desc(), F.length("name").asc(), F.col("name").asc(), F.col("result_type").asc(),
        F.col("entity_id").asc(),
    ]


def flagship_hits(ic: IndexedCatalog, q: str, owner_id=None, schema_id=None) -> DataFrame:
    """All hits of the tiered search, unordered."""
    pq = parse_query(q)
    keep = ["rank", "name_highlight", "matched_columns", "_indirect"]
    no_list = F.lit(None).cast(MATCHED_COLUMNS_TYPE)

    s = _scored(ic.schemas, pq, "schema").withColumn("matched_columns", no_list).withColumn("_indirect", F.lit(False))
    s_hits = schema_hit_shape(s.select("id", "name", "description", *keep))

    c = column_hits(ic, pq, owner_id, schema_id)
    rollup = rollup_via_columns(c)
    c_hits = c.withColumn("matched_columns", no_list).withColumn("_indirect", F.lit(False))

    t = _table_rows(ic, pq, rollup, owner_id, schema_id)
    direct_rank = tiered_rank(F.lit("table"), F.col("tier"), F.col("r"))
    t = (
        t.withColumn("_indirect", ~F.col("matched"))
        .withColumn("rank", F.when(F.col("matched"), direct_rank).otherwise(F.round(5.5 + F.col("mean_r"), 6)))
        .withColumn(
            "name_highlight",
            F.when(F.col("matched"), mark_words(F.col("name"), F.col("search_vector"), pq.positive_lexemes))
            .otherwise(F.col("name")),
        )
        .withColumn("matched_columns", F.when(F.col("matched"), no_list).otherwise(F.col("matched_columns")))
    )
    t_hits = _table_shape(t, ic.cat, [F.col(k) for k in keep])
    cols = list(s_hits.columns)
    return union_all([s_hits.select(*cols), t_hits.select(*cols), c_hits.select(*cols)])


UNPAGED_COLUMNS = [
    "result_type", "entity_id", "name", "description", "name_highlight", "rank", "schema_id", "schema_name",
    "table_id", "table_name", "column_id", "column_name", "owner_id", "owner_name", "matched_columns",
]


def with_excerpts(hits: DataFrame, pq: ParsedQuery, plain: Column | None = None) -> DataFrame:
    """Add ``description_highlight`` to the hits of a page; those with ``plain`` show the whole description.

    Excerpts need all words of the name and description, so these few texts are analysed here.
    """
    marked = fragment_column(F.col("description"), F.col("search_vector"), pq.positive_lexemes)
    if plain is not None:
        marked = F.when(plain, F.coalesce("description", F.lit(""))).otherwise(marked)
    return with_entity_vector(hits.drop("search_vector")).withColumn("description_highlight", marked)


def search_unpaged(ic: IndexedCatalog, q: str, owner_id=None, schema_id=None) -> DataFrame:
    """Full ordered hit list of the tiered search, positions from 1."""
    hits = flagship_hits(ic, q, owner_id, schema_id).select(*UNPAGED_COLUMNS)
    return with_positions(hits, flagship_order()).select(*UNPAGED_COLUMNS, "position")


SEARCH_COLUMNS = [
    "result_type", "entity_id", "name", "description", "name_highlight", "description_highlight", "rank",
    "schema_id", "schema_name", "table_id", "table_name", "column_id", "column_name", "owner_id", "owner_name",
    "matched_columns", "total_count", "position",
]


def search(ic: IndexedCatalog, q: str, owner_id=None, schema_id=None, include_parent_tables: bool = True,
           page_no: int = 1, page_size: int = 20) -> DataFrame:
    """One page of the tiered search with the total hit count and excerpts.

    ``include_parent_tables`` is accepted for compatibility and changes nothing:
    every table of a matching column is already a direct or via-column hit.
    """
    check_search_args(q, page_no, page_size)
    pq = parse_query(q)
    hits = flagship_hits(ic, q, owner_id, schema_id)
    paged = page(hits, flagship_order(), page_no, page_size)
    paged = attach_count(paged, hits)
    return with_excerpts(paged, pq, F.col("_indirect")).select(*SEARCH_COLUMNS)


def page_summary(hits: DataFrame, q: str, page_no: int, page_size: int) -> DataFrame:
    """One row: total_count, page, page_size, total_pages, query."""
    total = hits.agg(F.count(F.lit(1)).cast("bigint").alias("total_count"))
    return total.select(
        "total_count",
        F.lit(page_no).cast("int").alias("page"),
        F.lit(page_size).cast("int").alias("page_size"),
        F.when(F.col("total_count") == 0, F.lit(0))
        .otherwise(F.expr(f"(total_count + {page_size} - 1) div {page_size}"))
        .cast("bigint")
        .alias("total_pages"),
        F.lit(q).cast("string").alias("query"),
    )


# ---------------------------------------------------------------- base-rank search

def base_order() -> list[Column]:
    """rank descending, result_type, name bytewise, entity_id."""
    return [F.col("rank").desc(), F.col("result_type").asc(), F.col("name").asc(), F.col("entity_id").asc()]


def _base_scored(df: DataFrame, pq: ParsedQuery) -> DataFrame:
    hits = with_cover_density(filter_match(df, pq), pq)
    return hits.withColumn("rank", F.col("r")).withColumn(
        "name_highlight", mark_words(F.col("name"), F.col("search_vector"), pq.positive_lexemes)
    )


def parent_rows(ic: IndexedCatalog, pq: ParsedQuery, factor: float = 0.9) -> DataFrame:
    """Tables that do not match q but have a matching column, ranked factor x best column r.

    Columns: table_id, rank, name_highlight, description_highlight, schema_id, schema_name,
    owner_id, owner_name (and name, description for the hit shape).
    """
    cols = with_cover_density(filter_match(ic.columns, pq), pq)
    best = cols.groupBy("table_id").agg(F.max("r").alias("max_r"))
    t = with_match(ic.tables, pq, out="matched")
    t = drop_helpers(t).where(~F.col("matched"))
    t = t.join(best.withColumnRenamed("table_id", "id"), "id", "inner")
    s = ic.cat.schemas.select(F.col("id").alias("schema_id"), F.col("name").alias("schema_name"))
    o = ic.cat.owners.select(F.col("id").alias("owner_id"), F.col("name").alias("owner_name"))
    t = t.join(s, "schema_id", "inner").join(o, "owner_id", "left")
    return t.select(
        F.col("id").alias("table_id"), "name", "description",
        F.round(F.lit(factor) * F.col("max_r"), 6).alias("rank"),
        F.col("name").alias("name_highlight"),
        F.coalesce(F.col("description"), F.lit("")).alias("description_highlight"),
        "schema_id", "schema_name", "owner_id", "owner_name",
    )


def dedupe_best(hits: DataFrame, keys=("result_type", "entity_id"), prefer: Column | None = None) -> DataFrame:
    """Best-ranked row per key; ``prefer`` (ascending) breaks rank ties.

    A window ranked by rank with ``row_number() == 1`` is planned as a per-key
    group limit, so each key's rows are reduced before and after the shuffle.
    """
    from pyspark.sql import Window

    order = [F.col("rank").desc()] + ([prefer] if prefer is not None else [])
    w = Window.partitionBy(*keys).orderBy(*order)
    return hits.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


BASE_COLUMNS = [
    "result_type", "entity_id", "name", "description", "name_highlight", "description_highlight", "rank",
    "schema_id", "schema_name", "table_id", "table_name", "column_id", "column_name", "owner_id", "owner_name",
]


def base_hits(ic: IndexedCatalog, q: str, owner_id=None, schema_id=None, include_parent_tables: bool = True) -> DataFrame:
    """Hits of the base-rank search before paging (filters on every hit, one row per entity)."""
    pq = parse_query(q)
    ctx = table_context(ic.cat)
    keep = ["rank", "name_highlight", "_parent"]
    s = _base_scored(ic.schemas, pq).withColumn("_parent", F.lit(False))
    s_hits = schema_hit_shape(s.select("id", "name", "description", *keep))
    t = _base_scored(ic.tables, pq).withColumn("_parent", F.lit(False))
    t_hits = _table_shape(t, ic.cat, [F.col(k) for k in keep])
    c = _base_scored(ic.columns, pq).withColumn("_parent", F.lit(False))
    c_hits = column_hit_shape(c.select("id", "name", "description", "table_id", *keep), ctx)
    cols = list(s_hits.columns)
    parts = [s_hits.select(*cols), t_hits.select(*cols), c_hits.select(*cols)]
    if include_parent_tables and not pq.is_empty:
        p = parent_rows(ic, pq)
        p_hits = p.select(
            F.lit("table").alias("result_type"), F.col("table_id").alias("entity_id"), "name", "description",
            "schema_id", "schema_name", "table_id", F.col("name").alias("table_name"),
            F.lit(None).cast("bigint").alias("column_id"), F.lit(None).cast("string").alias("column_name"),
            "owner_id", "owner_name", "rank", "name_highlight",
            F.lit(True).alias("_parent"),
        )
        parts.append(p_hits.select(*cols))
    hits = union_all(parts)
    hits = scope_filter(hits, owner_id, schema_id)
    return dedupe_best(hits, prefer=F.col("_parent").asc())


def search_catalog(ic: IndexedCatalog, q: str, owner_id=None, schema_id=None, include_parent_tables: bool = True,
                   page_no: int = 1, page_size: int = 20) -> DataFrame:
    """One page of the base-rank search, with total_count and positions; no argument checks."""
    pq = parse_query(q)
    hits = base_hits(ic, q, owner_id, schema_id, include_parent_tables)
    paged = page(hits, base_order(), page_no, page_size) if page_no >= 1 and page_size >= 1 else hits.where(F.lit(False)).withColumn("position", F.lit(None).cast("bigint"))
    paged = attach_count(paged, hits)
    return with_excerpts(paged, pq, F.col("_parent")).select(*BASE_COLUMNS, "total_count", "position")


__all__ = [
    "IndexedCatalog", "check_search_args", "scope_filter", "column_hits", "rollup_via_columns",
    "flagship_hits", "search_unpaged", "search", "page_summary", "parent_rows", "dedupe_best", "base_hits",
    "search_catalog", "flagship_order", "base_order", "prefilter",
]
