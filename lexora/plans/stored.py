"""Stored search indexes: built once from the input tables and read by every search.

A search reads the postings of its own lexemes only.  They hold all that
matching, ranks and marks in names need, so no text is analysed again but for
the excerpts of the page shown.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexora.functions.query import ParsedQuery, parse_query
from lexora.operators.fuzzy import trigram_postings
from lexora.operators.index import lookup, postings_from_vectors, write_postings
from lexora.operators.vectors import LEVEL_RELATION, VECTOR_TYPE, vector_backfill
from lexora.plans.search import IndexedCatalog
from lexora.plans.unified import VIEW_COLUMNS, unified_view, write_clustered
from lexora.session import cut_lineage, passing_scratch, scratch_path
from lexora.sources.catalog import Catalog, read_catalog_snapshot, write_catalog_snapshot

_kept: dict[tuple[str, ...], tuple[list, str]] = {}
Part = Callable[[], DataFrame]


def _files(spark: SparkSession, path: str) -> tuple[int, int, int] | None:
    """Time of change, bytes and number of files of a path; None if it does not exist."""
    where = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = where.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(where):
        return None
    inside = fs.getContentSummary(where)
    return fs.getFileStatus(where).getModificationTime(), inside.getLength(), inside.getFileCount()


def kept_index(spark: SparkSession, tables: list[str], build: Callable[[str], None], anew: bool = False, part: str = "") -> str:
    """Folder of the index over ``tables`` that this process keeps; ``build(folder)`` writes it when needed.

    That is the first time, when files of the tables have changed since, and with ``anew``.  Several
    indexes over the same tables differ in ``part``.
    """
    now = [_files(spark, t) for t in tables]
    then, folder = _kept.get((part, *tables), (None, ""))
    if anew or then != now or _files(spark, folder) is None:
        folder = scratch_path(spark)
        build(folder)
        _kept[(part, *tables)] = now, folder
    return folder


def query_vectors(postings: DataFrame, pq: ParsedQuery) -> DataFrame:
    """(entity_type, entity_id, search_vector) with the entries of the query's lexemes only, in text order."""
    entries = F.transform("positions", lambda p: F.struct(p["pos"], p["weight"], F.col("lexeme")))
    found = lookup(postings, pq.all_lexemes).groupBy("entity_type", "entity_id").agg(
        F.array_sort(F.flatten(F.collect_list(entries))).alias("_e")  # one posting for each lexeme of the query
    )
    vector = F.transform("_e", lambda e: F.struct(e["lexeme"], e["pos"], e["weight"])).cast(VECTOR_TYPE)
    return found.select("entity_type", "entity_id", vector.alias("search_vector"))


def context_view(cat: Catalog) -> DataFrame:
    """The unified view without vectors, so no text is analysed."""
    return unified_view(IndexedCatalog.build(cat)).drop("search_vector")


@passing_scratch()
def write_trigrams(cat: Catalog, path: str) -> None:
    """Store the trigram postings of all names of a stored catalog."""
    names = [
        cat.relation(r).select(F.lit(level).alias("entity_type"), F.col("id").alias("entity_id"), "name")
        for level, r in LEVEL_RELATION.items()
    ]
    # Range partitioning reads its input twice, which would cut every name twice.
    trigrams = cut_lineage(trigram_postings(names[0].unionByName(names[1]).unionByName(names[2])))
    write_postings(trigrams, path, ("trigram", "entity_type", "entity_id"))


@passing_scratch()
def write_view(cat: Catalog, path: str) -> None:
    """Store the unified view of a stored catalog without vectors."""
    write_clustered(cut_lineage(context_view(cat)), path)


class CatalogIndex:
    """A clean catalog with the postings of its lexemes and of its names' trigrams, and its unified view without vectors.

    Few searches need trigrams or the view, so ``trigrams`` and ``view`` are functions, called when one does.
    """

    def __init__(self, cat: Catalog, postings: DataFrame, trigrams: Part, view: Part | None = None):
        self.cat = cat
        self.postings = postings
        self._trigrams = trigrams
        self._view = view or (lambda: context_view(cat))

    @cached_property
    def trigrams(self) -> DataFrame:
        return self._trigrams()

    @cached_property
    def view(self) -> DataFrame:
        return self._view()

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> CatalogIndex:
        """The index that :meth:`write` stored in a folder."""
        parts = (partial(spark.read.parquet, f"{folder}/{part}") for part in ("trigrams", "view"))
        return cls(read_catalog_snapshot(spark, f"{folder}/clean"), spark.read.parquet(f"{folder}/postings"), *parts)

    @classmethod
    def kept(cls, spark: SparkSession, tables: list[str], clean: Callable[[], Catalog]) -> CatalogIndex:
        """The index that this process keeps for the catalog in ``tables``; each part is stored when first needed."""
        folder = kept_index(spark, tables, lambda out: cls.write_postings(clean(), out))
        cat = read_catalog_snapshot(spark, f"{folder}/clean")

        def part(name: str, write: Callable[[Catalog, str], None]) -> DataFrame:
            return spark.read.parquet(kept_index(spark, tables, lambda out: write(cat, out), part=name))

        return cls(
            cat, spark.read.parquet(f"{folder}/postings"), partial(part, "trigrams", write_trigrams), partial(part, "view", write_view)
        )

    @staticmethod
    @passing_scratch()
    def write_postings(cat: Catalog, folder: str) -> Catalog:
        """Store the catalog and its postings, and return the stored catalog."""
        spark = cat.tables.sparkSession
        write_catalog_snapshot(cat, f"{folder}/clean")
        cat = read_catalog_snapshot(spark, f"{folder}/clean")
        # Range partitioning reads its input twice, which would analyse every text twice.
        write_postings(postings_from_vectors(cut_lineage(vector_backfill(cat))), f"{folder}/postings")
        return cat

    @classmethod
    def write(cls, cat: Catalog, folder: str) -> None:
        stored = cls.write_postings(cat, folder)
        write_trigrams(stored, f"{folder}/trigrams")
        write_view(stored, f"{folder}/view")

    def vectors(self, pq: ParsedQuery) -> DataFrame:
        """(entity_type, entity_id, search_vector) of all entities that can match, with the query's lexemes only.

        These are the holders of a lexeme.  Every entity is among them when the query also matches those without any.
        """
        found = query_vectors(self.postings, pq)
        if not pq.has_negation_only_clause:
            return found
        every = self.view.select(F.col("result_type").alias("entity_type"), "entity_id")
        vector = F.coalesce("search_vector", F.array().cast(VECTOR_TYPE))
        return every.join(found, ["entity_type", "entity_id"], "left").withColumn("search_vector", vector)

    def view_for(self, q: str) -> DataFrame:
        """Rows of the stored view that can match ``q``; filters on owner and schema reach its files."""
        vectors = self.vectors(parse_query(q)).withColumnRenamed("entity_type", "result_type")
        return self.view.join(vectors, ["result_type", "entity_id"]).select(*VIEW_COLUMNS)

    def for_query(self, q: str) -> IndexedCatalog:
        """The catalog as a search for ``q`` needs it: only entities that hold one of its lexemes.

        Tables stay whole, since their columns may match.  So does everything
        when ``q`` can match an entity without its lexemes.
        """
        pq = parse_query(q)
        vectors = query_vectors(self.postings, pq)
        everything = pq.has_negation_only_clause

        def level(name: str, *columns: str) -> DataFrame:
            own = vectors.where(F.col("entity_type") == name).select(F.col("entity_id").alias("id"), "search_vector")
            rows = self.cat.relation(LEVEL_RELATION[name]).select("id", "name", "description", *columns)
            rows = rows.join(own, "id", "left" if everything or name == "table" else "inner")
            return rows.withColumn("search_vector", F.coalesce("search_vector", F.array().cast(VECTOR_TYPE)))

        return IndexedCatalog(self.cat, level("schema"), level("table", "schema_id", "owner_id"), level("column", "table_id"))
