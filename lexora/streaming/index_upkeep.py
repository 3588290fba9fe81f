"""Keeping the search index current from the change feed, in batches or as a stream.

State lives in a folder of segments.  The first holds everything: the catalog
in long form (with each entity's applied version), vectors, postings and,
optionally, the unified view.  Each batch adds a segment with the rows of the
entities that it changes and the keys of the rows that these replace, so a
batch writes about as much as it changes.  ``_CURRENT`` names the segments in
force and is switched last, so a reader never sees a half-written index and a
batch that failed is simply applied again.  When many segments have gathered,
they are written as one.

A batch also reads little.  Rows are kept in order of their keys, so only the parts of files
that can hold a changed entity are read.  The catalog's rules reach from parents to children:
children are looked up only when a schema or table appears, goes or changes what its
children show.

Replays are harmless: a change applies only over an older version of its
entity, and a batch whose tag is already current is skipped.  A streaming
query drives :meth:`IndexState.apply_batch` from ``foreachBatch`` with its own id and that of
the micro-batch as the tag, and Spark's checkpoint records which micro-batches are done.
"""

from __future__ import annotations

import json
import uuid
from functools import cache, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lexora.operators import changes as ch
from lexora.operators.fuzzy import trigram_postings
from lexora.operators.index import postings_from_vectors
from lexora.operators.vectors import VECTOR_TYPE, with_entity_vector
from lexora.plans.stored import CatalogIndex
from lexora.plans.unified import POINTER, VIEW_COLUMNS, _write_pointer, current_snapshots
from lexora.session import cut_lineage, passing_scratch, stream_source
from lexora.sources.catalog import MAX_NAME_LENGTH, Catalog

_KEYS = ["entity_type", "entity_id"]
_ORDER = {
    "merged": _KEYS,
    "entities": _KEYS,
    "vectors": _KEYS,
    "postings": ["lexeme", "entity_type", "entity_id"],
    "view": ["schema_id", "owner_id", "result_type", "entity_id"],
}
MAX_SEGMENTS = 8
RELEASE_COUNTS = ["entities", "added", "changed", "removed", "view_changed", "postings_added", "postings_removed"]


def exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def entity_vectors(entities: DataFrame) -> DataFrame:
    """(entity_type, entity_id, search_vector) of long-form entities."""
    return with_entity_vector(entities.select(*_KEYS, "name", "description")).select(*_KEYS, "search_vector")


def view_rows(entities: DataFrame, context: DataFrame, owners: DataFrame, vectors: DataFrame) -> DataFrame:
    """Unified-view rows of long-form entities, with names from the schemas and tables in ``context``."""
    nl, ns = F.lit(None).cast("bigint"), F.lit(None).cast("string")
    e = entities.join(vectors, _KEYS, "left").withColumn(
        "search_vector", F.coalesce(F.col("search_vector"), F.array().cast(VECTOR_TYPE))
    )
    schemas = context.where(F.col("entity_type") == "schema").select(
        F.col("entity_id").alias("schema_id"), F.col("name").alias("schema_name")
    )
    tables = context.where(F.col("entity_type") == "table").select(
        F.col("entity_id").alias("table_id"), F.col("name").alias("table_name"),
        F.col("parent_id").alias("schema_id"), F.col("owner_id").alias("t_owner"),
    )
    o = owners.select(F.col("id").alias("owner_id"), F.col("name").alias("owner_name"))
    s_rows = e.where(F.col("entity_type") == "schema").select(
        F.col("entity_type").alias("result_type"), "entity_id", "name", "description", "search_vector",
        F.col("entity_id").alias("schema_id"), F.col("name").alias("schema_name"), nl.alias("table_id"),
        ns.alias("table_name"), nl.alias("column_id"), ns.alias("column_name"), nl.alias("owner_id"),
        ns.alias("owner_name"),
    )
    t_rows = (
        e.where(F.col("entity_type") == "table")
        .withColumnRenamed("parent_id", "schema_id")
        .join(schemas, "schema_id", "inner")
        .join(o, "owner_id", "left")
        .select(
            F.col("entity_type").alias("result_type"), "entity_id", "name", "description", "search_vector",
            "schema_id", "schema_name", F.col("entity_id").alias("table_id"), F.col("name").alias("table_name"),
            nl.alias("column_id"), ns.alias("column_name"), "owner_id", "owner_name",
        )
    )
    c_rows = (
        e.where(F.col("entity_type") == "column")
        .withColumnRenamed("parent_id", "table_id")
        .drop("owner_id")
        .join(tables, "table_id", "inner")
        .join(schemas, "schema_id", "inner")
        .join(o.withColumnRenamed("owner_id", "t_owner"), "t_owner", "left")
        .select(
            F.col("entity_type").alias("result_type"), "entity_id", "name", "description", "search_vector",
            "schema_id", "schema_name", "table_id", "table_name", F.col("entity_id").alias("column_id"),
            F.col("name").alias("column_name"), F.col("t_owner").alias("owner_id"), "owner_name",
        )
    )
    return s_rows.select(*VIEW_COLUMNS).unionByName(t_rows.select(*VIEW_COLUMNS)).unionByName(c_rows.select(*VIEW_COLUMNS))


class IndexState:
    """A folder of index segments kept current from catalog changes."""

    def __init__(self, spark: SparkSession, root: str, with_view: bool = False):
        self.spark = spark
        self.root = root
        self.with_view = with_view

    # -- creation and reading

    @classmethod
    @passing_scratch()
    def create(cls, spark: SparkSession, cat: Catalog, root: str, with_view: bool = False) -> IndexState:
        state = cls(spark, root, with_view)
        if exists(spark, f"{root}/{POINTER}"):
            return state
        first = state._new_segment("initial")
        cat.owners.write.mode("overwrite").parquet(f"{root}/owners")
        state._store(first, "merged", cut_lineage(ch.catalog_entities(cat)))  # ordering reads its rows twice
        entities = state._rows("merged", [first])
        state._store(first, "entities", entities)
        state._store(first, "vectors", cut_lineage(entity_vectors(entities)))
        vectors = state._rows("vectors", [first])
        state._store(first, "postings", postings_from_vectors(vectors))
        if with_view:
            state._store(first, "view", view_rows(entities, entities, state.read_owners(), vectors))
        _write_pointer(spark, root, first)
        return state

    def _new_segment(self, tag: str) -> str:
        return f"{self.root}/state-{tag}-{uuid.uuid4().hex}"

    def _store(self, segment: str, part: str, rows: DataFrame, replaced: DataFrame | None = None) -> None:
        """Write a part of a segment; ``replaced`` holds the keys whose earlier rows no longer count."""
        order = _ORDER.get(part)
        if order:
            rows = rows.repartitionByRange(*order).sortWithinPartitions(*order)
        rows.write.parquet(f"{segment}/{part}")
        if replaced is not None:
            replaced.select(*_KEYS).write.parquet(f"{segment}/{part}-replaced")

    def _rows(self, part: str, segments: list[str] | None = None, keys: Column | None = None) -> DataFrame:
        """The rows in force of a part: those that no later segment replaces.

        ``keys`` is a condition on entity_type and entity_id that reaches the scans.
        """
        segments = segments or current_snapshots(self.spark, self.root)
        ages = list(enumerate(reversed(segments)))

        def union(suffix: str, of: list[tuple[int, str]]) -> DataFrame:
            parts = [self.spark.read.parquet(f"{s}/{part}{suffix}").withColumn("_age", F.lit(age)) for age, s in of]
            return reduce(DataFrame.unionByName, [p.where(keys) for p in parts] if keys is not None else parts)

        rows = union("", ages)
        if len(ages) > 1:
            kind = "result_type" if part == "view" else "entity_type"
            last = union("-replaced", ages[1:]).groupBy(*_KEYS).agg(F.max("_age").alias("_last"))
            last = last.withColumnRenamed("entity_type", kind)
            rows = rows.join(last, [kind, "entity_id"], "left").where("_last is null or _age >= _last").drop("_last")
        if part in ("vectors", "view"):
            rows = rows.withColumn("search_vector", F.col("search_vector").cast(VECTOR_TYPE))
        return rows.drop("_age")

    def read_merged(self) -> DataFrame:
        """Every entity ever seen with its latest applied state, before cleaning."""
        return self._rows("merged")

    def read_entities(self) -> DataFrame:
        """The clean catalog in long form."""
        return self._rows("entities")

    def read_owners(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.root}/owners")

    def read_vectors(self) -> DataFrame:
        return self._rows("vectors")

    def read_postings(self) -> DataFrame:
        return self._rows("postings")

    def read_view(self) -> DataFrame:
        return self._rows("view").select(*VIEW_COLUMNS)

    # -- updates

    def _find(self, part: str, segments: list[str], wanted: DataFrame) -> DataFrame:
        """The rows in force of the wanted entities; only the range of their ids is read."""
        kind = "result_type" if part == "view" else "entity_type"
        ranges = wanted.groupBy("entity_type").agg(F.min("entity_id").alias("a"), F.max("entity_id").alias("b")).collect()
        near = [(F.col("entity_type") == r.entity_type) & F.col("entity_id").between(r.a, r.b) for r in ranges]
        rows = self._rows(part, segments, reduce(Column.__or__, near, F.lit(False)) if part != "view" else None)
        return rows.join(wanted.select(F.col("entity_type").alias(kind), "entity_id").distinct(), [kind, "entity_id"], "left_semi")

    def _children(self, part: str, segments: list[str], level: str, parents: DataFrame) -> DataFrame:
        """The rows in force of a level below the given parents; nothing is read if there are none."""
        if parents.isEmpty():
            return self._rows(part, segments, F.lit(False))
        own = parents.select(F.col("entity_id").alias("parent_id")).distinct()
        return self._rows(part, segments, F.col("entity_type") == level).join(own, "parent_id", "left_semi")

    @passing_scratch()
    def apply_batch(self, changes: DataFrame, tag: str) -> str | None:
        """Apply one batch of raw change rows and return its segment; a tag that was applied last is skipped."""
        before = current_snapshots(self.spark, self.root)
        if before[0].startswith(f"{self.root}/state-{tag}-"):
            return None
        new = self._new_segment(tag)
        now = [new, *before]
        ch.write_quarantine(changes, f"{self.root}/quarantine/{tag}")
        latest = cut_lineage(ch.latest_changes(changes))
        named = latest.select(*_KEYS)
        self._store(new, "merged", cut_lineage(ch.merge_changes(self._find("merged", before, named), latest)), named)

        owners = self.read_owners()
        touched, was, cleaned = self._clean(named, owners, before, now)
        self._store(new, "entities", cleaned, touched)
        diff = cut_lineage(ch.catalog_diff(was, cleaned))

        text_changed = diff.where(
            F.col("change").isin("added", "removed")
            | F.array_contains("changed_fields", "name")
            | F.array_contains("changed_fields", "description")
        ).select(*_KEYS)
        self._store(new, "vectors", cut_lineage(entity_vectors(cleaned.join(text_changed, _KEYS, "left_semi"))), text_changed)
        self._store(new, "postings", postings_from_vectors(self._rows("vectors", [new])), text_changed)
        if self.with_view:
            shown = cut_lineage(self._shown_differently(diff, now))
            context = self._rows("entities", now, F.col("entity_type") != "column")
            rows = view_rows(self._find("entities", now, shown), context, owners, self._find("vectors", now, shown))
            self._store(new, "view", rows, shown)
        _write_pointer(self.spark, self.root, *(now if len(now) <= MAX_SEGMENTS else [self._as_one(now, tag)]))
        return new

    def _clean(self, named: DataFrame, owners: DataFrame, before: list[str], now: list[str]) -> tuple[DataFrame, DataFrame, DataFrame]:
        """Apply the catalog's rules to changed entities and to all below a schema or table that appears or goes.

        Returns the keys of the entities checked, their rows in the catalog so far and those that pass now.
        """
        merged, old = cut_lineage(self._find("merged", now, named)), cut_lineage(self._find("entities", before, named))
        checked, was, passed, flipped = [], [], [], None
        for level in ("schema", "table", "column"):
            own = F.col("entity_type") == level
            rows, earlier = merged.where(own), old.where(own)
            if flipped is not None and not flipped.isEmpty():
                below = cut_lineage(self._children("merged", now, level, flipped).join(named, _KEYS, "left_anti"))
                rows, earlier = rows.unionByName(below), earlier.unionByName(self._find("entities", before, below))
            ok = rows.where(F.col("name").isNotNull() & (F.length("name") <= MAX_NAME_LENGTH))
            if checked:  # a parent counts as it is now: as just checked, or else as before
                above = F.col("entity_type") == ("schema" if level == "table" else "table")
                parents = self._rows("entities", before, above).join(checked[-1], _KEYS, "left_anti").select(*_KEYS).unionByName(passed[-1].select(*_KEYS))
                ok = ok.join(parents.select(F.col("entity_id").alias("parent_id")), "parent_id", "left_semi")
            if level == "table":
                known = owners.select(F.col("id").alias("owner_id"))
                ok = ok.where("owner_id is null").unionByName(ok.join(known, "owner_id", "left_semi"))
            checked.append(rows.select(*_KEYS))
            was.append(earlier.select(*ch.ENTITY_COLUMNS))
            passed.append(cut_lineage(ok.select(*ch.ENTITY_COLUMNS)))
            gone, come = (a.select(*_KEYS).join(b.select(*_KEYS), _KEYS, "left_anti") for a, b in ((was[-1], passed[-1]), (passed[-1], was[-1])))
            flipped = gone.unionByName(come)
        return tuple(reduce(DataFrame.unionByName, parts) for parts in (checked, was, passed))

    def release(self, changes: DataFrame, tag: str) -> DataFrame:
        """Apply a feed, publish catalog, view and postings together, and count what changed for each entity type.

        Before and after are compared for the entities that the batch touched only.
        """
        before = current_snapshots(self.spark, self.root)
        new = self.apply_batch(changes, tag)
        total = self.read_entities().groupBy("entity_type").agg(F.count("*").alias("entities"))
        parts = [total]
        if new:
            replaced = {part: self.spark.read.parquet(f"{new}/{part}-replaced") for part in ("entities", "vectors", "view")}
            diff = ch.catalog_diff(self._find("entities", before, replaced["entities"]), self._rows("entities", [new]))
            parts.append(diff.groupBy("entity_type").agg(*(F.count_if(F.col("change") == c).alias(c) for c in ("added", "changed", "removed"))))

            shown = F.struct(*(c for c in VIEW_COLUMNS if c not in ("result_type", "entity_id"))).alias("row")
            views = [v.select("result_type", "entity_id", shown) for v in (self._find("view", before, replaced["view"]), self._rows("view", [new]))]
            same = (F.col("a.result_type") == F.col("b.result_type")) & (F.col("a.entity_id") == F.col("b.entity_id"))
            differ = views[0].alias("a").join(views[1].alias("b"), same).where("a.row != b.row")
            parts.append(differ.groupBy(F.col("a.result_type").alias("entity_type")).agg(F.count("*").alias("view_changed")))

            was = postings_from_vectors(self._find("vectors", before, replaced["vectors"]))
            now = postings_from_vectors(self._rows("vectors", [new]))
            for name, rows in (("postings_added", now.exceptAll(was)), ("postings_removed", was.exceptAll(now))):
                parts.append(rows.groupBy("entity_type").agg(F.count("*").alias(name)))
        types = self.spark.range(1).select(F.explode(F.array(*map(F.lit, ch.ENTITY_TYPES))).alias("entity_type"))
        joined = reduce(lambda a, b: a.join(b, "entity_type", "left"), parts, types)
        counts = [F.coalesce(c, F.lit(0)).cast("bigint").alias(c) if c in joined.columns else F.lit(0).cast("bigint").alias(c) for c in RELEASE_COUNTS]
        return cut_lineage(joined.select("entity_type", *counts))

    def index(self) -> CatalogIndex:
        """The published catalog and postings, as searches take them."""
        entities = self.read_entities()
        return CatalogIndex(ch.entities_to_catalog(entities, self.read_owners()), self.read_postings(), lambda: trigram_postings(entities))

    def _as_one(self, segments: list[str], tag: str) -> str:
        """Write the rows in force as a single segment."""
        whole = self._new_segment(tag)
        for part in ("merged", "entities", "vectors", "postings") + ("view",) * self.with_view:
            self._store(whole, part, self._rows(part, segments))
        return whole

    def _shown_differently(self, diff: DataFrame, now: list[str]) -> DataFrame:
        """Keys of changed entities and of those that show the name, schema or owner of a changed parent."""
        renamed = diff.where((F.col("entity_type") == "schema") & F.array_contains("changed_fields", "name"))
        tables = cut_lineage(self._children("entities", now, "table", renamed).select(*_KEYS))
        shown = F.arrays_overlap("changed_fields", F.array(*map(F.lit, ("name", "parent_id", "owner_id"))))
        changed = diff.where((F.col("entity_type") == "table") & shown).select(*_KEYS).unionByName(tables)
        columns = self._children("entities", now, "column", changed).select(*_KEYS)
        return diff.select(*_KEYS).unionByName(tables).unionByName(columns).distinct()


def start_stream(spark: SparkSession, state: IndexState, changes_path: str, checkpoint: str,
                 schema=ch.CHANGES_SCHEMA, available_now: bool = True, max_files: int | None = None):
    """Start a streaming query that applies each micro-batch of the feed to ``state``."""
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    stream = stream_source(spark, reader, changes_path)

    @cache
    def query_id() -> str:
        return json.loads(spark.read.text(f"{checkpoint}/metadata").first()[0])["id"]

    def apply(batch: DataFrame, batch_id: int) -> None:
        state.apply_batch(batch, f"{query_id()}-{batch_id:010d}")

    writer = stream.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()
