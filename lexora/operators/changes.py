"""The catalog change feed: validation, latest state, late arrivals, upserts and diffs.

Each feed row is the full new image of one schema, table or column.  The
catalog is handled here in a long form, one row per entity:
``(entity_type, entity_id, name, description, parent_id, owner_id, created_at, version)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from lexora.operators.order import with_positions
from lexora.sources.catalog import (
    COLUMNS_SCHEMA,
    DECLARED,
    MAX_NAME_LENGTH,
    SCHEMAS_SCHEMA,
    TABLES_SCHEMA,
    Catalog,
    read_declared,
)

CHANGES_SCHEMA = StructType(
    [
        StructField("change_id", LongType()),
        StructField("version", LongType()),
        StructField("entity_type", StringType()),
        StructField("op", StringType()),
        StructField("schema_id", LongType()),
        StructField("table_id", LongType()),
        StructField("column_id", LongType()),
        StructField("name", StringType()),
        StructField("description", StringType()),
        StructField("owner_id", LongType()),
        StructField("changed_at", TimestampNTZType()),
        StructField("received_at", TimestampNTZType()),
    ]
)

ENTITY_TYPES = ("schema", "table", "column")
ENTITY_COLUMNS = ["entity_type", "entity_id", "name", "description", "parent_id", "owner_id", "created_at", "version"]


def read_changes(spark: SparkSession, path: str) -> DataFrame:
    return read_declared(spark, path, CHANGES_SCHEMA)


def _own_key() -> F.Column:
    return (
        F.when(F.col("entity_type") == "schema", F.col("schema_id"))
        .when(F.col("entity_type") == "table", F.col("table_id"))
        .when(F.col("entity_type") == "column", F.col("column_id"))
    )


def _parent_key() -> F.Column:
    return (
        F.when(F.col("entity_type") == "table", F.col("schema_id"))
        .when(F.col("entity_type") == "column", F.col("table_id"))
        .otherwise(F.lit(None).cast("bigint"))
    )


def _reason() -> F.Column:
    et = F.col("entity_type")
    return (
        F.when(et.isNull() | ~et.isin(*ENTITY_TYPES), F.lit("bad_type"))
        .when(F.col("op").isNull() | ~F.col("op").isin("insert", "update"), F.lit("bad_op"))
        .when(_own_key().isNull(), F.lit("missing_key"))
        .when(
            ((et == "table") & F.col("schema_id").isNull()) | ((et == "column") & F.col("table_id").isNull()),
            F.lit("missing_parent"),
        )
        .when(F.col("name").isNull(), F.lit("null_name"))
        .when(F.length("name") > MAX_NAME_LENGTH, F.lit("name_too_long"))
    )


def with_change_reason(changes: DataFrame) -> DataFrame:
    """Distinct change rows (by change_id) with ``reason``, NULL when the row is valid."""
    return changes.dropDuplicates(["change_id"]).withColumn("reason", _reason())


def quarantine_changes(changes: DataFrame) -> DataFrame:
    """(change_id, reason) for every bad distinct change row; the first failing rule wins."""
    return with_change_reason(changes).where(F.col("reason").isNotNull()).select("change_id", "reason")


def write_quarantine(changes: DataFrame, path: str) -> None:
    """Write every bad distinct change row, whole and with its reason."""
    with_change_reason(changes).where(F.col("reason").isNotNull()).write.mode("overwrite").parquet(path)


def valid_changes(changes: DataFrame) -> DataFrame:
    """Valid distinct change rows with entity_id and parent_id resolved."""
    v = with_change_reason(changes).where(F.col("reason").isNull()).drop("reason")
    return v.withColumn("entity_id", _own_key()).withColumn("parent_id", _parent_key()).withColumn(
        "owner_id", F.when(F.col("entity_type") == "table", F.col("owner_id")).otherwise(F.lit(None).cast("bigint"))
    )


def latest_changes(changes: DataFrame) -> DataFrame:
    """The latest valid state per (entity_type, entity_id): the largest version wins.

    ``max_by`` is a partial aggregate, so an entity with a large share of the
    feed is reduced on the map side before the shuffle.
    """
    v = valid_changes(changes)
    payload = F.struct("version", "op", "changed_at", "name", "description", "parent_id", "owner_id", "change_id")
    agg = v.groupBy("entity_type", "entity_id").agg(
        F.max_by(payload, F.struct("version", "change_id")).alias("s"), F.count(F.lit(1)).alias("n_changes")
    )
    return agg.select(
        "entity_type", "entity_id", "s.version", "s.op", "s.changed_at", "s.name", "s.description",
        "s.parent_id", "s.owner_id", "n_changes",
    )


def late_changes(changes: DataFrame, bucket_seconds: int = 3600) -> DataFrame:
    """Valid changes that arrived after a newer version of the same entity had arrived.

    The running maximum of earlier versions is split in two levels so that an
    entity with a large share of the feed is never sorted in one task: a
    prefix maximum over per-bucket maxima (arrival time buckets), then a
    running maximum within each (entity, bucket).
    """
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    v = valid_changes(changes).withColumn(
        "_bucket", F.floor(F.timestamp_diff("SECOND", epoch, F.col("received_at")) / bucket_seconds)
    )
    key = ["entity_type", "entity_id"]
    per_bucket = v.groupBy(*key, "_bucket").agg(F.max("version").alias("_bmax"))
    before = per_bucket.withColumn(
        "_prev", F.max("_bmax").over(Window.partitionBy(*key).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1))
    ).select(*key, "_bucket", "_prev")
    within = Window.partitionBy(*key, "_bucket").orderBy("received_at", "change_id").rowsBetween(
        Window.unboundedPreceding, -1
    )
    v = v.withColumn("_in", F.max("version").over(within)).join(before, key + ["_bucket"], "inner")
    v = v.withColumn("superseding_version", F.greatest("_in", "_prev"))
    delay = F.floor(F.timestamp_diff("MICROSECOND", F.col("changed_at"), F.col("received_at")) / 1_000_000).cast(
        "bigint"
    )
    return v.where(F.col("superseding_version") > F.col("version")).select(
        "change_id", "entity_type", "entity_id", "version", "superseding_version", delay.alias("delay_seconds")
    )


# ------------------------------------------------------------------ long form


def catalog_entities(cat: Catalog) -> DataFrame:
    """Schemas, tables and columns of a catalog in long form (version NULL)."""
    null_l = F.lit(None).cast("bigint")
    s = cat.schemas.select(
        F.lit("schema").alias("entity_type"), F.col("id").alias("entity_id"), "name", "description",
        null_l.alias("parent_id"), null_l.alias("owner_id"), "created_at", null_l.alias("version"),
    )
    t = cat.tables.select(
        F.lit("table").alias("entity_type"), F.col("id").alias("entity_id"), "name", "description",
        F.col("schema_id").alias("parent_id"), "owner_id", "created_at", null_l.alias("version"),
    )
    c = cat.columns.select(
        F.lit("column").alias("entity_type"), F.col("id").alias("entity_id"), "name", "description",
        F.col("table_id").alias("parent_id"), null_l.alias("owner_id"), "created_at", null_l.alias("version"),
    )
    return s.unionByName(t).unionByName(c)


def entities_to_catalog(entities: DataFrame, owners: DataFrame) -> Catalog:
    e = entities
    return Catalog(
        owners,
        e.where(F.col("entity_type") == "schema").select(
            F.col("entity_id").alias("id"), "name", "description", "created_at"
        ).select(*SCHEMAS_SCHEMA.fieldNames()),
        e.where(F.col("entity_type") == "table").select(
            F.col("entity_id").alias("id"), "name", "description", F.col("parent_id").alias("schema_id"),
            "owner_id", "created_at",
        ).select(*TABLES_SCHEMA.fieldNames()),
        e.where(F.col("entity_type") == "column").select(
            F.col("entity_id").alias("id"), "name", "description", F.col("parent_id").alias("table_id"), "created_at"
        ).select(*COLUMNS_SCHEMA.fieldNames()),
    )


def reclean_entities(entities: DataFrame, owners: DataFrame) -> DataFrame:
    """Apply the catalog rules to a merged long-form catalog (one row per entity).

    Names must be present and short enough; a table needs a kept schema and,
    if owned, a kept owner; a column needs a kept table.  The levels form a
    tree, so one pass from parents to children is the fixed point.
    """
    ok = entities.where(F.col("name").isNotNull() & (F.length("name") <= MAX_NAME_LENGTH))
    schemas = ok.where(F.col("entity_type") == "schema")
    schema_ids = schemas.select(F.col("entity_id").alias("parent_id"))
    owner_ids = owners.select(F.col("id").alias("_oid"))
    tables = ok.where(F.col("entity_type") == "table").join(schema_ids, "parent_id", "left_semi")
    tables = tables.join(owner_ids, tables["owner_id"] == owner_ids["_oid"], "left").where(
        F.col("owner_id").isNull() | F.col("_oid").isNotNull()
    ).drop("_oid")
    table_ids = tables.select(F.col("entity_id").alias("parent_id"))
    columns = ok.where(F.col("entity_type") == "column").join(table_ids, "parent_id", "left_semi")
    return schemas.select(*ENTITY_COLUMNS).unionByName(tables.select(*ENTITY_COLUMNS)).unionByName(
        columns.select(*ENTITY_COLUMNS)
    )


def apply_changes(entities: DataFrame, owners: DataFrame, latest: DataFrame) -> DataFrame:
    """Upsert the latest changes into a long-form catalog, then clean it again."""
    return reclean_entities(merge_changes(entities, latest), owners)


def merge_changes(entities: DataFrame, latest: DataFrame) -> DataFrame:
    """Upsert the latest changes into a long-form catalog, without cleaning.

    A change applies when the entity is absent or its stored version is older,
    so replaying an applied feed changes nothing.  Existing rows keep
    created_at; added rows take changed_at.
    """
    key = ["entity_type", "entity_id"]
    ch = latest.select(
        *key,
        F.col("name").alias("_n"), F.col("description").alias("_d"), F.col("parent_id").alias("_p"),
        F.col("owner_id").alias("_o"), F.col("changed_at").alias("_c"), F.col("version").alias("_v"),
    )
    j = entities.withColumn("_e", F.lit(True)).join(ch, key, "full_outer")
    applies = F.col("_v").isNotNull() & (F.col("version").isNull() | (F.col("_v") > F.col("version")))
    merged = j.select(
        *key,
        F.when(applies, F.col("_n")).otherwise(F.col("name")).alias("name"),
        F.when(applies, F.col("_d")).otherwise(F.col("description")).alias("description"),
        F.when(applies, F.col("_p")).otherwise(F.col("parent_id")).alias("parent_id"),
        F.when(applies, F.col("_o")).otherwise(F.col("owner_id")).alias("owner_id"),
        F.when(F.col("_e").isNull(), F.col("_c")).otherwise(F.col("created_at")).alias("created_at"),
        F.when(applies, F.col("_v")).otherwise(F.col("version")).alias("version"),
    )
    return merged


def catalog_diff(before: DataFrame, after: DataFrame) -> DataFrame:
    """Entities added, removed or changed, with the changed fields in a fixed order."""
    key = ["entity_type", "entity_id"]
    fields = ["name", "description", "parent_id", "owner_id"]
    b = before.select(*key, *[F.col(f).alias(f"b_{f}") for f in fields], F.lit(True).alias("_b"))
    a = after.select(*key, *[F.col(f).alias(f"a_{f}") for f in fields], F.lit(True).alias("_a"))
    j = b.join(a, key, "full_outer")
    diffs = F.array_compact(
        F.array(*[F.when(~F.col(f"b_{f}").eqNullSafe(F.col(f"a_{f}")), F.lit(f)) for f in fields])
    )
    change = (
        F.when(F.col("_b").isNull(), F.lit("added"))
        .when(F.col("_a").isNull(), F.lit("removed"))
        .when(F.size(diffs) > 0, F.lit("changed"))
    )
    out = j.select(*key, change.alias("change"), diffs.alias("_diffs"))
    return out.where(F.col("change").isNotNull()).select(
        *key, "change",
        F.when(F.col("change") == "changed", F.col("_diffs")).otherwise(F.array().cast("array<string>")).alias(
            "changed_fields"
        ),
    )


def append_inserts(clean: Catalog, changes: DataFrame) -> DataFrame:
    """Rows to append for the feed's inserts, with new ids per level in version order.

    A table's schema_id (a column's table_id) naming an entity inserted in the
    same batch is rewritten to that entity's new id; other parents stay as given.
    """
    ins = valid_changes(changes).where(F.col("op") == "insert")
    max_ids = {
        "schema": clean.schemas.agg(F.coalesce(F.max("id"), F.lit(0))).scalar(),
        "table": clean.tables.agg(F.coalesce(F.max("id"), F.lit(0))).scalar(),
        "column": clean.columns.agg(F.coalesce(F.max("id"), F.lit(0))).scalar(),
    }
    numbered = []
    for level in ENTITY_TYPES:
        part = ins.where(F.col("entity_type") == level)
        part = with_positions(part, [F.col("version").asc(), F.col("change_id").asc()], "_n")
        numbered.append(part.withColumn("new_id", max_ids[level] + F.col("_n")).drop("_n"))
    schemas_n, tables_n, columns_n = numbered

    def remap(df: DataFrame, parents: DataFrame) -> DataFrame:
        # the same own key inserted twice maps to its latest insert
        m = parents.groupBy(F.col("entity_id").alias("_old")).agg(
            F.max_by("new_id", F.struct("version", "change_id")).alias("_new")
        )
        j = df.join(m, df["parent_id"] == m["_old"], "left")
        return j.withColumn("parent_id", F.coalesce(F.col("_new"), F.col("parent_id"))).drop("_old", "_new")

    tables_n = remap(tables_n, schemas_n)
    columns_n = remap(columns_n, tables_n)
    cols = [
        "entity_type", F.col("new_id").alias("id"), "change_id", "name", "description", "parent_id", "owner_id",
        F.col("changed_at").alias("created_at"),
    ]
    return schemas_n.select(*cols).unionByName(tables_n.select(*cols)).unionByName(columns_n.select(*cols))


def append_to_snapshot(added: DataFrame, root: str) -> None:
    """Add the rows of :func:`append_inserts` to a stored catalog; files that are there stay as they are."""
    names = {"schema": {}, "table": {"parent_id": "schema_id"}, "column": {"parent_id": "table_id"}}
    for level, renamed in names.items():
        fields = DECLARED[f"{level}s"].names
        rows = added.where(F.col("entity_type") == level).withColumnsRenamed(renamed)
        rows.select(*fields).write.mode("append").parquet(f"{root}/{level}s")
