"""The metadata catalog: declared schemas, raw reads, validation and the clean snapshot.

The catalog is four relations, ``owners``, ``schemas``, ``tables`` and
``columns``, forming a tree (schema > table > column) with optional table
ownership.  Raw exports are dirty; :func:`clean_catalog` keeps exactly the rows
that pass every rule, and every indexing and search job works on that result.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from lexora.session import cut_lineage

MAX_NAME_LENGTH = 255

OWNERS_SCHEMA = StructType(
    [
        StructField("id", LongType()),
        StructField("name", StringType()),
        StructField("email", StringType()),
        StructField("created_at", TimestampNTZType()),
    ]
)
SCHEMAS_SCHEMA = StructType(
    [
        StructField("id", LongType()),
        StructField("name", StringType()),
        StructField("description", StringType()),
        StructField("created_at", TimestampNTZType()),
    ]
)
TABLES_SCHEMA = StructType(
    [
        StructField("id", LongType()),
        StructField("name", StringType()),
        StructField("description", StringType()),
        StructField("schema_id", LongType()),
        StructField("owner_id", LongType()),
        StructField("created_at", TimestampNTZType()),
    ]
)
COLUMNS_SCHEMA = StructType(
    [
        StructField("id", LongType()),
        StructField("name", StringType()),
        StructField("description", StringType()),
        StructField("table_id", LongType()),
        StructField("created_at", TimestampNTZType()),
    ]
)

RELATIONS = ("owners", "schemas", "tables", "columns")
DECLARED = {
    "owners": OWNERS_SCHEMA,
    "schemas": SCHEMAS_SCHEMA,
    "tables": TABLES_SCHEMA,
    "columns": COLUMNS_SCHEMA,
}


@dataclass
class Catalog:
    owners: DataFrame
    schemas: DataFrame
    tables: DataFrame
    columns: DataFrame

    def relation(self, name: str) -> DataFrame:
        return getattr(self, name)

    def as_dict(self) -> dict[str, DataFrame]:
        return {r: self.relation(r) for r in RELATIONS}


class SchemaMismatch(ValueError):
    """A source file lacks a declared column or stores it with another type."""


def read_declared(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read Parquet with a declared schema, failing on a missing or mistyped column.

    Only the file footer is inspected for the check; the data is then read
    with the declared schema, so column pruning and filter pushdown apply.
    """
    found = {f.name: f.dataType for f in spark.read.parquet(path).schema.fields}
    for field in schema.fields:
        if field.name not in found:
            raise SchemaMismatch(f"{path}: missing column {field.name}")
        actual = found[field.name]
        if actual != field.dataType:
            raise SchemaMismatch(f"{path}: column {field.name} is {actual.simpleString()}, expected {field.dataType.simpleString()}")
    return spark.read.schema(schema).parquet(path)


def read_raw_catalog(spark: SparkSession, paths: dict[str, str]) -> Catalog:
    """Read the four raw relations; ``paths`` maps relation name to a Parquet path."""
    return Catalog(**{r: read_declared(spark, paths[r], DECLARED[r]) for r in RELATIONS})


def read_catalog_snapshot(spark: SparkSession, root: str) -> Catalog:
    """Read a clean snapshot written by :func:`write_catalog_snapshot`."""
    return Catalog(**{r: spark.read.schema(DECLARED[r]).parquet(f"{root}/{r}") for r in RELATIONS})


def write_catalog_snapshot(cat: Catalog, root: str) -> None:
    for r in RELATIONS:
        cat.relation(r).write.mode("overwrite").parquet(f"{root}/{r}")


BAD_PARENTS = ["_orphan_schema", "_orphan_owner", "_orphan_table", "_parent_dropped"]


def _flagged(df: DataFrame, *bad_parents: DataFrame) -> DataFrame:
    """Distinct rows with the rules that their id breaks (array ``_rules``) and whether they are kept (``_kept``).

    ``bad_parents`` hold the ids of rows with a missing or dropped parent (``id`` and one of the ``BAD_PARENTS``).  They
    are few, so they travel to the rows, which are shuffled once, by id.
    """
    rows = df.withColumn("_row", F.lit(True))
    for bad in bad_parents:
        rows = rows.unionByName(bad, allowMissingColumns=True)
    for name in set(BAD_PARENTS) - set(rows.columns):
        rows = rows.withColumn(name, F.lit(None).cast("boolean"))
    rows = rows.repartition("id").dropDuplicates()
    own = Window.partitionBy("id")
    rows = rows.withColumn("_rows", F.count("_row").over(own))
    rows = rows.withColumns({name: F.coalesce(F.max(name).over(own), F.lit(False)) for name in BAD_PARENTS}).where("_row")
    rules = F.array_compact(
        F.array(
            F.when(F.col("_rows") > 1, F.lit("duplicate_id")),
            F.when(F.col("name").isNull(), F.lit("null_name")),
            F.when(F.length("name") > MAX_NAME_LENGTH, F.lit("name_too_long")),
            *(F.when(F.col(name), F.lit(name[1:])) for name in BAD_PARENTS[:-1]),
        )
    )
    rows = rows.withColumn("_rules", rules)
    kept = F.min(F.size("_rules") == 0).over(own) & ~F.col("_parent_dropped")
    return rows.withColumn("_kept", kept).drop("_row", "_rows", *BAD_PARENTS)


def _bad_parents(children: DataFrame, key: str, parents: DataFrame, missing: str) -> DataFrame:
    """Ids of ``children`` whose parent, named by ``key``, is absent from the flagged ``parents`` or not kept."""
    status = parents.groupBy(F.col("id").alias(key)).agg(F.min("_kept").alias("_kept"))
    found = children.select("id", key).join(status, key, "left").where(~F.coalesce("_kept", F.lit(False)))
    return found.select("id", F.col("_kept").isNull().alias(missing), F.lit(True).alias("_parent_dropped"))


@dataclass
class FlaggedCatalog:
    """Distinct raw rows of each relation with ``_rules`` (own and foreign-key violations)
    and ``_kept`` (the row is in the clean catalog)."""

    owners: DataFrame
    schemas: DataFrame
    tables: DataFrame
    columns: DataFrame

    def relation(self, name: str) -> DataFrame:
        return getattr(self, name)


def flag_catalog(raw: Catalog, keep: Callable[[DataFrame], DataFrame] = lambda rows: rows) -> FlaggedCatalog:
    """Foreign keys against parent status, then all rules by id; texts are shuffled once for each relation.

    ``keep`` may store each relation's rows, which its children and the caller then read.

    A parent status table has one row per parent id; owners and schemas are
    small, and adaptive execution broadcasts a status table only when its
    measured size is under the threshold.
    """
    o = _flagged(raw.owners)
    # an email shared by two ids breaks the rule for both (owners are the smallest relation)
    email_ids = F.size(F.collect_set("id").over(Window.partitionBy("email")))
    o = o.withColumn("_rules", F.when(email_ids > 1, F.array_append("_rules", F.lit("duplicate_email"))).otherwise(F.col("_rules")))
    o = o.withColumn("_kept", F.min(F.size("_rules") == 0).over(Window.partitionBy("id")))
    o, s = keep(o), keep(_flagged(raw.schemas))
    owned = raw.tables.where("owner_id is not null")
    t = keep(_flagged(raw.tables, _bad_parents(raw.tables, "schema_id", s, "_orphan_schema"), _bad_parents(owned, "owner_id", o, "_orphan_owner")))
    c = keep(_flagged(raw.columns, _bad_parents(raw.columns, "table_id", t, "_orphan_table")))
    return FlaggedCatalog(o, s, t, c)


def violations_of(flagged: FlaggedCatalog) -> DataFrame:
    parts = [
        flagged.relation(r).select(F.lit(r).alias("relation"), F.explode("_rules").alias("rule"), "id")
        for r in RELATIONS
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.distinct()


def validate_catalog(raw: Catalog) -> DataFrame:
    """All rule violations as (relation, rule, id), one row per holding triple.

    Exact repeated rows count once.  Foreign keys are checked against every raw
    id, whatever that row's own violations.
    """
    return violations_of(flag_catalog(raw))


@dataclass
class CleanResult:
    clean: Catalog
    flagged: FlaggedCatalog

    @property
    def distinct(self) -> dict[str, DataFrame]:
        return {r: self.flagged.relation(r).drop("_rules", "_kept") for r in RELATIONS}

    @property
    def violations(self) -> DataFrame:
        return violations_of(self.flagged)


def clean_catalog(raw: Catalog, stored: bool = False) -> CleanResult:
    """The clean catalog: distinct raw rows whose id breaks no rule and whose parents are kept.

    The rules form a tree (owners and schemas, then tables, then columns), so
    one pass from parents to children reaches the fixed point.  With ``stored`` the rules are
    applied once and their result is kept in scratch tables, for callers that read it several times.
    """
    f = flag_catalog(raw, cut_lineage) if stored else flag_catalog(raw)
    schemas = {"owners": OWNERS_SCHEMA, "schemas": SCHEMAS_SCHEMA, "tables": TABLES_SCHEMA, "columns": COLUMNS_SCHEMA}
    clean = Catalog(
        **{r: f.relation(r).where(F.col("_kept")).select(*schemas[r].fieldNames()) for r in RELATIONS}
    )
    return CleanResult(clean, f)


def quarantined_rows(result: CleanResult) -> dict[str, DataFrame]:
    """Distinct raw rows left out of the clean catalog, each with the rules of its id.

    Rows removed only because a parent was removed carry the rule ``parent_quarantined``.
    """
    out = {}
    for r in RELATIONS:
        f = result.flagged.relation(r)
        rules = f.where(F.size("_rules") > 0).groupBy("id").agg(F.sort_array(F.array_distinct(F.flatten(F.collect_list("_rules")))).alias("rules"))
        dropped = f.where(~F.col("_kept")).drop("_rules", "_kept").join(rules, "id", "left")
        out[r] = dropped.withColumn(
            "rules", F.when(F.size("rules") > 0, F.col("rules")).otherwise(F.array(F.lit("parent_quarantined")))
        )
    return out
