"""Context joins and the common hit shape.

Owners and schemas are small next to tables and columns; the joins are plain
equi-joins and Spark's adaptive execution broadcasts a side only when its
measured size is under the broadcast threshold, falling back to a shuffle join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexora.sources.catalog import Catalog

CONTEXT_COLUMNS = (
    "schema_id", "schema_name", "table_id", "table_name", "column_id", "column_name", "owner_id", "owner_name",
)
HIT_COLUMNS = ("result_type", "entity_id", "name", "description") + CONTEXT_COLUMNS


def table_context(cat: Catalog) -> DataFrame:
    """table_id, table_name, schema_id, schema_name, owner_id, owner_name for every table."""
    s = cat.schemas.select(F.col("id").alias("schema_id"), F.col("name").alias("schema_name"))
    o = cat.owners.select(F.col("id").alias("owner_id"), F.col("name").alias("owner_name"))
    t = cat.tables.select(
        F.col("id").alias("table_id"), F.col("name").alias("table_name"), "schema_id", "owner_id"
    )
    return t.join(s, "schema_id", "inner").join(o, "owner_id", "left").select(
        "table_id", "table_name", "schema_id", "schema_name", "owner_id", "owner_name"
    )


def column_context(cat: Catalog) -> DataFrame:
    """Each column with its table, schema and the owner it inherits from its table."""
    c = cat.columns.select(F.col("id").alias("column_id"), F.col("name").alias("column_name"), "table_id")
    return c.join(table_context(cat), "table_id", "inner").select(
        "column_id", "column_name", "table_id", "table_name", "schema_id", "schema_name", "owner_id", "owner_name"
    )


def _null(t: str):
    return F.lit(None).cast(t)


def schema_hit_shape(df: DataFrame) -> DataFrame:
    """Schema rows (id, name, description, ...) in hit shape; extra columns are kept."""
    extra = [c for c in df.columns if c not in ("id", "name", "description")]
    return df.select(
        F.lit("schema").alias("result_type"), F.col("id").alias("entity_id"), "name", "description",
        F.col("id").alias("schema_id"), F.col("name").alias("schema_name"),
        _null("bigint").alias("table_id"), _null("string").alias("table_name"),
        _null("bigint").alias("column_id"), _null("string").alias("column_name"),
        _null("bigint").alias("owner_id"), _null("string").alias("owner_name"), *extra,
    )


def column_hit_shape(df: DataFrame, ctx: DataFrame) -> DataFrame:
    """Column rows joined to their table's context; ``ctx`` is :func:`table_context`."""
    extra = [c for c in df.columns if c not in ("id", "name", "description", "table_id")]
    j = df.select("id", "name", "description", "table_id", *extra).join(ctx, "table_id", "inner")
    return j.select(
        F.lit("column").alias("result_type"), F.col("id").alias("entity_id"), "name", "description",
        "schema_id", "schema_name", "table_id", "table_name",
        F.col("id").alias("column_id"), F.col("name").alias("column_name"),
        "owner_id", "owner_name", *extra,
    )


def union_all(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
