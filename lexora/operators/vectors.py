"""Weighted search vectors: one ``array<struct<lexeme, pos, weight>>`` per row.

Building a vector is a narrow, per-row job (tokenize, stem, number), so it
needs no shuffle at any scale.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from lexora.functions.analyze import ENGLISH, entries_of_two, lexeme_array, positioned, token_array
from lexora.sources.catalog import Catalog

ENTRY_TYPE = StructType(
    [
        StructField("lexeme", StringType()),
        StructField("pos", IntegerType()),
        StructField("weight", StringType()),
    ]
)
VECTOR_TYPE = ArrayType(ENTRY_TYPE)

LEVELS = ("schema", "table", "column")
LEVEL_RELATION = {"schema": "schemas", "table": "tables", "column": "columns"}


def vector_expr(fields: list[tuple[Column, str]], config: str = ENGLISH) -> Column:
    """Vector of several weighted text fields; each field's positions continue
    after the largest position kept so far (so phrases may span fields)."""
    vec = None
    for text, weight in fields:
        lex = lexeme_array(text, config)
        if vec is None:
            vec = positioned(lex, weight)
        else:
            shift = F.coalesce(F.array_max(F.transform(vec, lambda e: e["pos"])), F.lit(0))
            vec = F.concat(vec, positioned(lex, weight, shift))
    return vec.cast(VECTOR_TYPE)


def with_search_vector(
    df: DataFrame, fields: list[tuple[str, str]], out: str = "search_vector", config: str = ENGLISH
) -> DataFrame:
    """Add a search vector built from ``[(column, weight), ...]``; NULL text counts as empty."""
    if len(fields) == 2:
        (c1, w1), (c2, w2) = fields

        def entries(first: pa.Array, second: pa.Array) -> pa.Array:
            return entries_of_two(first, second, (w1, w2), config)

        return df.withColumn(out, F.arrow_udf(entries, VECTOR_TYPE)(token_array(F.col(c1)), token_array(F.col(c2))))
    return df.withColumn(out, vector_expr([(F.col(c), w) for c, w in fields], config))


def with_entity_vector(df: DataFrame, out: str = "search_vector") -> DataFrame:
    """Catalog rule: name with weight A, then description with weight B."""
    return with_search_vector(df, [("name", "A"), ("description", "B")], out)


def vector_backfill(cat: Catalog) -> DataFrame:
    """(entity_type, entity_id, search_vector) for every schema, table and column."""
    parts = []
    for level in LEVELS:
        rel = cat.relation(LEVEL_RELATION[level]).select("id", "name", "description")
        v = with_entity_vector(rel)
        parts.append(v.select(F.lit(level).alias("entity_type"), F.col("id").alias("entity_id"), "search_vector"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def write_vectors(vectors: DataFrame, path: str) -> None:
    """Store vectors keyed by (entity_type, entity_id), one directory per entity type."""
    vectors.repartition("entity_type", "entity_id").write.mode("overwrite").partitionBy("entity_type").parquet(path)
