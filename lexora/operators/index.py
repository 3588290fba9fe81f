"""Postings: one row per (lexeme, entity), never one list per lexeme.

Postings are cut from each entity's vector inside its own row (all of an
entity's entries are in one row), so building them needs no shuffle.  They are
stored range-partitioned and sorted by (lexeme, entity), so Parquet row-group
statistics let a lexeme lookup skip most of the data and a hot lexeme still
spreads over several files.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

POSITION_TYPE = ArrayType(StructType([StructField("pos", IntegerType()), StructField("weight", StringType())]))
POSTING_COLUMNS = ["lexeme", "entity_type", "entity_id", "positions"]


def postings_from_vectors(vectors: DataFrame, key: tuple[str, ...] = ("entity_type", "entity_id"),
                          vec: str = "search_vector") -> DataFrame:
    """(lexeme, *key, positions) with positions sorted by pos; empty vectors give no rows."""
    keys = vectors.select(*key)
    schema = StructType([StructField("lexeme", StringType()), *keys.schema.fields, StructField("positions", POSITION_TYPE)])
    return vectors.select(*key, vec).mapInArrow(_cut_vectors, schema)


def _cut_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each lexeme of each vector (the last column), whose entries are sorted for a whole batch at once."""
    for batch in batches:
        *keys, vectors = batch.columns
        lexeme, pos, weight = (pc.struct_field(pc.list_flatten(vectors), name) for name in ("lexeme", "pos", "weight"))
        if not len(lexeme):
            continue
        entries = pa.table({"row": pc.list_parent_indices(vectors), "code": lexeme.dictionary_encode().indices, "pos": pos, "weight": weight})
        order = pc.sort_indices(entries, sort_keys=[(name, "ascending") for name in entries.column_names])
        rows, codes = (entries[name].take(order).to_numpy() for name in ("row", "code"))
        first = np.flatnonzero(np.append(True, (rows[1:] != rows[:-1]) | (codes[1:] != codes[:-1])))
        positions = pa.ListArray.from_arrays(
            pa.array(np.append(first, len(rows)), pa.int32()), pa.StructArray.from_arrays([pos.take(order), weight.take(order)], ["pos", "weight"])
        )
        found = [lexeme.take(order.take(pa.array(first))), *(k.take(pa.array(rows[first])) for k in keys), positions]
        yield pa.RecordBatch.from_arrays(found, ["lexeme", *batch.schema.names[:-1], "positions"])


def write_postings(postings: DataFrame, path: str, sort_keys=("lexeme", "entity_type", "entity_id")) -> None:
    """Store postings clustered by lexeme (range partitions over the full key, sorted)."""
    postings.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys).write.mode("overwrite").parquet(path)


def lookup(postings: DataFrame, lexemes: list[str]) -> DataFrame:
    """Postings of the given lexemes; the ``isin`` filter reaches the Parquet scan."""
    return postings.where(F.col("lexeme").isin(lexemes))


def consistency(stored: DataFrame, expected: DataFrame, entities: DataFrame) -> DataFrame:
    """Per entity_type: entities, expected postings, and missing / extra / mismatched postings."""
    keys = ["lexeme", "entity_type", "entity_id"]
    s = stored.select(*keys, F.col("positions").alias("_s"))
    e = expected.select(*keys, F.col("positions").alias("_e"))
    j = e.join(s, keys, "full_outer")
    per_type = j.groupBy("entity_type").agg(
        F.count(F.col("_e")).alias("postings"),
        F.sum(F.when(F.col("_s").isNull() & F.col("_e").isNotNull(), 1).otherwise(0)).cast("bigint").alias("missing"),
        F.sum(F.when(F.col("_e").isNull() & F.col("_s").isNotNull(), 1).otherwise(0)).cast("bigint").alias("extra"),
        F.sum(
            F.when(F.col("_e").isNotNull() & F.col("_s").isNotNull() & ~F.col("_e").eqNullSafe(F.col("_s")), 1).otherwise(0)
        ).cast("bigint").alias("mismatched"),
    )
    counts = entities.groupBy("entity_type").agg(F.count(F.lit(1)).alias("entities"))
    types = F.array(*[F.lit(t) for t in ("schema", "table", "column")])
    base = entities.sparkSession.range(1).select(F.explode(types).alias("entity_type"))
    out = base.join(counts, "entity_type", "left").join(per_type, "entity_type", "left")
    return out.select(
        "entity_type",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in
          ("entities", "postings", "missing", "extra", "mismatched")],
    )


def lexeme_frequency(postings: DataFrame) -> DataFrame:
    """Per (entity_type, lexeme): entities holding it, total entries, entities with a name (A) entry.

    One aggregation with map-side partial sums, so a lexeme held by a large
    share of entities costs no more than any other.
    """
    return postings.groupBy("entity_type", "lexeme").agg(
        F.count(F.lit(1)).alias("entities"),
        F.sum(F.size("positions")).cast("bigint").alias("occurrences"),
        F.sum(F.when(F.exists("positions", lambda p: p["weight"] == "A"), 1).otherwise(0)).cast("bigint").alias(
            "name_entities"
        ),
    )


def vocabulary_size(vectors: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct lexemes per entity type and overall (HyperLogLog++), with exact entity counts."""
    lex = vectors.select("entity_type", F.explode(F.array_distinct(F.col("search_vector.lexeme"))).alias("lexeme"))
    per_type = lex.groupBy(F.col("entity_type").alias("scope")).agg(
        F.approx_count_distinct("lexeme", rsd).cast("double").alias("approx_lexemes")
    )
    overall = lex.agg(F.approx_count_distinct("lexeme", rsd).cast("double").alias("approx_lexemes")).select(
        F.lit("all").alias("scope"), "approx_lexemes"
    )
    ents = vectors.groupBy(F.col("entity_type").alias("scope")).agg(F.count(F.lit(1)).alias("entities"))
    ents_all = vectors.agg(F.count(F.lit(1)).alias("entities")).select(F.lit("all").alias("scope"), "entities")
    approx = per_type.unionByName(overall)
    return approx.join(ents.unionByName(ents_all), "scope", "right").select(
        "scope", F.coalesce("approx_lexemes", F.lit(0.0)).alias("approx_lexemes"), F.col("entities").cast("bigint")
    )


def hot_lexemes(vectors: DataFrame, min_share: float = 0.01, slack: float = 0.001) -> DataFrame:
    """Lexemes held by at least ``min_share`` of all entities, with their share.

    Heavy hitters in two passes without counting every lexeme globally:
    1. each partition counts its own (entity, lexeme) pairs and keeps the
       lexemes whose local share reaches ``min_share - slack``; a lexeme whose
       global share reaches that bound must reach it in some partition, so no
       hot lexeme is missed.  Each partition yields at most 1 / (min_share -
       slack) candidates, so the candidate list is bounded.
    2. the candidates alone are counted exactly with a broadcast semi-join.
    Reported lexemes have share >= min_share - slack / 2.
    """
    threshold = min_share - slack
    lexemes = F.array_distinct(F.col("search_vector.lexeme"))
    pairs = vectors.select(F.explode(lexemes).alias("lexeme"))
    n_entities = vectors.agg(F.count(F.lit(1)).cast("double"))
    # one NULL marker per entity lets each partition count its entities, lexeme-free ones included
    marked = vectors.select(F.explode(F.concat(F.array(F.lit(None).cast("string")), lexemes)).alias("lexeme"))
    candidates = marked.mapInPandas(_local_heavy_factory(threshold), "lexeme string").distinct()
    exact = pairs.join(F.broadcast(candidates), "lexeme", "left_semi").groupBy("lexeme").agg(
        F.count(F.lit(1)).cast("double").alias("_c")
    )
    share = exact.withColumn("approx_share", F.round(F.col("_c") / n_entities.scalar(), 6))
    return share.where(F.col("approx_share") >= min_share - slack / 2).select("lexeme", "approx_share")


def _local_heavy_factory(threshold: float):
    def local_heavy(batches):
        import pandas as pd

        counts: dict = {}
        n = 0
        for b in batches:
            col = b["lexeme"]
            n += int(col.isna().sum())
            for lx, c in col.dropna().value_counts().items():
                counts[lx] = counts.get(lx, 0) + int(c)
        if n == 0:
            return
        keep = [lx for lx, c in counts.items() if c / n >= threshold]
        yield pd.DataFrame({"lexeme": pd.Series(keep, dtype=object)})

    return local_heavy
