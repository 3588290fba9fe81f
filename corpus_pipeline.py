"""From raw documents to packed training sequences: the stages of a corpus build, in order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexora.llm import exact, language, mixing, near, packing
from lexora.llm.shared import unused_name
from lexora.session import delete_scratch, scratch_path


def _keep(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """One row of ``docs`` for each of the ids."""
    name = unused_name("_id", docs)
    return docs.join(ids.select(F.col("doc_id").alias(name)), F.col("doc_id").eqNullSafe(F.col(name)), "left_semi")


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in a known language: those without letters or far from every profile go.

    If no document has a language label, only those without letters go.
    """
    return _keep(docs, language.familiar(docs, language.learn_profiles(docs)))


def without_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that is equal but for white space; repeated rows go as well.

    Different texts stay, also where they share a ``doc_id`` or have none.
    """
    own_id, digest, own_text = (unused_name(name, docs) for name in ("_id", "_digest", "_text"))
    kept = exact.deduplicate(docs).where("kept").select(F.col("doc_id").alias(own_id), F.col("digest").alias(digest))
    marked = docs.withColumn(own_text, exact.sha256(exact.normalized()))
    same = F.col("doc_id").eqNullSafe(F.col(own_id)) & (F.col(own_text) == F.col(digest))
    return marked.join(kept, same, "left_semi").dropDuplicates(["doc_id", own_text]).drop(own_text)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document, that with the smallest id, of each class of near duplicates.

    Classes go by ``doc_id``, so rows that share one or have none all stay.
    """
    shared = docs.groupBy("doc_id").count().where("count > 1 or doc_id is null")
    return _keep(docs, near.similar(docs).where("doc_id = class_id").select("doc_id").union(shared.select("doc_id")))


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them, shuffled in shards."""
    return mixing.take(docs, mixing.mix(docs))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of each piece with its sequence and offset."""
    return packing.pack(packing.cut(docs, keep_ids=True))


STAGES = [
    ("language ID", known_language),
    ("exact dedup", without_copies),
    ("n-gram Jaccard join", without_near_copies),
    ("mixing sources to target weights", mixed_sources),
    ("best-fit packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each one's result is stored, read by the next and then deleted."""
    docs, before = spark.read.parquet(f"{sf_dir}/documents.parquet"), None
    for _, stage in STAGES:
        path = scratch_path(spark)
        done = stage(spark, docs, sf_dir)
        done.write.parquet(path)
        docs = spark.read.schema(done.schema).parquet(path)
        if before:
            delete_scratch(spark, before)
        before = path
    return docs
