"""Corpus jobs over the tables of a folder, each with its production parameters."""

from __future__ import annotations

import hashlib
import zlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lexora.llm import alignment, credentials, exact, language, line_rules, lines, mixing, near, packing, quality, token_files, topk, vector_codes
from lexora.session import cut_lineage, scratch_path


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def _fold(folds: int) -> Column:
    """A fold that the document's id fixes."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def language_identification(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document; one fold in three is held out of learning to measure accuracy."""
    docs = _documents(spark, folder)
    profiles = language.learn_profiles(docs.where(_fold(3) != 1))
    found = language.identify(docs, profiles)
    return found.select("doc_id", (_fold(3) == 1).alias("held_out"), "lang_pred", "score")


def best_fit_packing(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of every document lies in training sequences of 2048 tokens."""
    return packing.pack(packing.cut(_documents(spark, folder))).drop("ids")


def token_id_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write all token ids to compressed files and list each document as read back from them."""
    path = scratch_path(spark)
    token_files.write(_documents(spark, folder), path)
    return token_files.read(spark, path, zlib.crc32, "ids_crc32 long")


def secret_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document: counts by kind, all spans, and a digest of those with known forms."""
    joined = "array_join(transform({}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"
    count = "cast(size(filter(spans, s -> s.kind = '{0}')) as long) as n_{0}"
    return credentials.scan(_documents(spark, folder)).selectExpr(
        "doc_id", *(count.format(k) for k in credentials.KINDS[:3]),
        f"sha2({joined.format("filter(spans, s -> s.kind != 'entropy')")}, 256) as base_sha256",
        f"{joined.format('spans')} as spans",
    )


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """For every document the one that stays of all that are equal but for white space."""
    found = exact.deduplicate(_documents(spark, folder))
    return found.select("doc_id", "keep_id", "group_size", "kept", F.col("digest").alias("text_sha256"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's near-duplicate class and number of links: five-word runs, similarity 0.8 or more."""
    return near.similar(_documents(spark, folder))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The quality score of every document; one fold in four is held out of learning to measure accuracy."""
    docs = _documents(spark, folder)
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", F.col("quality").alias("label"))
    found = quality.score(docs, quality.learn(docs, labels.where(_fold(4) != 2)))
    return found.select("doc_id", (_fold(4) == 2).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def _whole_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The embeddings in steps of 1/256; those that are null or hold null or non-finite components take no part."""
    usable = "embedding is not null and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))"
    whole = "transform(embedding, x -> cast(floor(256 * cast(x as double)) as long)) as vector"
    return spark.read.parquet(f"{folder}/embeddings.parquet").where(usable).selectExpr("vec_id", whole, "label")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five embeddings with the largest inner product for every fiftieth one, in steps of 1/256."""
    vectors = _whole_vectors(spark, folder).select("vec_id", "vector")
    return topk.top_k(vectors, vectors.where("vec_id % 50 = 0"))


def vector_compression(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding as 16 codebook numbers, with its error, that of its label, and a digest of the codebooks."""
    codes, books = vector_codes.compress(_whole_vectors(spark, folder))
    found = cut_lineage(codes)
    by_label = cut_lineage(found.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error")))
    digest = hashlib.sha256(",".join(str(x) for book in books for x in book.ravel().tolist()).encode()).hexdigest()
    return found.join(by_label, F.col("label").eqNullSafe(F.col("_label"))).select(
        "vec_id", F.lower(F.hex("codes")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256")
    )


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that three or more documents share, but for their last holder."""
    found = lines.deduplicate_lines(_documents(spark, folder))
    return found.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document a mix of sources weighted 1, 2 and 3 takes."""
    mixed = mixing.mix(_documents(spark, folder))
    return mixed.select("doc_id", "size", "source_size", "target", "taken")


def cleaned_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The measures of every document and whether it stays when lines that fail the quality rules are taken out."""
    found = line_rules.clean(_documents(spark, folder))
    return found.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "lost"
    )


def tokenizer_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two tokenizers line up in every document, and how often its linked ids are linked in all of them."""
    found = alignment.compare(_documents(spark, folder))
    return found.select(
        "doc_id", "n_a", "n_b", "n_groups", F.col("n_groups").alias("n_links"), "n_best", "count_sum", "groups_sha256"
    )
