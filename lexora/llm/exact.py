"""Exact deduplication with streaming state.

Compact marks of the documents (digest, id, length, file) are read as a stream.  Its
state, kept on disk by RocksDB and never expired, holds for each digest the best
document so far, the file that has its text, and the number of documents.  Spark
sums up each task's marks before it shuffles them, so a text with very many copies
costs one row a task.  Where a digest was met more than once, the full
texts are compared as well, so that a collision of digests joins nothing.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lexora.llm.shared import may_be_in, texts_of
from lexora.session import cut_lineage, scratch_path

STORE = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # Else each of the many small stores reserves several MB of disk for its logs.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}


def _best() -> Column:
    """The document with the longest original text, then the smallest id."""
    return F.max(F.struct("n_chars", (-F.col("doc_id")).alias("order"), "doc_id", "file")).alias("best")


def normalized(text: str = "text") -> Column:
    """The text without blanks, tabs and line breaks; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", "")


def sha256(text: Column) -> Column:
    return F.sha2(text, 256)


def holders(spark: SparkSession, marks: str, schema: StructType, state: str) -> DataFrame:
    """Stream the marks written at ``marks`` into the state kept at ``state``; its changed digests.

    With the same ``state``, later calls meet the documents of earlier ones and read only new files.
    """
    changed = scratch_path(spark)
    usual = {key: spark.conf.get(key, None) for key in STORE}
    for key, value in STORE.items():
        spark.conf.set(key, value)
    try:
        (
            spark.readStream.schema(schema).parquet(marks)
            .groupBy("digest").agg(_best(), F.count("*").alias("group_size"))
            .writeStream.outputMode("update").option("checkpointLocation", state).trigger(availableNow=True)
            .foreachBatch(lambda rows, n: rows.withColumn("batch", F.lit(n)).write.mode("overwrite").parquet(f"{changed}/{n}"))
            .start().awaitTermination()
        )
    finally:
        for key, value in usual.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)
    found = spark.read.schema("digest string, best struct<n_chars:int,order:long,doc_id:long,file:string>, group_size long, batch long")
    latest = found.option("recursiveFileLookup", True).parquet(changed)
    return latest.groupBy("digest").agg(F.max(F.struct("batch", "best", "group_size")).alias("last")).select(
        "digest", F.col("last.best.doc_id").alias("keep_id"), F.col("last.best.file").alias("keep_file"), F.col("last.group_size").alias("group_size")
    )


def deduplicate(docs: DataFrame, digest: Callable[[Column], Column] = sha256) -> DataFrame:
    """For every document the one that stays of its equal texts, where that lies, and their number.

    Columns: ``doc_id, digest, keep_id, keep_file, group_size, kept``.  Null texts count
    as empty, and equal each other.  Rows that repeat a ``doc_id`` each count and each get a row.
    ``docs`` is read from one set of files, so that ``keep_file`` can name them (empty for rows in
    memory); a table joined from several is stored first.
    """
    spark = docs.sparkSession
    texts = texts_of(docs).withColumn("norm", normalized()).withColumn("digest", digest(F.col("norm")))
    marks = scratch_path(spark)
    texts.select(
        "digest", "doc_id", F.length(F.coalesce("text", F.lit(""))).alias("n_chars"), F.input_file_name().alias("file")
    ).write.parquet(marks)
    marked = spark.read.parquet(marks)
    best = cut_lineage(holders(spark, marks, marked.schema, scratch_path(spark)))

    hits = best.where("group_size > 1").select("digest")
    mixed = cut_lineage(
        may_be_in(F.col("digest"), hits, texts)
        .groupBy("digest").agg(F.min("norm").alias("low"), F.max("norm").alias("high"))
        .where("low != high").select("digest")  # else every text between them is the same
    )
    found = marked.join(best, "digest")
    if not mixed.isEmpty():
        own = texts.join(mixed, "digest", "left_semi").select(
            "digest", "norm", "doc_id", F.length(F.coalesce("text", F.lit(""))).alias("n_chars"), F.input_file_name().alias("file")
        )
        groups = own.groupBy("digest", "norm").agg(_best(), F.count("*").alias("group_size"))
        apart = own.drop("file").join(groups, ["digest", "norm"]).select(
            "digest", "doc_id", F.col("best.doc_id").alias("keep_id"), F.col("best.file").alias("keep_file"), "group_size"
        )
        found = found.join(mixed, "digest", "left_anti").select(apart.columns).unionByName(apart)
    return found.select(
        "doc_id", "digest", "keep_id", "keep_file", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept")
    )
