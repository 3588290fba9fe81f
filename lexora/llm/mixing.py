"""Mixing sources to target weights, with DataFrame operations only.

Every source is dealt into blocks by a hash of ``doc_id``.  Its quota of words, which
may be more than it has, becomes a number of passes over all its blocks and one
pass over the first blocks of a random order.  Documents are taken whole: the last one
of a quota only if that comes nearer to it.  A splitting tree then divides the
drawn blocks among the output shards: each node puts its blocks in random order
and gives half of them to either child.  So every source's share of a child
follows the multivariate hypergeometric distribution, the quotas stay
as drawn, and no block goes to two shards.  Each shard is shuffled on its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lexora.llm.shared import unused_name
from lexora.session import cut_lineage

WORD = r"[^\x20\x09-\x0D]+"
SPOTS = 1 << 30  # hash values that blocks are cut from
BLOCKS = 1024  # of each source, at least
SHARDS = 64  # at least
SHARD_WORDS = 1 << 24  # about 100 MB of text


def _hash(seed: int, *columns) -> Column:
    return F.xxhash64(F.lit(seed), *columns)


def targets(sizes: DataFrame, weights: tuple[int, ...] = (1, 2, 3), most: int = 3) -> DataFrame:
    """``target`` words for each row of ``source`` and ``source_size``; their sum is that of the sizes.

    Sources in order (null last) take the weights in turn.  None gets more than ``most``
    times its size; what is above that goes to the others by weight.  All share one
    level of words per unit of weight, the largest that follows from filling up
    the sources in the order in which they reach their limit.
    """
    in_order = F.row_number().over(Window.orderBy(F.col("source").isNull(), "source")) - 1
    full = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").isNull(), "source")
    everything = Window.partitionBy()
    level = (
        (F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(full.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
        / F.sum("weight").over(full.rowsBetween(0, Window.unboundedFollowing))
    )
    return (
        sizes.withColumn("limit", most * F.col("source_size"))
        .withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (in_order % len(weights) + 1).cast("int")))
        .withColumn("level", level)
        .withColumn("target", F.least(F.col("limit").cast("double"), F.max("level").over(everything) * F.col("weight")))
        .select("source", "source_size", "target")
    )


def shards_for(words: int) -> int:
    """A power of two that keeps shards near ``SHARD_WORDS`` words, ``SHARDS`` at least."""
    return max(SHARDS, 1 << (words // SHARD_WORDS).bit_length())


def mix(docs: DataFrame, shards: int | None = None, seed: int = 0) -> DataFrame:
    """How often and where the mix takes every document.

    Columns: ``doc_id, source, size`` (words), ``source_size, target, taken`` and ``draws``, a list of
    (shard, words).  Documents are taken whole, so a source may miss its target by half a document.
    ``shards`` is a power of two, which follows the number of words if it is not given.  Null texts have no words; documents that are not drawn have an empty list.  Rows
    that repeat a ``doc_id`` are drawn one by one; an empty table gives an empty result.  Reruns give the same mix.
    """
    size = F.regexp_count(F.coalesce("text", F.lit("")), F.lit(WORD)).cast("long")
    measured = cut_lineage(
        docs.select("doc_id", "source", size.alias("size"), F.pmod(_hash(seed, "doc_id"), F.lit(SPOTS)).alias("spot"))
    )
    if shards is None:
        shards = shards_for(measured.agg(F.sum("size")).first()[0] or 0)
    measured = measured.withColumn("block", F.col("spot") % max(BLOCKS, 16 * shards)).drop("spot")
    blocks = measured.groupBy("source", "block").agg(F.sum("size").alias("words"))
    quotas = targets(blocks.groupBy("source").agg(F.sum("words").alias("source_size")))
    quotas = cut_lineage(quotas)

    # One row for each block and pass; about `upto` words of the block are taken.
    order = Window.partitionBy("source").orderBy(_hash(seed + 1, "block"), "block").rowsBetween(Window.unboundedPreceding, -1)
    whole = F.expr("coalesce(try_divide(target, source_size), 0)").cast("long")
    left = F.col("target") - F.col("passes") * F.col("source_size") - F.col("before")
    drawn = (
        blocks.withColumn("before", F.coalesce(F.sum("words").over(order), F.lit(0)))
        .join(quotas.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source")))
        .withColumn("passes", whole)
        .withColumn("pass", F.explode(F.sequence(F.lit(0).cast("long"), "passes")))
        .withColumn("upto", F.when(F.col("pass") < F.col("passes"), F.col("words")).otherwise(F.least("words", left)))
        .where("upto > 0")
        .select("source", "block", "pass", "words", "upto", F.lit(0).alias("shard"))
    )
    for level in range(shards.bit_length() - 1):
        node = Window.partitionBy("shard")
        place = F.row_number().over(node.orderBy(_hash(seed + 2 + level, "source", "block", "pass"), "source", "block", "pass"))
        drawn = drawn.withColumn("shard", 2 * F.col("shard") + F.when(2 * place > F.count("*").over(node), 1).otherwise(0))
    by_block = drawn.groupBy("source", "block").agg(F.collect_list(F.struct("pass", "shard", "words", "upto")).alias("passes"))

    inside = Window.partitionBy("source", "block").orderBy(_hash(seed + 1, "doc_id"), "doc_id").rowsBetween(Window.unboundedPreceding, -1)
    takes = F.expr(
        "transform(filter(array_sort(passes), p -> size > 0 and before + size / 2 <= p.upto), "
        "p -> struct(p.shard as shard, size as words))"
    )
    same = (F.col("source").eqNullSafe(F.col("_source"))) & (F.col("block") == F.col("_block"))
    found = (
        measured.withColumn("before", F.coalesce(F.sum("size").over(inside), F.lit(0)))
        .join(by_block.withColumnsRenamed({"source": "_source", "block": "_block"}), same, "left").drop("_source", "_block")
        .withColumn("draws", F.coalesce(takes, F.expr("cast(array() as array<struct<shard:int,words:bigint>>)")))
        .withColumn("taken", F.expr("aggregate(draws, 0L, (n, d) -> n + d.words)"))
    )
    named = quotas.select(F.col("source").alias("_source"), "source_size", "target")
    return found.join(named, F.col("source").eqNullSafe(F.col("_source"))).select(
        "doc_id", "source", "size", "source_size", "target", "taken", "draws"
    )


def take(docs: DataFrame, mixed: DataFrame, seed: int = 0) -> DataFrame:
    """The rows of ``docs`` as ``mixed`` draws them, shard after shard, each in random order.

    A document drawn twice gives two rows.  Rows that share a ``doc_id`` are all taken alike, by
    those draws of theirs that sort last.
    """
    name, draw = unused_name("_id", docs), unused_name("_draw", docs)
    draws = mixed.groupBy(F.col("doc_id").alias(name)).agg(F.max("draws").alias("draws"))
    rows = docs.join(draws.select(name, F.explode("draws").alias(draw)), F.col("doc_id").eqNullSafe(F.col(name)))
    return (
        rows.repartition(F.col(f"{draw}.shard"))
        .sortWithinPartitions(F.col(f"{draw}.shard"), F.xxhash64(F.lit(seed), "doc_id", draw))
        .select(*docs.columns)
    )
