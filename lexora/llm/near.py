"""Similarity join of documents by the Jaccard similarity of their word n-grams.

Candidates come from a MinHash LSH forest.  Every distinct set of n-grams has one
signature for each tree, and documents with a common prefix of it in any tree
are candidates.  The prefixes are the longest ones at which any pair that is just
similar enough becomes a candidate with the target chance.

Links are then verified on the full sets, without listing pairs.  Candidates that hang
together form a group, and a large group is dealt into parts, so that a task
compares two parts and returns counts.  Equal sets take part once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexora.llm.components import components
from lexora.llm.shared import map_rows, may_be_in, texts_of
from lexora.session import cut_lineage

TREES, DEPTH = 16, 6  # signatures and numbers in each
TARGET = 0.995  # least chance to find a link
PART_DOCS, PART_GRAMS = 2048, 2_000_000  # of a group that a task holds twice
COLUMNS = 2048  # n-grams counted at once
AT_ONCE = 4096

_draw = np.random.default_rng(7)
FLIPS = _draw.integers(0, 1 << 32, TREES * DEPTH, np.uint32)
FACTORS = _draw.integers(0, 1 << 31, TREES * DEPTH, np.uint32) * np.uint32(2) + np.uint32(1)


def grams_of(text: str | None, n: int = 5) -> np.ndarray:
    """Hashes of the distinct runs of ``n`` lower-cased words; a shorter text is one run, an empty one none."""
    words = (text or "").lower().split()
    if not words:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    n = min(n, len(words))
    runs = np.zeros(len(words) - n + 1, np.uint64)
    for k in range(n):
        runs = (runs ^ hashes[k : k + len(runs)]) * np.uint64(0x9E3779B97F4A7C15)
        runs ^= runs >> np.uint64(29)
    return np.unique(runs)


def signature(grams: np.ndarray) -> bytes:
    """The least hash of the set under each of the forest's functions, big-endian, tree after tree."""
    least = np.full(TREES * DEPTH, 0xFFFFFFFF, np.uint32)
    short = (grams >> np.uint64(32)).astype(np.uint32)
    for k in range(0, len(short), AT_ONCE):
        hashed = (short[k : k + AT_ONCE, None] ^ FLIPS) * FACTORS
        least = np.minimum(least, (hashed ^ hashed >> np.uint32(15)).min(axis=0))
    return least.astype(">u4").tobytes()


def recall(similarity: float, depth: int) -> float:
    """Chance that two sets share a prefix of this depth in some tree."""
    return 1 - (1 - similarity**depth) ** TREES


def depth_for(least: float) -> int:
    """The longest prefix that finds each link with the target chance; one number if none does."""
    return next((d for d in range(DEPTH, 1, -1) if recall(least, d) >= TARGET), 1)


def candidates(classes: DataFrame, depth: int) -> DataFrame:
    """Links of each class (``id``, ``signature``) to the first one with the same prefix, tree by tree."""
    prefixes = F.array(*(F.xxhash64(F.lit(t), F.substring("signature", 4 * DEPTH * t + 1, 4 * depth)) for t in range(TREES)))
    leaves = classes.select("id", F.explode(prefixes).alias("prefix"))
    firsts = leaves.groupBy("prefix").agg(F.min("id").alias("first"), F.count("*").alias("n")).where("n > 1")
    return leaves.join(firsts, "prefix").where("id != first").select(F.col("id").alias("a"), F.col("first").alias("b"))


def compare(sets: list[np.ndarray], copies: np.ndarray, second: np.ndarray, across: bool, least: float) -> tuple:
    """For each set: its linked documents and its smallest linked index.

    ``across``: only pairs with one set in the second part count.
    """
    n = len(sets)
    sizes = np.array([len(s) for s in sets], np.float32)
    owner = np.repeat(np.arange(n), sizes.astype(np.int64))
    _, place, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = times > 1  # others can't be common to two sets
    column = np.cumsum(shared) - 1
    use = shared[place]
    place, owner = column[place[use]], owner[use]
    order = np.argsort(place, kind="stable")
    place, owner = place[order], owner[order]
    common = np.zeros((n, n), np.float32)
    for k in range(0, int(shared.sum()), COLUMNS):
        a, b = np.searchsorted(place, (k, k + COLUMNS))
        there = np.zeros((n, min(COLUMNS, int(shared.sum()) - k)), np.float32)
        there[owner[a:b], place[a:b] - k] = 1
        common += there @ there.T
    common /= sizes[:, None] + sizes - common  # now the similarity
    linked = common >= least - 1e-6
    np.fill_diagonal(linked, False)
    if across:
        linked &= second[:, None] != second
    links = linked @ copies.astype(np.float32)
    rows, columns = np.nonzero(linked)
    root = np.arange(n)
    while True:
        now = root.copy()
        np.minimum.at(now, rows, root[columns])
        now = now[now]
        if (now == root).all():
            return links, root
        root = now


def verified(docs: DataFrame, classes: DataFrame, groups: DataFrame, least: float) -> DataFrame:
    """``id, links, root`` for each candidate and task that compared it."""
    members = groups.join(classes.select("id", "n_grams", "copies"), "id")
    parts = F.greatest(F.ceil(F.count("*") / PART_DOCS), F.ceil(F.sum("n_grams") / PART_GRAMS)).cast("int")
    sizes = members.groupBy("root").agg(parts.alias("parts"))
    members = cut_lineage(members.join(sizes, "root").withColumnRenamed("root", "group"))
    texts = may_be_in(F.col("doc_id"), members.select("id"), texts_of(docs)).join(members, F.col("doc_id") == F.col("id"))
    found = map_rows(
        texts.dropDuplicates(["id"]).select("id", "copies", "group", "parts", "text"),
        lambda: lambda i, copies, group, parts, text: [(i, copies, group, parts, grams_of(text).tobytes())],
        "id long, copies long, group long, parts int, grams binary",
    )
    own = F.pmod(F.xxhash64("id"), F.col("parts")).cast("int")
    tasks = found.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).select(
        "group", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "own", "id", "copies", "grams"
    )

    def start():
        held: list[tuple] = []

        def step(*row) -> Iterator[tuple]:
            if held and (not row or row[:3] != held[0][:3]):
                ids = [x[4] for x in held]
                if len(held) > 1:
                    second = np.array([x[3] for x in held])
                    copies = np.array([x[5] for x in held])
                    sets = [np.frombuffer(x[6], np.uint64) for x in held]
                    links, root = compare(sets, copies, second, held[0][1] != held[0][2], least)
                    for k in np.flatnonzero(links).tolist():
                        yield ids[k], int(links[k]), ids[root[k]]
                held.clear()
            if row:
                held.append(row)

        return step

    dealt = tasks.repartition("group", "low", "high").sortWithinPartitions("group", "low", "high", "id")
    return map_rows(dealt, start, "id long, links long, root long", at_end=True)


def similar(docs: DataFrame, least: float = 0.8) -> DataFrame:
    """For every document its class and its number of links to others with a similarity of ``least`` or more.

    Columns: ``doc_id, class_id, n_links``.  A class holds the documents that links connect, and its
    id is the smallest ``doc_id``.  Documents with equal sets of n-grams are linked.  Texts
    without a word, null ones included, have no links.  Rows that repeat a ``doc_id`` count as copies.
    A row without ``doc_id`` is in the class of its equal sets; if none of these has one, its
    class id is null and only they are its links.
    """

    def sketch(doc_id: int, text: str | None) -> list[tuple]:
        grams = grams_of(text)
        return [(doc_id, xxhash.xxh3_128_digest(grams.tobytes()) if len(grams) else None, len(grams), signature(grams) if len(grams) else None)]

    sketches = cut_lineage(map_rows(texts_of(docs), lambda: sketch, "doc_id long, same binary, n_grams int, signature binary"))
    classes = cut_lineage(
        sketches.where("same is not null").groupBy("same")
        .agg(F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "n_grams", "signature")).alias("x"), F.count("*").alias("copies"))
        .select("same", F.col("x.doc_id").alias("id"), "x.n_grams", "x.signature", "copies")
    )
    groups = components(candidates(classes, depth_for(least)))
    links = cut_lineage(verified(docs, classes, groups, least))
    roots = components(links.select(F.col("id").alias("a"), F.col("root").alias("b")))
    counts = links.groupBy("id").agg(F.sum("links").alias("links"))
    named = classes.select("same", "id", "copies").join(counts, "id", "left").join(roots, "id", "left")
    return sketches.select("doc_id", "same").join(named, "same", "left").select(
        "doc_id",
        F.coalesce("root", "id", "doc_id").alias("class_id"),
        F.coalesce(F.col("links"), F.lit(0)).alias("n_links") + F.coalesce(F.col("copies") - 1, F.lit(0)),
    ).toDF("doc_id", "class_id", "n_links")
