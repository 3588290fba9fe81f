"""Line deduplication across documents with two Bloom filters.

The first filter holds the lines seen once, the second those seen again.  Each
task marks bits for its own documents, and the marks are merged by part of the
filter: a bit is in the second one once two documents set it.  Only lines
whose bits are all in the second filter may repeat; of those alone digests are
shuffled, to count their documents exactly and to choose the one that keeps them.

The filters have a fixed size.  The more lines they hold, the more
lines pass as suspected; the result is exact all the same.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexora.llm.shared import map_rows, texts_of
from lexora.session import cut_lineage

BLANKS = " \t\n\x0b\x0c\r"
BLANK_BYTES = BLANKS.encode()
BITS = 1 << 27  # of each filter: 16 MB
PART_BITS = 1 << 20


def keys(text: str | None, least: int) -> list[bytes | None]:
    """A digest for each line of at least ``least`` characters; None for shorter ones.

    Lines are compared without the blanks at their ends and with A-Z in lower case.
    """
    lines = (line.strip(BLANKS) for line in (text or "").split("\n"))
    return [xxhash.xxh3_128_digest(x.encode().lower()) if len(x) >= least else None for x in lines]


def _spots(digests) -> np.ndarray:
    """Two bits of the filter for each 16-byte digest."""
    return np.frombuffer(b"".join(digests), "<u8") & np.uint64(BITS - 1)


def repeated_filter(texts: DataFrame, least: int) -> np.ndarray:
    """The second filter, as packed bits: those that at least two documents set."""

    def start():
        held: list[np.ndarray] = []

        def step(*row) -> Iterator[tuple]:
            if row:
                held.append(np.unique(_spots(set(keys(*row, least)) - {None})).astype(np.uint32))
            if held and (not row or len(held) >= 10_000):
                spots, times = np.unique(np.concatenate(held), return_counts=True)
                held.clear()
                for part in np.unique(spots // PART_BITS).tolist():
                    a, b = np.searchsorted(spots, (part * PART_BITS, (part + 1) * PART_BITS))
                    yield part, spots[a:b].tobytes(), spots[a:b][times[a:b] > 1].tobytes()

        return step

    def merge():
        state = {"part": None}

        def whole() -> list[tuple]:
            return [] if state["part"] is None else [(state["part"], np.packbits(state["twice"]).tobytes())]

        def step(*row) -> list[tuple]:
            if not row:
                return whole()
            part, once, twice = row[0], *(np.frombuffer(x, np.uint32) % PART_BITS for x in row[1:])
            done = []
            if part != state["part"]:
                done = whole()
                state.update(part=part, once=np.zeros(PART_BITS, bool), twice=np.zeros(PART_BITS, bool))
            state["twice"][once[state["once"][once]]] = True
            state["twice"][twice] = True
            state["once"][once] = True
            return done

        return step

    marks = map_rows(texts.select("text"), start, "part int, once binary, twice binary", at_end=True)
    parts = marks.repartition("part").sortWithinPartitions("part")
    bits = np.zeros(BITS // 8, np.uint8)
    for part, own in map_rows(parts, merge, "part int, bits binary", at_end=True).collect():  # 16 MB at most
        bits[part * PART_BITS // 8 : (part + 1) * PART_BITS // 8] = np.frombuffer(own, np.uint8)
    return bits


def deduplicate_lines(docs: DataFrame, least_chars: int = 20, least_docs: int = 3) -> DataFrame:
    """``doc_id``, ``text`` without repeated lines, ``n_lines`` before and ``n_dropped``.

    A line of at least ``least_chars`` characters that ``least_docs`` documents hold stays only in
    the one with the largest ``doc_id``.  Null texts count as one empty line.  Rows that
    repeat a ``doc_id`` count as further documents and are treated alike.
    """
    texts = texts_of(docs)
    spark = docs.sparkSession
    twice = spark.sparkContext.broadcast(repeated_filter(texts, least_chars))

    def suspects():
        bits = twice.value

        def step(doc_id: int, text: str | None) -> Iterator[tuple]:
            own = list(set(keys(text, least_chars)) - {None})
            spots = _spots(own)
            there = (bits[spots >> np.uint64(3)] >> (7 - (spots & np.uint64(7)).astype(np.uint8))) & 1
            return ((own[k], doc_id) for k in np.flatnonzero(there.reshape(-1, 2).all(axis=1)).tolist())

        return step

    seen = cut_lineage(map_rows(texts, suspects, "line binary, doc_id long"))
    repeated = seen.groupBy("line").agg(F.count("*").alias("n"), F.max("doc_id").alias("keeper")).where(F.col("n") >= least_docs)
    drops = (
        seen.join(repeated, "line").where(~F.col("doc_id").eqNullSafe(F.col("keeper")))
        .groupBy("doc_id").agg(F.collect_set("line").alias("lines"))  # no more than the document has
    )

    def step(doc_id: int, text: str | None, lines: list[bytes] | None) -> list[tuple]:
        every = (text or "").split("\n")
        gone = set(lines or ())
        left = [x for x, key in zip(every, keys(text, least_chars)) if key not in gone] if gone else every
        return [(doc_id, "\n".join(left), len(every), len(every) - len(left))]

    chosen = texts.join(drops.withColumnRenamed("doc_id", "_id"), F.col("doc_id").eqNullSafe(F.col("_id")), "left").drop("_id")
    return map_rows(chosen, lambda: step, "doc_id long, text string, n_lines long, n_dropped long")
