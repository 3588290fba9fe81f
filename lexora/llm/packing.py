"""Best-fit packing of tokenized documents into sequences of a fixed length.

Documents longer than a sequence are cut; every other one stays whole.  Pieces
and the gaps at the ends of open sequences are both kept sorted by size.  In
each round a sweep over the two orders gives every waiting piece, longest
first, the smallest gap that can hold it.  Where more pieces want gaps of one
size than there are, the first in rank get them and the others go on to the next
larger size.  Then all gaps are updated at once and the next round begins.

A sweep moves whole runs of equal sizes, since pieces of one length differ only in
rank.  There are at most ``size`` lengths, so the runs stay few however
many documents there are.  Counting, ranking and placing the pieces is Spark's
part, and no task sees all pieces of a length.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lexora.llm.shared import map_rows, texts_of
from lexora.llm.tokens import SIZE, encoder, tokenizer_file
from lexora.session import cut_lineage

PIECES = (
    "doc_id long, piece int, start long, length long, ids_crc32 long, ids binary, part int, place long"
)
PLACES = "length long, first long, last long, first_sequence long, offset long"


def cut(docs: DataFrame, size: int = 2048, end_id: int = 0, tokenizer: str | None = None, keep_ids: bool = False) -> DataFrame:
    """Tokenize whole texts, end each with ``end_id`` and cut longer ones every ``size`` tokens.

    A null text counts as empty: its only token is ``end_id``.  ``part`` and ``place``
    number the pieces of each length within the task that made them.
    """
    shared = tokenizer_file(docs.sparkSession, tokenizer)

    def start():
        words, part, seen = encoder(shared), TaskContext.get().partitionId(), Counter()

        def step(doc_id: int, text: str | None) -> Iterator[tuple]:
            ids = words.encode(text) + end_id.to_bytes(SIZE, "little")
            for piece, begin in enumerate(range(0, len(ids), size * SIZE)):
                own = ids[begin : begin + size * SIZE]
                n = len(own) // SIZE
                yield doc_id, piece, begin // SIZE, n, zlib.crc32(own), own if keep_ids else None, part, seen[n]
                seen[n] += 1

        return step

    return map_rows(texts_of(docs), start, PIECES)


def sweep(waiting: dict[int, tuple[int, int]], gaps: list[tuple[int, int, int]], size: int) -> tuple[list, list]:
    """One round.  ``waiting``: by length, the first rank and number of pieces, updated in place.

    ``gaps``: (room, first sequence, number of sequences).  Returns the placements as
    (length, first rank, last rank, first sequence, offset) and the new gaps.
    """
    placed, left, fitting = [], [], []
    gaps = sorted(gaps)
    for length in sorted(waiting, reverse=True):
        while gaps and gaps[-1][0] >= length:
            fitting.append(gaps.pop())  # the last one has the least room
        rank, n = waiting[length]
        while n and fitting:
            room, sequence, there = fitting.pop()
            taken = min(n, there)
            placed.append((length, rank, rank + taken - 1, sequence, size - room))
            if room > length:
                left.append((room - length, sequence, taken))
            if there > taken:
                fitting.append((room, sequence + taken, there - taken))
            rank, n = rank + taken, n - taken
        waiting[length] = rank, n
        if not n:
            del waiting[length]
    return placed, left + fitting + gaps


def plan(lengths: dict[int, int], size: int = 2048) -> list[tuple[int, int, int, int, int]]:
    """Places for ``lengths[n]`` pieces of each length n, as ``sweep`` returns them."""
    waiting = {length: (0, n) for length, n in lengths.items()}
    places, gaps, opened = [], [], 0
    while waiting:
        placed, gaps = sweep(waiting, gaps, size)
        places += placed
        if not placed:
            # Pieces over half a sequence never share one; all tokens together need so many at least.
            long = sum(n for length, (_, n) in waiting.items() if 2 * length > size)
            new = max(long, -(-sum(length * n for length, (_, n) in waiting.items()) // size))
            gaps.append((size, opened, new))
            opened += new
    return places


def pack(pieces: DataFrame, size: int = 2048) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces from ``cut``; sequences have no gap before their end.

    Equal pieces and repeated rows are packed one by one; an empty table gives an empty result.
    """
    pieces = cut_lineage(pieces)
    spark = pieces.sparkSession
    by_part = pieces.groupBy("length", "part").agg(F.count("*").alias("n"))
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = cut_lineage(by_part.withColumn("before", F.coalesce(F.sum("n").over(before), F.lit(0))))
    lengths = {r.length: r.n for r in parts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    places = spark.createDataFrame(plan(lengths, size), PLACES)
    rank = F.col("before") + F.col("place")
    return (
        pieces.join(parts.drop("n"), ["length", "part"])
        .join(F.broadcast(places), "length")  # a few runs for each of at most `size` lengths
        .where(rank.between(F.col("first"), F.col("last")))
        .withColumn("sequence_id", F.col("first_sequence") + rank - F.col("first"))
        .select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset", "ids")
    )


def sequences(packed: DataFrame) -> DataFrame:
    """The token ids of every sequence, from pieces that were cut with ``keep_ids``."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return packed.groupBy("sequence_id").agg(
        F.aggregate(parts, F.lit(b""), lambda done, part: F.concat(done, part["ids"])).alias("ids")
    )
