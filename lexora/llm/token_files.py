"""Token-id files: patched frame-of-reference blocks.

A file is a Parquet table, so that it can lie in any store Spark writes to.  Each
row is a chunk of whole documents in ``doc_id`` order: ``shard`` and ``chunk``
order the rows, ``doc_ids`` and ``lengths`` name the documents, and ``data`` holds their ids:

    3 x u32            number of ids, of blocks, of exceptions
    blocks x u32       least id of each block
    blocks x u32       byte at which each block starts in the packed part
    blocks x u8        bits of each packed number
    exceptions x u32   their positions in the chunk
    exceptions x u32   their numbers in full
    packed part        the low bits of id - least id, 256 numbers a block

All numbers are little-endian.  A block's width is what ``SHARE`` of its numbers
need; the few larger ones are exceptions, so that they don't widen the block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lexora.llm.shared import map_rows, texts_of
from lexora.llm.tokens import SIZE, encoder, tokenizer_file

BLOCK = 256
SHARE = 0.9
CHUNK = 1 << 16  # ids after which a chunk ends, at the end of a document
AT_ONCE = 1024  # blocks packed at once
FILE = "shard int, chunk int, doc_ids array<long>, lengths array<long>, data binary"


def _pack(numbers: np.ndarray, width: int) -> np.ndarray:
    bits = np.unpackbits(numbers.astype(">u4").view(np.uint8).reshape(len(numbers), BLOCK, SIZE), axis=2)
    return np.packbits(bits[:, :, 32 - width :].reshape(len(numbers), BLOCK * width), axis=1)


def _unpack(packed: np.ndarray, width: int) -> np.ndarray:
    bits = np.zeros((len(packed), BLOCK, 32), np.uint8)
    bits[:, :, 32 - width :] = np.unpackbits(packed, axis=1).reshape(len(packed), BLOCK, width)
    return np.packbits(bits, axis=2).view(">u4").reshape(len(packed), BLOCK).astype("<u4")


def _groups(widths: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Blocks of the same width, a bounded number at once; width 0 has nothing packed."""
    for width in np.unique(widths[widths > 0]).tolist():
        same = np.flatnonzero(widths == width)
        for k in range(0, len(same), AT_ONCE):
            yield width, same[k : k + AT_ONCE]


def encode(ids: np.ndarray) -> bytes:
    """Unsigned 32-bit ids in the format above; ``decode`` gives them back."""
    ids = np.asarray(ids, "<u4")
    n = -(-len(ids) // BLOCK)
    blocks = np.pad(ids, (0, n * BLOCK - len(ids)), "edge").reshape(n, BLOCK) if n else ids.reshape(0, BLOCK)
    least = blocks.min(axis=1)
    numbers = blocks - least[:, None]
    place = int(SHARE * (BLOCK - 1))
    usual = np.partition(numbers, place, axis=1)[:, place]
    widths = np.frexp(usual.astype(float))[1].astype(np.uint8)  # bits of each
    above = np.flatnonzero(numbers >> np.minimum(widths, 31)[:, None] & -(widths < 32)[:, None].astype(np.uint32))
    sizes = widths.astype(np.int64) * (BLOCK // 8)
    starts = np.cumsum(sizes) - sizes
    packed = np.zeros(int(sizes.sum()), np.uint8)
    for width, some in _groups(widths):
        packed[starts[some][:, None] + np.arange(BLOCK // 8 * width)] = _pack(numbers[some], width)
    head = np.array([len(ids), n, len(above)], "<u4")
    parts = head, least, starts.astype("<u4"), widths, above.astype("<u4"), numbers.ravel()[above], packed
    return b"".join(p.tobytes() for p in parts)


def decode(data: bytes) -> np.ndarray:
    """The ids of one chunk."""
    count, n, more = np.frombuffer(data, "<u4", 3).tolist()
    least = np.frombuffer(data, "<u4", n, 12)
    starts = np.frombuffer(data, "<u4", n, 12 + 4 * n).astype(np.int64)
    widths = np.frombuffer(data, np.uint8, n, 12 + 8 * n)
    at = 12 + 9 * n
    above, full = (np.frombuffer(data, "<u4", more, at + 4 * more * k) for k in (0, 1))
    packed = np.frombuffer(data, np.uint8, offset=at + 8 * more) if len(data) > at + 8 * more else least[:0]
    numbers = np.zeros((n, BLOCK), "<u4")
    for width, some in _groups(widths):
        numbers[some] = _unpack(packed[starts[some][:, None] + np.arange(BLOCK // 8 * width)], width)
    numbers.reshape(-1)[above] = full
    return (numbers + least[:, None]).ravel()[:count]


def write(docs: DataFrame, path: str, end_id: int = 2, tokenizer: str | None = None) -> None:
    """Tokenize whole texts, end each with ``end_id`` and write them in ascending ``doc_id`` order.

    A null text counts as empty.  Rows with the same ``doc_id`` are written one after
    another in text order.  An empty table gives an empty file.
    """
    shared = tokenizer_file(docs.sparkSession, tokenizer)
    end = end_id.to_bytes(SIZE, "little")

    def start():
        words, shard = encoder(shared), TaskContext.get().partitionId()
        held: list[tuple[int, bytes]] = []
        done = {"chunks": 0, "bytes": 0}

        def chunk() -> tuple:
            ids = np.frombuffer(b"".join(x for _, x in held), "<u4")
            row = shard, done["chunks"], [d for d, _ in held], [len(x) // SIZE for _, x in held], encode(ids)
            held.clear()
            done.update(chunks=done["chunks"] + 1, bytes=0)
            return row

        def step(*row) -> Iterator[tuple]:
            if row:
                held.append((row[0], words.encode(row[1]) + end))
                done["bytes"] += len(held[-1][1])
            if done["bytes"] >= CHUNK * SIZE or held and not row:
                yield chunk()

        return step

    ordered = texts_of(docs).repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    map_rows(ordered, start, FILE, at_end=True).write.parquet(path)


def read(spark: SparkSession, path: str, of_ids, schema: str) -> DataFrame:
    """``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and what ``of_ids`` gives.

    ``of_ids`` turns a document's ids, as bytes, into one value of the type ``schema`` states.
    """
    chunks = spark.read.schema(FILE).parquet(path)
    sizes = chunks.select("shard", "chunk", F.aggregate("lengths", F.lit(0).cast("long"), lambda a, b: a + b).alias("n"))
    shards = sizes.groupBy("shard").agg(F.sum("n").alias("n"))
    earlier = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)  # a row for each written shard
    inside = Window.partitionBy("shard").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    shards = shards.select("shard", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("earlier"))
    starts = sizes.join(shards, "shard").select(
        "shard", "chunk", (F.col("earlier") + F.coalesce(F.sum("n").over(inside), F.lit(0))).alias("start")
    )

    def start():
        def step(shard, number, doc_ids: list[int], lengths: list[int], data: bytes) -> Iterator[tuple]:
            ids, at = decode(data), 0
            for doc_id, n in zip(doc_ids, lengths):
                yield shard, number, doc_id, at, n, of_ids(ids[at : at + n].tobytes())
                at += n

        return step

    found = map_rows(chunks, start, f"shard int, chunk int, doc_id long, inside long, n_tokens long, {schema}")
    return found.join(starts, ["shard", "chunk"]).select(
        "doc_id", (F.col("start") + F.col("inside")).alias("start"), "n_tokens", found.columns[-1]
    )
