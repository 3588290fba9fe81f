"""Helpers that several operators use: per-text Python steps and key filters of fixed size."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Texts handled at once by a Python worker.
SLICE = 256
FILTER_BITS = 1 << 27
BITMAP_BITS = 32_768


def texts_of(docs: DataFrame, *more: str) -> DataFrame:
    """``doc_id``, ``text`` and the named columns alone, so that no other column can clash."""
    return docs.select("doc_id", "text", *more)


def unused_name(name: str, *frames: DataFrame) -> str:
    """``name``, with underscores after it until no column of the frames is called so."""
    taken = {column.lower() for frame in frames for column in frame.columns}
    while name.lower() in taken:
        name += "_"
    return name


def map_rows(
    rows: DataFrame, start: Callable[[], Callable[..., Iterable[tuple]]], schema: str, at_end: bool = False
) -> DataFrame:
    """Turn each row into the tuples that a Python function gives for its values.

    ``start`` runs once in each task and returns that function.  With ``at_end``
    the function is called once more, without values, after the last row.
    """
    names = rows.columns
    fields = to_arrow_schema(StructType.fromDDL(schema))

    def packed(found: list[tuple]) -> pa.RecordBatch:
        columns = zip(*found) if found else [[] for _ in fields]
        return pa.RecordBatch.from_arrays(
            [pa.array(c, f.type) for c, f in zip(columns, fields, strict=True)], schema=fields
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        step = start()
        for batch in batches:
            for k in range(0, batch.num_rows, SLICE):
                part = batch.slice(k, SLICE)
                values = zip(*(part.column(n).to_pylist() for n in names))
                yield packed([out for row in values for out in step(*row)])
        if at_end:
            yield packed(list(step()))

    return rows.mapInArrow(run, schema)


def may_be_in(key: Column, wanted: DataFrame, rows: DataFrame) -> DataFrame:
    """The rows whose ``key`` may be among those of the one-column table ``wanted``.

    A bitmap of hashed keys, 16 MB at most whatever the number of keys, goes to
    every task, so most other rows are left out before anything is shuffled.
    All rows with a wanted key stay; an exact join follows.
    """
    spot = F.pmod(F.xxhash64(F.col(wanted.columns[0])), F.lit(FILTER_BITS))
    maps = (
        wanted.select(spot.alias("_spot"))
        .groupBy(F.expr(f"_spot div {BITMAP_BITS}").alias("_map"))
        .agg(F.expr(f"bitmap_construct_agg(_spot % {BITMAP_BITS})").alias("_bits"))
    )
    hashed = rows.withColumn("_spot", F.pmod(F.xxhash64(key), F.lit(FILTER_BITS)))
    byte = f"cast(conv(hex(substring(_bits, cast(_spot % {BITMAP_BITS} div 8 as int) + 1, 1)), 16, 10) as int)"
    return (
        hashed.join(F.broadcast(maps), F.expr(f"_spot div {BITMAP_BITS}") == F.col("_map"))
        .where(F.expr(f"getbit({byte}, cast(_spot % 8 as int)) = 1"))
        .drop("_spot", "_map", "_bits")
    )
