"""Ordering, positions and pages without a single-partition window.

``with_positions`` numbers rows 1..n in a total order across all partitions: the
rows are sorted and stored once, and per-partition counts of that stored
table (one row each) become offsets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lexora.session import cut_lineage


def with_positions(df: DataFrame, order: list[Column], out: str = "position") -> DataFrame:
    """Add a 1-based position in ``order`` (which must be a total order).

    Counts and numbers come from the same stored rows, because a second sort may
    split them into other partitions.
    """
    tagged = cut_lineage(
        df.orderBy(*order)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_mid", F.monotonically_increasing_id())
    )
    counts = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first"))
    offsets = counts.withColumn(
        "_offset",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ),
    ).select("_pid", "_offset", "_first")
    return (
        tagged.join(F.broadcast(offsets), "_pid")
        .withColumn(out, (F.col("_offset") + F.col("_mid") - F.col("_first") + 1).cast("bigint"))
        .drop("_pid", "_mid", "_offset", "_first")
    )


def top_k_positions(df: DataFrame, order: list[Column], k: int, out: str = "position") -> DataFrame:
    """The first ``k`` rows in ``order`` with positions 1..k (bounded by k)."""
    top = df.orderBy(*order).limit(k)
    return top.withColumn(out, F.row_number().over(Window.orderBy(*order)).cast("bigint"))


def page(df: DataFrame, order: list[Column], page_no: int, page_size: int, out: str = "position") -> DataFrame:
    """Rows at positions (page-1)*size+1 .. page*size."""
    before = (page_no - 1) * page_size
    rows = df.orderBy(*order).offset(before).limit(page_size)
    place = F.row_number().over(Window.orderBy(*order)).cast("bigint")  # over one page
    return rows.withColumn(out, place + before)


def attach_count(df: DataFrame, counted: DataFrame, out: str = "total_count") -> DataFrame:
    """Attach the row count of ``counted`` to every row of ``df`` as a scalar subquery.

    The count is a partial aggregation; no window over all rows is needed.
    """
    total = counted.agg(F.count(F.lit(1)).cast("bigint"))
    return df.withColumn(out, total.scalar())
