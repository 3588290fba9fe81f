"""What the change feed says about the past: entity histories and the activity of owners."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lexora.operators.changes import catalog_entities, valid_changes
from lexora.session import cut_lineage
from lexora.sources.catalog import Catalog

KEY = ["entity_type", "entity_id"]
STATE = ["name", "description", "parent_id", "owner_id"]
SLICE = 4096  # versions of one entity that are ordered together


def catalog_history(cat: Catalog, changes: DataFrame) -> DataFrame:
    """Every state of every schema, table and column with the time from and until which it held.

    States are the clean catalog row, then the valid changes by version.  A change that repeats the
    state before it starts none.  Late and repeated deliveries make no difference.

    An entity with a large share of the feed is not ordered in one task: its versions are cut
    into ranges, each range is ordered alone, and its first row is compared with the last one of the ranges before.
    """
    start = catalog_entities(cat).withColumnRenamed("created_at", "valid_from").withColumn("change_id", F.lit(None).cast("bigint"))
    columns = [*KEY, "version", "change_id", "valid_from", *STATE]
    feed = valid_changes(changes).withColumnRenamed("changed_at", "valid_from")
    rows = start.select(*columns).unionByName(feed.select(*columns))
    rows = rows.withColumn("part", F.coalesce(F.floor(F.col("version") / SLICE), F.lit(-(1 << 62))))
    order = F.struct("version", "change_id")  # nulls first

    state = F.struct(*STATE)
    rows = cut_lineage(rows)
    inside = Window.partitionBy(*KEY, "part").orderBy("version", "change_id")
    parts = Window.partitionBy(*KEY).orderBy("part")
    ends = rows.groupBy(*KEY, "part").agg(F.max_by(F.struct(state.alias("state")), order).alias("last"))
    before = cut_lineage(ends.select(*KEY, "part", F.lag("last").over(parts).alias("before")))
    previous = F.coalesce(F.lag(F.struct(state.alias("state"))).over(inside), F.col("before"))
    new = (
        rows.join(before, [*KEY, "part"]).withColumn("previous", previous)
        .where(F.col("previous").isNull() | ~F.col("previous.state").eqNullSafe(state))
    )
    new = cut_lineage(new.select(*columns, "part"))

    counted = new.groupBy(*KEY, "part").agg(F.count("*").alias("n"), F.min_by(F.struct("valid_from"), order).alias("first"))
    around = cut_lineage(counted.select(
        *KEY, "part", F.coalesce(F.sum("n").over(parts.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("earlier"),
        F.lead("first").over(parts).alias("after"),
    ))
    until = F.coalesce(F.lead(F.struct("valid_from")).over(inside), F.col("after"))["valid_from"]
    return new.join(around, [*KEY, "part"]).select(
        *KEY, (F.col("earlier") + F.row_number().over(inside)).cast("int").alias("state"), "version", "valid_from",
        until.alias("valid_to"), *STATE,
    )


def owner_activity(cat: Catalog, changes: DataFrame) -> DataFrame:
    """Tables and columns that the feed touched, for each owner and day.

    A changed column counts for the owner that its table had at that time: the one named by the table's
    latest version among its changes up to then, or else by the clean catalog.
    """
    feed = cut_lineage(valid_changes(changes).where("entity_type != 'schema'"))
    tables = feed.where("entity_type = 'table'")
    known = tables.select(
        F.col("entity_id").alias("table_id"), F.col("changed_at").alias("at"), F.struct("version", "change_id", "owner_id").alias("owner")
    )
    asked = feed.where("entity_type = 'column'").select(F.col("parent_id").alias("table_id"), F.col("changed_at").alias("at")).distinct()
    # Owners as of each time: a running maximum by version over both kinds of rows in order of time.
    none = F.lit(None).cast(known.schema["owner"].dataType)
    times = known.groupBy("table_id", "at").agg(F.max("owner").alias("owner")).unionByName(asked.withColumn("owner", none))
    times = times.groupBy("table_id", "at").agg(F.max("owner").alias("owner"))
    day = F.to_date("at")
    so_far = Window.partitionBy("table_id", "day").orderBy("at")
    by_day = times.groupBy("table_id", day.alias("day")).agg(F.max("owner").alias("owner"))
    earlier = Window.partitionBy("table_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    before = cut_lineage(by_day.select("table_id", "day", F.max("owner").over(earlier).alias("before")))
    then = cut_lineage(
        times.withColumn("day", day).join(before, ["table_id", "day"])
        .select("table_id", "at", F.greatest(F.max("owner").over(so_far), "before").alias("owner"))
    )
    clean = cat.tables.select(F.col("id").alias("table_id"), F.col("owner_id").alias("first_owner"))
    columns = (
        feed.where("entity_type = 'column'").drop("owner_id", "table_id").withColumnsRenamed({"parent_id": "table_id", "changed_at": "at"})
        .join(then, ["table_id", "at"]).join(clean, "table_id", "left")
        .withColumn("owner_id", F.when(F.col("owner").isNull(), F.col("first_owner")).otherwise(F.col("owner.owner_id")))
    )
    touched = tables.withColumnRenamed("changed_at", "at").select(*KEY, "at", "owner_id").unionByName(columns.select(*KEY, "at", "owner_id"))
    # First by entity, so that no owner's changes meet in one task.
    by_entity = touched.groupBy("owner_id", F.to_date("at").alias("day"), *KEY).agg(F.count("*").alias("n"))
    owners = cat.owners.select(F.col("id").alias("owner_id"), F.col("name").alias("owner_name"))
    return by_entity.groupBy("owner_id", "day").agg(
        F.count_if(F.col("entity_type") == "table").alias("tables_changed"),
        F.count_if(F.col("entity_type") == "column").alias("columns_changed"), F.sum("n").alias("changes"),
    ).join(owners, "owner_id").select("owner_id", "day", "owner_name", "tables_changed", "columns_changed", "changes")
