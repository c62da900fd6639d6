"""Sharding through fixed virtual slots.

Every record hashes into one of ``SLOTS`` virtual slots, for good. A small map
says which shard holds each slot. It is dealt from the bytes measured per slot
and stored with a version number; when data or the number of shards change,
``rebalance`` edits the last version and moves only the slots it has to.

Rows without a key or text are ordinary records. Repeated rows share a slot.
An empty table gives an empty result and a map of evenly dealt slots. Columns
beyond those named in a call are carried along untouched.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SLOTS = 4096

# Each released slot, largest first, goes to the shard with the fewest bytes so far.
_DEAL = """
aggregate(released,
  named_struct('loads', loads, 'placed', cast(array() AS array<struct<slot: int, shard: int>>)),
  (done, s) -> transform(array(array_min(done.loads)), least -> named_struct(
    'loads', transform(done.loads, x -> if(x.shard = least.shard,
                                           named_struct('bytes', x.bytes + s.bytes, 'shard', x.shard), x)),
    'placed', concat(done.placed, array(named_struct('slot', s.slot, 'shard', least.shard)))))[0],
  done -> done.placed)
"""


def virtual_slot(*keys: Column, slots: int = SLOTS) -> Column:
    """The fixed slot of a record."""
    return F.pmod(F.xxhash64(*keys), F.lit(slots)).cast("int")


def rebalance(slot_bytes: DataFrame, shards: int, current: DataFrame | None = None, slots: int = SLOTS) -> DataFrame:
    """A slot-to-shard map (``slot``, ``shard``) with bytes near equal over ``shards``.

    ``slot_bytes`` (``slot``, ``bytes``) holds the measured bytes; slots it
    lacks are empty. ``current`` is the map to edit: a slot stays where it is
    while its shard, filled from its largest slot down, stays within an equal
    share. All tables here have at most ``slots`` rows.
    """
    spark = slot_bytes.sparkSession
    every = (spark.range(slots).select(F.col("id").cast("int").alias("slot"))
             .join(slot_bytes, "slot", "left").fillna(0, ["bytes"]))
    if current is None:
        # Empty slots weigh nothing and are dealt in turn.
        held = every.withColumn("shard", F.when(F.col("bytes") == 0, F.col("slot") % shards))
    else:
        held = every.join(current.select("slot", "shard"), "slot", "left")
    share = F.sum("bytes").over(Window.partitionBy(F.lit(1))) / shards
    filled = F.sum("bytes").over(Window.partitionBy("shard").orderBy(F.desc("bytes"), "slot"))
    stays = F.col("shard").isNotNull() & (F.col("shard") < shards) & (F.col("filled") <= F.col("share"))
    held = (held.withColumns({"share": share, "filled": filled})
            .select("slot", "bytes", F.when(stays, F.col("shard")).alias("shard")))
    loads = (spark.range(shards).select(F.col("id").cast("int").alias("shard"))
             .join(held.filter("shard IS NOT NULL").groupBy("shard").agg(F.sum("bytes").alias("bytes")), "shard", "left")
             .agg(F.sort_array(F.collect_list(F.struct(F.coalesce("bytes", F.lit(0)).alias("bytes"), "shard")))
                  .alias("loads"), F.lit(1).alias("one")))
    released = (held.filter("shard IS NULL")
                .agg(F.sort_array(F.collect_list(F.struct("bytes", "slot")), asc=False).alias("released"),
                     F.lit(1).alias("one")))
    dealt = loads.join(released, "one").select(F.inline(F.expr(_DEAL)))
    return held.filter("shard IS NOT NULL").select("slot", "shard").unionByName(dealt)


def store_map(slot_map: DataFrame, root: str, version: int) -> DataFrame:
    """Write one version of the map beside the earlier ones and read it back."""
    path = f"{root}/version={version}"
    slot_map.coalesce(1).write.parquet(path)
    return slot_map.sparkSession.read.parquet(path)


def latest_map(spark: SparkSession, root: str) -> DataFrame:
    """The newest stored version of the map."""
    versions = spark.read.parquet(root)
    newest = versions.agg(F.max("version")).first()[0]
    return versions.filter(F.col("version") == newest).select("slot", "shard")


def place(records: DataFrame, slot_map: DataFrame, order: list[str]) -> DataFrame:
    """Add each record's ``shard`` and its ``position`` there, gapless from 0.

    ``records`` has the column ``virtual_slot``. Positions follow the slots and
    within a slot the columns ``order``, so each slot is numbered by itself and
    no task has to see a whole shard. Rows equal in ``order`` take either place.
    """
    counts = records.groupBy("virtual_slot").agg(F.count("*").alias("rows"))
    before = Window.partitionBy("shard").orderBy("virtual_slot").rowsBetween(Window.unboundedPreceding, -1)
    starts = (slot_map.withColumnRenamed("slot", "virtual_slot").join(counts, "virtual_slot")
              .select("virtual_slot", "shard", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("first")))
    within = F.row_number().over(Window.partitionBy("virtual_slot").orderBy(*order))
    return (records.withColumn("nth", within - 1)
            .join(F.broadcast(starts), "virtual_slot")  # a row for each virtual slot at most
            .withColumn("position", F.col("first") + F.col("nth")).drop("first", "nth"))
