"""Mixing sources to target weights by weighted fair queueing.

Each source's documents stand in a queue, shuffled by hash, and may come round
up to ``REPEATS`` times. A document's virtual finish time is the number of its
source's words up to and with it, divided by the source's target. All queues
merge by finish time, and the mix is cut where it reaches the total budget: by
then every source has given about its target.

Null sources form a source of their own. Documents without words cost nothing
and stand in their queue like all others. A source without words has target 0
and gives nothing. An empty table gives an empty mix. Repeated rows are queued
each for itself. Reruns give the same mix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

REPEATS = 3
QUEUE_ROWS = 1 << 16
TIME_STEPS = 1 << 12


def cyclic_weights(sizes: DataFrame, cycle: tuple[int, ...]) -> DataFrame:
    """Add ``weight``: the cycle's numbers in turn, over the sources by code point, null last. A row for each source."""
    nth = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    return sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, cycle)), (nth % len(cycle) + 1).cast("int")))


def targets(sizes: DataFrame, repeats: int = REPEATS) -> DataFrame:
    """Add ``target`` to ``sizes`` (``source``, ``source_size``, ``weight``; a row for each source).

    The targets share the total size by weight. None exceeds ``repeats`` times
    its source's size; the excess goes to the others by weight.
    """
    most = F.col("source_size") * repeats
    # The sources that reach their limit first come first.
    order = Window.orderBy(most / F.col("weight"), F.asc_nulls_last("source"))
    whole = Window.partitionBy(F.lit(1))
    level = ((F.sum("source_size").over(whole) - F.coalesce(F.sum(most).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
             / F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing)))
    shared = F.min(F.when(F.col("level") * F.col("weight") < most, F.struct("nth", "level"))).over(whole)["level"]
    return (sizes.withColumns({"level": level, "nth": F.row_number().over(order)})
            .withColumn("target", F.least(most.cast("double"), F.coalesce(shared * F.col("weight"), most.cast("double"))))
            .drop("level", "nth"))


def finish_times(repeats: int) -> Column:
    """Virtual finish times of a document's appearances; empty without a target."""
    time = lambda e: (F.col("before") + F.col("size") + e * F.col("source_size")) / F.col("target")
    return F.when(F.col("target") > 0, F.transform(F.sequence(F.lit(0), F.lit(repeats - 1)), time)).otherwise(F.array().cast("array<double>"))


def queue(docs: DataFrame, source_targets: DataFrame, repeats: int = REPEATS) -> DataFrame:
    """Add ``source_size``, ``target`` and ``finish`` (times of its appearances) to every document.

    ``docs`` has ``doc_id``, ``source`` and ``size``. Long queues are summed in
    stretches of about ``QUEUE_ROWS`` rows, so that no task sees a whole source.
    """
    named = source_targets.select(F.col("source").alias("of"), "source_size", "target",
                                  F.greatest(F.lit(1), F.ceil(F.col("rows") / QUEUE_ROWS)).alias("stretches"))
    place = F.xxhash64("doc_id", "source", "size")
    rows = (docs.join(named, docs["source"].eqNullSafe(named["of"]))
            .withColumn("place", place).withColumn("stretch", F.pmod("place", "stretches")))
    ahead = Window.partitionBy("of").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    starts = (rows.groupBy("of", "stretch").agg(F.sum("size").alias("held"))
              .select(F.col("of").alias("queue"), F.col("stretch").alias("at"), F.coalesce(F.sum("held").over(ahead), F.lit(0)).alias("first")))
    within = Window.partitionBy("of", "stretch").orderBy("place", "doc_id").rowsBetween(Window.unboundedPreceding, 0)
    return (rows.withColumn("upto", F.sum("size").over(within))
            .join(starts, rows["of"].eqNullSafe(starts["queue"]) & (rows["stretch"] == starts["at"]))
            .withColumn("before", F.col("first") + F.col("upto") - F.col("size"))
            .withColumn("finish", finish_times(repeats))
            .drop("of", "stretches", "place", "stretch", "queue", "at", "first", "upto", "before"))


def closing_time(queued: DataFrame) -> float | None:
    """The finish time of the last appearance within the total budget, which is the size of all documents."""
    times = queued.select("size", F.explode("finish").alias("time"))
    budget = queued.agg(F.sum("size")).first()[0] or 0
    step = F.least(F.floor(F.col("time") * TIME_STEPS), F.lit(2 * TIME_STEPS))  # all is over soon after time 1
    steps = (times.groupBy(step.alias("step")).agg(F.sum("size").alias("held"))
             .withColumn("upto", F.sum("held").over(Window.orderBy("step"))))
    full = steps.filter(F.col("upto") > budget).orderBy("step").first()
    if full is None:
        return times.agg(F.max("time")).first()[0]
    upto = F.sum("size").over(Window.orderBy("time").rangeBetween(Window.unboundedPreceding, 0))
    last = (times.filter(step == full["step"]).withColumn("upto", upto + (full["upto"] - full["held"]))
            .filter(F.col("upto") <= budget).agg(F.max("time")).first()[0])
    return full["step"] / TIME_STEPS if last is None else last


def taken(queued: DataFrame, closing: float | None) -> Column:
    """The finish times of a document's appearances in the mix."""
    return F.filter("finish", lambda t: t <= F.lit(closing))


def mix(queued: DataFrame, closing: float | None) -> DataFrame:
    """The mixed stream: a row for each appearance, range-sorted by ``finish``."""
    return queued.withColumn("finish", F.explode(taken(queued, closing))).repartitionByRange("finish").sortWithinPartitions("finish")
