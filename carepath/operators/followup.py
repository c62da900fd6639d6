"""What happens after a stay: the patient's next hospitalization, and how long it takes.

The next stay is an as-of join: the earliest of the patient's stays from a given
time on. Stays and questions are merged into one stream per patient and day and
read backwards once, so no two stays are ever paired. Days without an answer take
the first stay of the patient's next day with one. A placeholder patient that
very many stays share is thus spread over as many tasks as there are days.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carepath.functions.times import DAY_MICROS, micros

LONGEST_DAYS = 1e7


def end_micros() -> Column:
    """End of a stay in microseconds; null where its length is null, negative or not finite."""
    length = F.col("length_of_stay")
    usable = (length >= 0) & (length < LONGEST_DAYS)  # NaN is above every number
    return F.when(usable, micros(F.col("visit_start_date")) + F.round(length * DAY_MICROS).cast("long"))


def next_stays(index: DataFrame, stays: DataFrame) -> DataFrame:
    """Each index stay with the patient's next stay: ``next_visit_id`` and ``next_start``, null where there is none.

    ``index`` has ``visit_id``, ``patient_id``, ``start`` and ``end`` in
    microseconds; ``stays`` has the first three. The next stay starts after the
    index stay's start and not before its end; ties go to the smallest id.
    """
    day = lambda t: F.floor(t / DAY_MICROS).alias("day")
    stay = F.struct(F.col("start").alias("next_start"), F.col("visit_id").alias("next_visit_id"))
    offered = stays.filter("start IS NOT NULL").select("patient_id", day(F.col("start")), F.col("start").alias("at"), F.lit(1).alias("turn"), stay.alias("stay"),
                                                       F.lit(None).cast("long").alias("visit_id"))
    # Read backwards, a question comes after the stays of its own time, or before them if these started with it.
    turn = F.when(F.col("end") > F.col("start"), 2).otherwise(0)
    asked = index.filter("end IS NOT NULL").select("patient_id", day(F.col("end")), F.col("end").alias("at"), turn.alias("turn"),
                                                   F.lit(None).cast(offered.schema["stay"].dataType).alias("stay"), "visit_id")
    events = offered.unionByName(asked)
    backwards = Window.partitionBy("patient_id", "day").orderBy(F.desc("at"), "turn", F.desc("stay.next_visit_id"))
    same_day = events.withColumn("next", F.last("stay", ignorenulls=True).over(backwards.rowsBetween(Window.unboundedPreceding, 0)))
    days = events.groupBy("patient_id", "day").agg(F.min("stay").alias("first"))
    later = Window.partitionBy("patient_id").orderBy(F.desc("day")).rowsBetween(Window.unboundedPreceding, -1)
    days = days.select("patient_id", "day", F.last("first", ignorenulls=True).over(later).alias("later"))
    found = (same_day.filter("visit_id IS NOT NULL").join(days, ["patient_id", "day"])
             .select("visit_id", F.coalesce("next", "later").alias("next")).select("visit_id", "next.*"))
    return index.join(found, "visit_id", "left")


def survival_curves(times: DataFrame, by: Sequence[str] = ("label",)) -> DataFrame:
    """Kaplan-Meier curves of ``times``, which has a ``day`` and ``event`` (0/1) for each observation.

    A row for each group and day with an event: observations still ``at_risk``
    then, ``events`` and ``survival``. Windows run over one row per day.
    """
    days = times.groupBy(*by, "day").agg(F.count("*").alias("ending"), F.sum("event").cast("long").alias("events"))
    since = Window.partitionBy(*by).orderBy(F.desc("day")).rowsBetween(Window.unboundedPreceding, 0)
    upto = Window.partitionBy(*by).orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    falls = days.withColumn("at_risk", F.sum("ending").over(since)).filter("events > 0")
    left = F.product(1 - F.col("events") / F.col("at_risk")).over(upto)
    return falls.select(*by, "day", "at_risk", "events", left.alias("survival"))
