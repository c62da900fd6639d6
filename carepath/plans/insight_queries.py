"""Named queries that look for patterns in the inpatient cohort: delays, shared pathways, subgroups, reach by period."""

from __future__ import annotations

from itertools import combinations
from math import ceil

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carepath.functions.codes import flag_col
from carepath.functions.times import micros
from carepath.operators import cohort as co
from carepath.operators import pathways as pw
from carepath.plans.followup_queries import CURVE_LABELS, inpatient_cohort
from carepath.plans.study import StudyRun
from carepath.sources import store

HOUR_MICROS = 3_600_000_000
SMALLEST_GROUP = 10
SKETCH_BITS = 12  # 4,096 registers: a standard error of 1.6%


def transfer_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transfers between consecutive departments of inpatient cohort stays, with median and 90th percentile of the hours before them.

    The percentiles come from mergeable summaries, exact to a ten-thousandth in rank.
    """
    run = StudyRun(spark, tables_dir)
    steps = pw.rank_steps(run.located_movements.join(co.filter_visit_type(run.eligible).select("visit_id"), "visit_id", "left_semi"))
    then = F.lead(F.struct("category", "visit_detail_start_date")).over(Window.partitionBy("visit_id").orderBy("step"))
    hours = (micros(F.col("then.visit_detail_start_date")) - micros(F.col("visit_detail_start_date"))) / HOUR_MICROS
    moves = (steps.withColumn("then", then).select(F.col("category").alias("source"), F.col("then.category").alias("target"), hours.alias("hours"))
             .dropna())
    quantiles = F.percentile_approx("hours", [0.5, 0.9], 10_000)
    return (moves.groupBy("source", "target").agg(F.count("*").alias("transfers"), quantiles.alias("q"))
            .select("source", "target", "transfers", F.col("q")[0].alias("median_hours"), F.col("q")[1].alias("p90_hours")))


def cohort_statistics_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stays, deaths and mean length for every combination of sex, age band and entry mode, subtotals included.

    The figures of groups with fewer than 10 stays are hidden.
    """
    run = StudyRun(spark, tables_dir)
    age, stays = F.col("age"), co.visit_demographics(inpatient_cohort(run), run.wh.patients)
    band = F.when(age < 40, "under 40").when(age < 60, "40 to 59").when(age < 80, "60 to 79").otherwise("80 and over")
    rows = (stays.select(F.explode("labels").alias("label"), F.when(F.col("gender").isin("M", "W"), F.col("gender")).otherwise("other").alias("gender"),
                         band.alias("age_band"), F.when(F.col("mode_entree") == "2-URG", "Emergency").otherwise("Other entry").alias("entry"),
                         F.col("mode_sortie").eqNullSafe("6-DC").alias("died"), "length_of_stay")
            .filter(F.col("label").isin(*CURVE_LABELS)))
    split = ("gender", "age_band", "entry")
    sets = [["label", *kept] for n in range(len(split) + 1) for kept in combinations(split, n)]
    groups = rows.groupingSets(sets, "label", *split).agg(F.count("*").alias("stays"), F.count_if("died").alias("deaths"),
                                                          F.avg("length_of_stay").alias("mean_length"))
    shown = lambda c: F.when(F.col("stays") >= SMALLEST_GROUP, F.col(c)).alias(c)
    return groups.select("label", *(F.coalesce(c, F.lit("ALL")).alias(c) for c in split), *map(shown, ("stays", "deaths", "mean_length")))


def frequent_sequences(paths: DataFrame, least: int) -> DataFrame:
    """``sequence`` and ``stays`` of every sequence that at least ``least`` of the ``steps`` arrays contain, gaps allowed."""
    paths = paths.filter(F.size("steps") > 0).select(F.transform("steps", lambda s: F.array(s)).alias("sequence"))
    total, longest = paths.agg(F.count("*"), F.max(F.size("sequence"))).first()
    if total < least:
        return paths.limit(0).select(F.flatten("sequence").alias("sequence"), F.lit(0).cast("long").alias("stays"))
    found = PrefixSpan(minSupport=(least - 0.5) / total, maxPatternLength=longest).findFrequentSequentialPatterns(paths)
    return found.select(F.flatten("sequence").alias("sequence"), F.col("freq").alias("stays"))


def frequent_pathways(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Department sequences that at least 5 and 1% of the inpatient cohort stays share, whatever lies between."""
    run = StudyRun(spark, tables_dir)
    stays = run.cohort.select("visit_id").join(co.filter_visit_type(run.eligible).select("visit_id"), "visit_id", "left_semi")
    total = stays.count()
    paths = run.steps.join(stays, "visit_id", "left_semi").select(F.array_compact("steps").alias("steps"))
    found = frequent_sequences(store.materialize(paths, run.work_folder, "paths"), max(5, ceil(total / 100)))
    return found.withColumn("share", F.col("stays") / total)


def monthly_reach(run: StudyRun) -> DataFrame:
    """A stored summary of the different patients and stays that each category coded with thromboembolism in each month."""
    sketch = lambda c: F.hll_sketch_agg(c, SKETCH_BITS)
    at = F.col("pmsi_start_date")
    start, end = (F.lit(t).cast("timestamp_ntz") for t in (run.study.period_start, run.study.period_end))
    records = run.located_records.filter((F.col(flag_col(run.study.index_set)) == 1) & F.col("category").isNotNull() & (at >= start) & (at < end))
    months = (records.join(run.cohort.select("visit_id", "patient_id"), "visit_id")
              .groupBy("category", F.trunc(at.cast("date"), "month").alias("month")).agg(sketch("patient_id").alias("patients"), sketch("visit_id").alias("stays")))
    return store.materialize(months, run.work_folder, "monthly_reach")


def reach_of_periods(months: DataFrame, first: Column, last: Column) -> DataFrame:
    """Approximate patients and stays of every span of whole months from ``first`` to ``last``, from the summaries alone."""
    month = F.expr("interval 1 month")
    spans = (months.withColumn("first_month", F.explode(F.sequence(first, F.col("month"), month)))
             .withColumn("last_month", F.explode(F.sequence(F.col("month"), last, month))))
    distinct = lambda c: F.hll_sketch_estimate(F.hll_union_agg(c)).cast("double")
    return (spans.groupBy("category", "first_month", "last_month")
            .agg(distinct("patients").alias("approx_patients"), distinct("stays").alias("approx_stays")))


def department_reach_by_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many different patients and stays each department coded with thromboembolism, for any period of whole months."""
    run = StudyRun(spark, tables_dir)
    first, end = (F.lit(t[:10]).cast("date") for t in (run.study.period_start, run.study.period_end))
    return reach_of_periods(monthly_reach(run), first, F.add_months(end, -1))
