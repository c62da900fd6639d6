"""Where was each stay coded: located records, emergency flags, first-coded department.

"First" choices (the stay's earliest record, a stay's earliest department,
the first passage per unit) are computed as ``min`` of an ordering struct
in a grouped aggregation rather than a window: the ordering is explicit,
ties are pinned, and partial aggregation keeps a stay with thousands of
records from being sorted in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carepath.functions.codes import flag_col, nulls_first, nulls_last, strip_namespace
from carepath.operators.units import NOT_SPECIFIED, first_row_per_code
from carepath.spec import Study

EMERGENCY = "EMERGENCY"


def locate_diagnoses(records: DataFrame, concepts: DataFrame, dimension: DataFrame) -> DataFrame:
    """Location name (full code) and unit attributes (bare code) of each record.

    A code with several concept or dimension rows yields one row per
    combination; validity dates are ignored. Both lookups are small.
    """
    dim = dimension.select("cd_ufr", "department", "activity", "category", "sub_category")
    return (records.join(concepts, "location_cd", "left")
            .withColumn("cd_ufr", strip_namespace("location_cd"))
            .join(dim, "cd_ufr", "left"))


def flag_emergency_coded(located: DataFrame, study: Study, anchor: str = EMERGENCY) -> DataFrame:
    """Per record and set: in the set and coded in a unit of the anchor category."""
    in_anchor = F.coalesce(F.col("category") == anchor, F.lit(False))
    return located.withColumns({
        flag_col(n, "emergency"): F.when(in_anchor, F.col(flag_col(n))).otherwise(0)
        for n in study.set_names})


def _first_record_key() -> F.Column:
    """Earliest record: date nulls first, then location, code, category nulls last."""
    return F.struct(*nulls_first("pmsi_start_date"), *nulls_last("cd_ufr"),
                    *nulls_last("code"), *nulls_last("category"))


def emergency_stay_flags(emergency_flagged: DataFrame, study: Study) -> DataFrame:
    """Per stay: sets coded in emergency, and those of its first record if coded there."""
    names = study.set_names
    return stay_record_summary(emergency_flagged, study).select(
        "visit_id", *[flag_col(n, sc) for sc in ("emergency", "emergency_first") for n in names])


def stay_record_summary(emergency_flagged: DataFrame, study: Study) -> DataFrame:
    """Per stay, in one aggregation: set and cancer flags, emergency flags, first-record flags.

    The records are already located (broadcast lookups, no shuffle), so a
    single shuffle on ``visit_id`` yields every stay-level flag; partial
    aggregation runs before it.
    """
    names = study.set_names
    first = F.min(F.struct(_first_record_key().alias("k"),
                           F.struct(*[F.col(flag_col(n, "emergency")).alias(n) for n in names])
                           .alias("v"))).alias("first")
    agg = emergency_flagged.groupBy("visit_id").agg(
        *[F.max(flag_col(n)).alias(flag_col(n)) for n in list(names) + ["cancer"]],
        *[F.max(flag_col(n, "emergency")).alias(flag_col(n, "emergency")) for n in names], first)
    return agg.select("visit_id", *[flag_col(n) for n in list(names) + ["cancer"]],
                      *[flag_col(n, "emergency") for n in names],
                      *[F.col(f"first.v.{n}").alias(flag_col(n, "emergency_first")) for n in names])


def first_record_flags(emergency_flagged: DataFrame, study: Study) -> DataFrame:
    """Every record with the emergency sets of its stay's first record."""
    firsts = emergency_stay_flags(emergency_flagged, study).select(
        "visit_id", *[flag_col(n, "emergency_first") for n in study.set_names])
    return emergency_flagged.join(firsts, "visit_id", "left")


def dedup_movements(movements: DataFrame) -> DataFrame:
    """One passage per (stay, unit code): earliest start (nulls last), then smallest id.

    A return to a unit already visited disappears; exact repeats collapse.
    """
    m = movements.withColumn("cd_ufr", strip_namespace("concept_cd"))
    key = F.struct(*nulls_last("visit_detail_start_date"), F.col("visit_detail_id"))
    return (m.groupBy("visit_id", "cd_ufr")
            .agg(F.min(F.struct(key.alias("k"), F.col("visit_detail_id").alias("id"),
                                F.col("visit_detail_start_date").alias("ts"))).alias("m"))
            .select(F.col("m.id").alias("visit_detail_id"), "visit_id", "cd_ufr",
                    F.col("m.ts").alias("visit_detail_start_date")))


def locate_movements(movements: DataFrame, dimension: DataFrame, keep_code: bool = False) -> DataFrame:
    """Deduplicated passages with department, activity, category and sub-category.

    Choosing the earliest passage per (stay, code) and then the smallest
    dimension row per code equals choosing the smallest (passage, dimension)
    pair, so the dimension is first reduced to one row per code and the join
    never fans out.
    """
    located = dedup_movements(movements).join(first_row_per_code(dimension), "cd_ufr", "left")
    cols = ["visit_detail_id", "visit_id", "visit_detail_start_date", "department", "activity",
            "category", "sub_category"]
    return located.select(*(cols + (["cd_ufr"] if keep_code else [])))


def department_entry_times(located_movements: DataFrame) -> DataFrame:
    """Earliest entry per (stay, category, sub-category); null groups kept."""
    return (located_movements.groupBy("visit_id", "category", "sub_category")
            .agg(F.min("visit_detail_start_date").alias("entry_time")))


def effective_coding_time(located_records: DataFrame, entries: DataFrame, study: Study) -> DataFrame:
    """Index-set records in a known department, dated by entry into that department."""
    cand = located_records.filter(
        (F.col(flag_col(study.index_set)) == 1) & F.col("category").isNotNull()
        & (F.col("category") != NOT_SPECIFIED))
    return (cand.join(entries, ["visit_id", "category", "sub_category"], "left")
            .select("visit_id", "category", "sub_category", "pmsi_start_date", "entry_time",
                    F.coalesce("entry_time", "pmsi_start_date").alias("effective_time")))


def first_coded_department(candidates: DataFrame) -> DataFrame:
    """Per stay, the candidate with the smallest time (nulls first), ties by category."""
    key = F.struct(*nulls_first("effective_time"), *nulls_last("category"),
                   *nulls_last("sub_category"))
    return (candidates.groupBy("visit_id")
            .agg(F.min(F.struct(key.alias("k"), F.col("category").alias("category"),
                                F.col("sub_category").alias("sub_category"),
                                F.col("effective_time").alias("effective_time"))).alias("m"))
            .select("visit_id", "m.category", "m.sub_category", "m.effective_time"))


def first_coded_with_fallback(cohort: DataFrame, first_coded: DataFrame,
                              visit_attrs: DataFrame) -> DataFrame:
    """One row per cohort stay; stays never placed get NOT SPECIFIED."""
    return (cohort.select("visit_id")
            .join(first_coded.select("visit_id", "category", "sub_category"), "visit_id", "left")
            .join(visit_attrs.select("visit_id", "type_visite", "mode_entree"), "visit_id", "left")
            .select("visit_id",
                    F.coalesce("category", F.lit(NOT_SPECIFIED)).alias("category"),
                    F.coalesce("sub_category", F.lit(NOT_SPECIFIED)).alias("sub_category"),
                    "type_visite", "mode_entree"))


def stay_departments(located_records: DataFrame, study: Study,
                     keys: Sequence[str] = ("visit_id", "category", "sub_category")) -> DataFrame:
    """Per (stay, category, sub-category) of the records' locations, the sets coded there."""
    return located_records.groupBy(*keys).agg(
        *[F.max(flag_col(n)).alias(flag_col(n, "per_cat")) for n in study.set_names])
