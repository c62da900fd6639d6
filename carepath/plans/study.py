"""One study over one warehouse: the derived tables, built lazily and shared.

``StudyRun`` wires the operators into the study's tables. Every property is
a lazy DataFrame; nothing runs until an action. The central outputs are:

* ``stays``: one row per cohort stay with labels in every scope, stay and
  patient attributes, final activity and department steps (the pathway
  table every flow and report starts from);
* ``stay_departments``: one row per cohort stay and department where its
  records were coded (the distribution input);
* ``first_coded``: one row per cohort stay with its first-coded department.

All big joins are on ``visit_id``; the unit dimension, concepts and lookups
are broadcast behind a row-count bound taken from the lookup tables.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carepath.functions.codes import flag_col, labels_from_flags
from carepath.operators import attribution as att
from carepath.operators import cohort as co
from carepath.operators import pathways as pw
from carepath.operators import units as un
from carepath.operators.joins import MAX_BROADCAST_ROWS, bounded_broadcast
from carepath.operators.labels import final_labels
from carepath.sources import store
from carepath.sources.tables import Warehouse
from carepath.spec import BROAD, Study

STAY_COLUMNS = ("visit_id", "patient_id", "labels_any", "labels_emergency", "labels_emergency_first",
                "visit_cancer", "type_visite", "mode_entree", "mode_sortie", "length_of_stay", "age",
                "gender", "vital_status", "final_activity", "steps")


class StudyRun:
    """Derived tables of ``study`` over the warehouse folder ``tables_dir``.

    What several branches read is written as Parquet to a fresh folder under the
    cluster's shared folder the first time it is needed, and read back: the unit
    dimension, the cohort, its located diagnosis records and its unit passages.
    So the diagnoses are read once to find the cohort and once to locate its
    records, whatever is derived from them. Without ``materialize`` everything
    stays one lazy plan. ``warehouse`` replaces the folder as the source of the
    tables.
    """

    def __init__(self, spark: SparkSession, tables_dir: str, study: Study = BROAD,
                 materialize: bool = True, warehouse: Warehouse | None = None):
        self.spark = spark
        self.study = study
        self.wh = warehouse or Warehouse(spark, tables_dir)
        self.materialize = materialize

    @cached_property
    def work_folder(self) -> str:
        return store.run_folder(self.spark, f"study-{self.study.name}")

    def _shared(self, df: DataFrame, name: str) -> DataFrame:
        """An intermediate that several branches use, written once and read back unless all is to stay lazy."""
        return store.materialize(df, self.work_folder, name) if self.materialize else df

    def store_side_tables(self) -> tuple[DataFrame, DataFrame]:
        """Write the cohort's located records and its unit passages to ``work_folder``; later steps read them there."""
        return self.located_records, self.cohort_movements

    # -- lookups -----------------------------------------------------------
    @cached_property
    def dimension(self) -> DataFrame:
        wh = self.wh
        lookup = bounded_broadcast(wh.department_lookup, wh.row_count("department_category"))
        overrides = bounded_broadcast(wh.unit_overrides, wh.row_count("unit_overrides"))
        small_directory = wh.row_count("unit_directory") <= MAX_BROADCAST_ROWS
        return self._shared(un.build_unit_dimension(wh.unit_directory, lookup, overrides, small_directory), "dimension")

    @cached_property
    def dimension_b(self) -> DataFrame:
        """The dimension, broadcast if its rows, which are counted, are few enough."""
        return bounded_broadcast(self.dimension, self.dimension.count())

    @property
    def concepts_b(self) -> DataFrame:
        return bounded_broadcast(self.wh.concepts, self.wh.row_count("concepts"))

    # -- stays -------------------------------------------------------------
    @cached_property
    def visits(self) -> DataFrame:
        return self.wh.visits

    @cached_property
    def eligible(self) -> DataFrame:
        return co.eligible_stays(self.visits, self.study)

    @cached_property
    def flagged_records(self) -> DataFrame:
        """All retained records with bare code and per-set flags (no eligibility)."""
        return co.flag_records(co.retained_records(self.wh.diagnoses, self.study), self.study)

    @cached_property
    def all_stay_flags(self) -> DataFrame:
        """Stays (eligible or not) with an index-set record, with their flags."""
        return co.cohort_stay_flags(self.flagged_records, self.study)

    @cached_property
    def all_located_records(self) -> DataFrame:
        """Every retained record located, with emergency flags (no cohort filter)."""
        located = att.locate_diagnoses(self.flagged_records, self.concepts_b, self.dimension_b)
        return att.flag_emergency_coded(located, self.study)

    @cached_property
    def cohort(self) -> DataFrame:
        """Eligible stays with an index-set record: visit_id, patient_id, stay flags."""
        return self._shared(self.all_stay_flags.join(self.eligible.select("visit_id", "patient_id"), "visit_id", "inner"), "cohort")

    @cached_property
    def located_records(self) -> DataFrame:
        """Retained records of cohort stays with location name and unit attributes, and emergency flags."""
        kept = self.flagged_records.join(self.cohort.select("visit_id"), "visit_id", "left_semi")
        located = att.locate_diagnoses(kept, self.concepts_b, self.dimension_b)
        return self._shared(att.flag_emergency_coded(located, self.study), "records")

    @cached_property
    def cohort_summary(self) -> DataFrame:
        """Per cohort stay: set, cancer, emergency and first-record flags (one aggregation)."""
        return att.stay_record_summary(self.located_records, self.study)

    @cached_property
    def emergency_flags(self) -> DataFrame:
        names = self.study.set_names
        return self.cohort_summary.select(
            "visit_id", *[flag_col(n, sc) for sc in ("emergency", "emergency_first") for n in names])

    @cached_property
    def cohort_movements(self) -> DataFrame:
        """Passages of cohort stays (raw), semi-joined early."""
        return self._shared(self.wh.movements.join(self.cohort.select("visit_id"), "visit_id", "left_semi"), "passages")

    @cached_property
    def located_movements(self) -> DataFrame:
        return att.locate_movements(self.cohort_movements, self.dimension_b)

    @cached_property
    def steps(self) -> DataFrame:
        """Per cohort stay with passages: steps and final activity."""
        return pw.stay_steps_and_final_activity(self.located_movements)

    @cached_property
    def stay_labels(self) -> DataFrame:
        """Per cohort stay: label lists in the three scopes after precedence and residual."""
        s = self.study
        names = s.set_names
        joined = self.cohort_summary.select(
            "visit_id", F.col(flag_col("cancer")).alias("visit_cancer"),
            *[F.col(flag_col(n)).alias(flag_col(n, "any")) for n in names],
            *[flag_col(n, sc) for sc in ("emergency", "emergency_first") for n in names])
        for scope in ("any", "emergency", "emergency_first"):
            joined = final_labels(joined, s, scope)
        return joined.select(
            "visit_id",
            *[labels_from_flags(s.label_names, scope=sc).alias(f"labels_{sc}")
              for sc in ("any", "emergency", "emergency_first")],
            "visit_cancer")

    @cached_property
    def stays(self) -> DataFrame:
        """The pathway table: one row per cohort stay (see module docstring)."""
        attrs = co.visit_demographics(
            self.eligible.select("visit_id", "patient_id", "type_visite", "mode_entree", "mode_sortie",
                                 "length_of_stay", "age"),
            self.wh.patients)
        out = (self.stay_labels
               .join(attrs, "visit_id", "inner")
               .join(self.steps.select("visit_id", "steps", "final_activity"), "visit_id", "left")
               .withColumn("steps", F.coalesce("steps", F.array(F.lit(None).cast("string")))))
        return out.select(*STAY_COLUMNS)

    # -- departments -------------------------------------------------------
    @cached_property
    def stay_department_flags(self) -> DataFrame:
        """Per (cohort stay, category, sub-category) of record locations: set flags there."""
        return att.stay_departments(self.located_records, self.study)

    @cached_property
    def stay_department_sets(self) -> DataFrame:
        """As ``stay_departments`` but with the raw sets (no precedence, no residual)."""
        s = self.study
        return self.stay_department_flags.select(
            "visit_id", "category", "sub_category",
            labels_from_flags(s.set_names, scope="per_cat").alias("labels_per_cat"))

    @cached_property
    def stay_departments(self) -> DataFrame:
        """Per (cohort stay, category, sub-category) of record locations: labels_per_cat."""
        s = self.study
        per_cat = final_labels(self.stay_department_flags, s, "per_cat")
        return per_cat.select("visit_id", "category", "sub_category",
                              labels_from_flags(s.label_names, scope="per_cat").alias("labels_per_cat"))

    @cached_property
    def entry_times(self) -> DataFrame:
        return att.department_entry_times(self.located_movements)

    @cached_property
    def coding_candidates(self) -> DataFrame:
        return att.effective_coding_time(self.located_records, self.entry_times, self.study)

    @cached_property
    def first_coded(self) -> DataFrame:
        """One row per cohort stay: first-coded category, sub-category, type and entry mode."""
        return att.first_coded_with_fallback(self.cohort, att.first_coded_department(self.coding_candidates),
                                             self.eligible)
