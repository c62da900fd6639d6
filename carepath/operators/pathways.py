"""Care pathways: ordered department steps per stay and the flows between steps.

A stay's steps are its deduplicated passages' categories in time order, kept
as one ``array<string>``. Its length is bounded by the number of distinct
units the stay visited (passages are deduplicated per unit), so collecting
it per stay is safe. Every rewrite of a path (anchoring, pooling, closing,
truncation, relabels, short stays) is a higher-order array expression; flows
are adjacent step pairs counted with a grouped aggregation.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from carepath.functions.codes import has_label, nulls_first, replace_values
from carepath.functions.labels import FLOW_RELABEL, MINOR_DEPARTMENTS, STATUSES

EMERGENCY = "EMERGENCY"


def rank_steps(located_movements: DataFrame) -> DataFrame:
    """Number each stay's passages 1..n by start (nulls first), ties by passage id, then category.

    Each window partition is one stay's deduplicated passages, at most one
    per unit code.
    """
    w = Window.partitionBy("visit_id").orderBy(F.col("visit_detail_start_date").asc_nulls_first(),
                                               F.col("visit_detail_id").asc_nulls_first(),
                                               F.col("category").asc_nulls_first())
    return located_movements.withColumn("step", F.row_number().over(w))


def stay_steps_and_final_activity(located_movements: DataFrame) -> DataFrame:
    """Per stay with passages, in one aggregation: its steps and final activity.

    ``steps`` lists the passages' categories ordered by start (nulls first),
    then passage id, nulls kept. ``final_activity`` is the activity of the
    latest passage (a null date ranks after every date), ties by the largest
    id; a null activity there is returned, not skipped.
    """
    entry = F.struct(*nulls_first("visit_detail_start_date"), F.col("visit_detail_id").alias("id"),
                     F.col("category").alias("category"))
    last = F.struct(F.col("visit_detail_start_date").isNotNull().alias("n"),
                    F.col("visit_detail_start_date").alias("t"), F.col("visit_detail_id").alias("i"))
    return (located_movements.groupBy("visit_id")
            .agg(F.array_sort(F.collect_list(entry)).alias("_p"),
                 F.max(F.struct(last.alias("k"), F.col("activity").alias("a"))).alias("_m"))
            .select("visit_id", F.transform("_p", lambda x: x["category"]).alias("steps"),
                    F.transform("_p", lambda x: x["id"]).alias("step_ids"),
                    F.col("_m.a").alias("final_activity")))


def final_status(final_activity_col: Column | str = "final_activity",
                 mode_sortie: Column | str = "mode_sortie") -> Column:
    """PSY or SSR final activity wins; else HOME, DEATH or OTHER DISCHARGE by exit mode."""
    act = F.col(final_activity_col) if isinstance(final_activity_col, str) else final_activity_col
    out = F.col(mode_sortie) if isinstance(mode_sortie, str) else mode_sortie
    return (F.when(act == "PSY", F.lit("PSY")).when(act == "SSR", F.lit("SSR"))
            .when(out == "1-DOMI", F.lit("HOME")).when(out == "6-DC", F.lit("DEATH"))
            .otherwise(F.lit("OTHER DISCHARGE")))


def anchor_first_step(steps: Column, anchor: str = EMERGENCY) -> Column:
    """Overwrite element 1 with the anchor (the real first step is lost)."""
    return F.transform(steps, lambda x, i: F.when(i == 0, F.lit(anchor)).otherwise(x))


def skip_repeated_anchor(steps: Column, anchor: str = EMERGENCY) -> Column:
    """An anchor at element 2 takes element 3's value; element 3 stays."""
    return F.transform(steps, lambda x, i: F.when((i == 1) & (x == anchor), F.get(steps, 2))
                       .otherwise(x))


def pool_minor_departments(steps: Column, minor: Sequence[str] = MINOR_DEPARTMENTS,
                           pooled: str = "OTHER") -> Column:
    """Element 2 in a minor department becomes OTHER."""
    return F.transform(steps, lambda x, i: F.when((i == 1) & x.isin(list(minor)), F.lit(pooled))
                       .otherwise(x))


def close_pathways(steps: Column, status: Column, gap: str = "OTHER") -> Column:
    """Status right after the last non-null element; earlier nulls → OTHER; none → [OTHER]."""
    positions = F.filter(F.transform(steps, lambda x, i: F.when(x.isNotNull(), i)),
                         lambda p: p.isNotNull())
    last = F.array_max(positions)
    kept = F.transform(F.slice(steps, 1, last + 1), lambda x: F.coalesce(x, F.lit(gap)))
    return F.when(last.isNull(), F.array(F.lit(gap))).otherwise(F.concat(kept, F.array(status)))


def truncate_pathways(path: Column, max_step: int = 3, summarize_last_step: bool = True,
                      summary: str = "OTHER DEPARTMENT",
                      statuses: Sequence[str] = STATUSES) -> Column:
    """Exactly ``max_step`` elements (nulls past the end); the last one summarized."""
    elems = [F.get(path, i) for i in range(max_step)]
    if summarize_last_step:
        last = elems[-1]
        elems[-1] = F.when(last.isNull() | last.isin(list(statuses)), last).otherwise(F.lit(summary))
    return F.array(*elems)


def relabel_path(path: Column, mapping: Mapping[str, str] = FLOW_RELABEL) -> Column:
    return F.transform(path, lambda x: replace_values(x, mapping))


def collapse_short_stays(path: Column, length_of_stay: Column, threshold: float = 2.0,
                         label: str = "HOSPIT -48H") -> Column:
    """Stays of at most ``threshold`` days: element 2 → label unless HOME; element 3 → null."""
    if not threshold:
        return path
    short = length_of_stay.isNotNull() & (length_of_stay <= F.lit(float(threshold)))

    def rule(x: Column, i: Column) -> Column:
        second = F.when(F.coalesce(x == "HOME", F.lit(False)), x).otherwise(F.lit(label))
        return (F.when(short & (i == 1), second)
                .when(short & (i == 2), F.lit(None).cast("string"))
                .otherwise(x))
    return F.transform(path, rule)


def select_population(stays: DataFrame, label: str = "VTE", type_visite: str | None = "I",
                      mode_entree: str | None = "2-URG", diagnosed_in_emergency: bool = True,
                      emergency_first: bool = False, with_cancer: bool = False) -> DataFrame:
    """Stays of one output: a label, stay type, entry mode, emergency coding, cancer."""
    cond = has_label("labels_any", label)
    if type_visite is not None:
        cond = cond & (F.col("type_visite") == type_visite)
    if mode_entree is not None:
        cond = cond & (F.col("mode_entree") == mode_entree)
    if diagnosed_in_emergency:
        scope = "labels_emergency_first" if emergency_first else "labels_emergency"
        cond = cond & has_label(scope, label)
    if with_cancer:
        cond = cond & (F.col("visit_cancer") == 1)
    return stays.filter(cond)


def closed_path(anchored: bool) -> Column:
    """The rewrites shared by flows and strata: anchor, skip, pool, then close."""
    steps = F.col("steps")
    if anchored:
        steps = skip_repeated_anchor(anchor_first_step(steps))
    steps = pool_minor_departments(steps)
    return close_pathways(steps, final_status())


def flow_paths(population: DataFrame, anchored: bool = True, max_step: int = 3,
               summarize_last_step: bool = True, short_stay_days: float | None = None,
               short_stay_label: str = "HOSPIT -48H") -> DataFrame:
    """Per stay, its ``max_step``-element flow path with flow labels."""
    path = truncate_pathways(closed_path(anchored), max_step, summarize_last_step)
    path = relabel_path(path, FLOW_RELABEL)
    if short_stay_days:
        path = collapse_short_stays(path, F.col("length_of_stay"), short_stay_days, short_stay_label)
    return population.select("visit_id", path.alias("path"))


def flow_links(paths: DataFrame, max_step: int = 3, keys: Sequence[str] = ()) -> DataFrame:
    """Stays per (step, source, target) over adjacent non-null elements."""
    pairs = F.array(*[F.struct(F.lit(s).alias("step"), F.get("path", s - 1).alias("source"),
                               F.get("path", s).alias("target")) for s in range(1, max_step)])
    return (paths.select(*keys, F.explode(pairs).alias("p"))
            .select(*keys, "p.*")
            .filter(F.col("source").isNotNull() & F.col("target").isNotNull())
            .groupBy(*keys, "step", "source", "target")
            .agg(F.count(F.lit(1)).alias("stays")))


def flow_nodes(paths: DataFrame, keys: Sequence[str] = (), label_name: str = "label") -> DataFrame:
    """Distinct non-null (step, label) nodes, numbered from 0 by step then label.

    The numbering window runs over the distinct nodes only (at most
    ``max_step`` times the number of labels), never over stays.
    """
    nodes = (paths.select(*keys, F.posexplode("path").alias("pos", "_node"))
             .filter(F.col("_node").isNotNull())
             .select(*keys, (F.col("pos") + 1).cast("int").alias("step"), F.col("_node").alias(label_name))
             .distinct())
    order = ("step", label_name)
    w = Window.partitionBy(*keys).orderBy(*order) if keys else Window.orderBy(*order)
    return nodes.select((F.row_number().over(w) - 1).cast("int").alias("node_id"), *keys, *order)
