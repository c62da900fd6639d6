"""Descriptive statistics per report label (and optionally per stratum).

Labels overlap, so each label is a predicate on the stay's label list in one
scope. All statistics of all labels come out of ONE grouped aggregation over
the stay table: every aggregate is conditional on its label, partial
aggregation runs before the shuffle, and a label with no stay still gets its
row (counts 0, statistics null). Quartiles are exact (``percentile`` keeps a
count per distinct value: ages come in months and lengths in half days, so
that state stays small).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carepath.functions.codes import has_label

COUNT_COLUMNS = ("n", "dead", "death", "home", "available", "entry_emergency", "men", "women",
                 "cancer", "band_lt1", "band_1_2", "band_gt2", "age_n", "los_n")
MEASURES = {"age": "age", "length_of_stay": "length_of_stay"}
QUARTILES = (0.25, 0.5, 0.75)


def _label_stats(scope: str, label: str) -> F.Column:
    m = has_label(scope, label)
    vital, out, entry, sex = (F.col("vital_status"), F.col("mode_sortie"), F.col("mode_entree"),
                              F.col("gender"))
    los = F.col("length_of_stay")
    fields = [
        F.lit(label).alias("label"),
        F.count_if(m).alias("n"),
        F.count_if(m & (vital == "D")).alias("dead"),
        F.count_if(m & (out == "6-DC")).alias("death"),
        F.count_if(m & (out == "1-DOMI")).alias("home"),
        F.count_if(m & out.isNotNull()).alias("available"),
        F.count_if(m & (entry == "2-URG")).alias("entry_emergency"),
        F.count_if(m & (sex == "M")).alias("men"),
        F.count_if(m & (sex == "W")).alias("women"),
        F.count_if(m & (F.col("visit_cancer") == 1)).alias("cancer"),
        F.count_if(m & (los < 1)).alias("band_lt1"),
        F.count_if(m & (los >= 1) & (los <= 2)).alias("band_1_2"),
        F.count_if(m & (los > 2)).alias("band_gt2"),
    ]
    for short, col in (("age", "age"), ("los", "length_of_stay")):
        v = F.when(m, F.col(col))
        fields += [F.count(v).alias(f"{short}_n"), F.avg(v).alias(f"{short}_mean"),
                   F.stddev_samp(v).alias(f"{short}_sd"),
                   F.percentile(v, F.array(*[F.lit(q) for q in QUARTILES])).alias(f"{short}_q")]
    return F.struct(*fields)


def label_statistics(stays: DataFrame, scope: str, labels: Sequence[str],
                     by: Sequence[str] = ()) -> DataFrame:
    """One row per (by..., label) with counts, means, sample SDs and exact quartiles."""
    agg = (stays.groupBy(*by) if by else stays.groupBy()).agg(
        F.array(*[_label_stats(scope, lb) for lb in labels]).alias("_s"))
    out = agg.select(*by, F.posexplode("_s").alias("label_order", "_v")).select(
        *by, "label_order", "_v.*")
    for short in ("age", "los"):
        out = out.withColumns({f"{short}_q{int(q * 100)}": F.get(f"{short}_q", i)
                               for i, q in enumerate(QUARTILES)}).drop(f"{short}_q")
    return out


def fill_missing_groups(stats: DataFrame, frame: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Left-join ``stats`` onto a small frame of expected keys; absent counts become 0."""
    joined = frame.join(stats, list(keys), "left")
    return joined.withColumns({c: F.coalesce(F.col(c), F.lit(0)).cast("bigint")
                               for c in COUNT_COLUMNS if c in stats.columns})


def _pct(n: str, total: str = "n") -> F.Column:
    return F.try_divide(F.col(n) * F.lit(100.0), F.col(total))


def _unpivot(stats: DataFrame, keys: Sequence[str], item_name: str,
             items: Sequence[tuple[str, F.Column]]) -> DataFrame:
    arr = F.array(*[F.struct(F.lit(name).alias(item_name), n.cast("bigint").alias("n"))
                    for name, n in items])
    return (stats.select(*keys, "n", F.explode(arr).alias("_i"))
            .select(*keys, f"_i.{item_name}", F.col("_i.n").alias("n"),
                    F.try_divide(F.col("_i.n") * F.lit(100.0), F.col("n")).alias("pct")))


def cohort_totals(stats: DataFrame, keys: Sequence[str] = ("label",)) -> DataFrame:
    return stats.select(*keys, F.col("n").cast("bigint").alias("n"))


def vital_status_breakdown(stats: DataFrame, keys: Sequence[str] = ("label",)) -> DataFrame:
    """Dead when vital status is 'D'; Alive otherwise (null and unknown patients too)."""
    return _unpivot(stats, keys, "status", [("Alive", F.col("n") - F.col("dead")),
                                            ("Dead", F.col("dead"))])


def entry_mode_breakdown(stats: DataFrame, keys: Sequence[str] = ("label",)) -> DataFrame:
    return _unpivot(stats, keys, "entry", [("Emergency", F.col("entry_emergency")),
                                           ("Other entry", F.col("n") - F.col("entry_emergency"))])


def discharge_breakdown(stats: DataFrame, keys: Sequence[str] = ("label",)) -> DataFrame:
    """Death, Home, or Other discharge (null exit mode included)."""
    return _unpivot(stats, keys, "discharge", [
        ("Death", F.col("death")), ("Home", F.col("home")),
        ("Other discharge", F.col("n") - F.col("death") - F.col("home"))])


def discharge_availability(stats: DataFrame, keys: Sequence[str] = ("label",)) -> DataFrame:
    """Known exit modes only, plus Available data; shares are of the full total."""
    return _unpivot(stats, keys, "item", [
        ("Available data", F.col("available")), ("Death", F.col("death")),
        ("Home", F.col("home")),
        ("Other discharge", F.col("available") - F.col("death") - F.col("home"))])


def sex_ratio(stats: DataFrame, keys: Sequence[str] = ("label",)) -> DataFrame:
    return stats.select(*keys, F.col("men").cast("bigint").alias("men"),
                        F.col("women").cast("bigint").alias("women"),
                        F.try_divide(F.col("men").cast("double"), F.col("women")).alias("ratio"))


def _measures(stats: DataFrame, keys: Sequence[str], fields: Sequence[str]) -> DataFrame:
    arr = F.array(*[F.struct(F.lit(m).alias("measure"),
                             *[F.col(f"{short}_{f}").alias(f) for f in fields])
                    for m, short in (("age", "age"), ("length_of_stay", "los"))])
    return stats.select(*keys, F.explode(arr).alias("_m")).select(*keys, "_m.*")


def mean_sd(stats: DataFrame, keys: Sequence[str] = ("label",)) -> DataFrame:
    out = _measures(stats, keys, ("n", "mean", "sd"))
    return out.withColumn("n", F.col("n").cast("bigint"))


def median_iqr(stats: DataFrame, keys: Sequence[str] = ("label",)) -> DataFrame:
    return _measures(stats, keys, ("q25", "q50", "q75"))


def comorbidity_counts(stats: DataFrame, keys: Sequence[str] = ("stratum", "label")) -> DataFrame:
    return stats.select(*keys, F.col("n").cast("bigint").alias("n"),
                        F.col("cancer").cast("bigint").alias("n_cancer"))


def stay_length_bands(stats: DataFrame, keys: Sequence[str] = ("stratum", "label")) -> DataFrame:
    """Stays under one day, one to two days, over two days; shares of all stays."""
    return _unpivot(stats, keys, "band", [("<24h", F.col("band_lt1")),
                                          ("24h-48h", F.col("band_1_2")),
                                          (">48h", F.col("band_gt2"))])
