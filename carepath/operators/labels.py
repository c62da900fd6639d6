"""Stay labels per scope: precedence of the dominant set and the residual label."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carepath.functions.codes import flag_col
from carepath.spec import Study


def apply_flag_precedence(flags: DataFrame, study: Study, scope: str | None = None) -> DataFrame:
    """A stay with the dominant set (PE) loses the dominated sets, in this scope only."""
    dominant = F.col(flag_col(study.dominant_set, scope))
    return flags.withColumns({
        flag_col(n, scope): F.when(dominant == 1, F.lit(0)).otherwise(F.col(flag_col(n, scope)))
        for n in study.dominated_sets})


def derive_residual_flag(flags: DataFrame, study: Study, scope: str | None = None) -> DataFrame:
    """Residual label: index set present and none of the excluded sets (after precedence)."""
    cond = F.col(flag_col(study.index_set, scope)) == 1
    for n in study.residual_excludes:
        cond = cond & (F.col(flag_col(n, scope)) == 0)
    return flags.withColumn(flag_col(study.residual_label, scope),
                            F.when(cond, F.lit(1)).otherwise(F.lit(0)))


def final_labels(flags: DataFrame, study: Study, scope: str | None = None) -> DataFrame:
    """Precedence then residual, in one scope."""
    return derive_residual_flag(apply_flag_precedence(flags, study, scope), study, scope)
