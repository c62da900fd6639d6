"""Study flow chart: how many stays and patients each selection criterion leaves.

Every stay is reduced to the number of criteria it meets in a row. Counting the
stays of each patient that get so far gives stays (their sum) and patients (those
with one or more) of all steps in one pass, without a distinct count.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def steps_reached(criteria: Sequence[Column]) -> Column:
    """How many of ``criteria`` hold in a row from the first on; null fails."""
    reached = F.lit(len(criteria))
    for nth, criterion in reversed(list(enumerate(criteria))):
        reached = F.when(criterion, reached).otherwise(nth)
    return reached


def attrition(stays: DataFrame, studies: Mapping[str, Column], names: Sequence[str]) -> DataFrame:
    """``stays``, ``patients`` and ``removed`` stays for each study and criterion, zeros included.

    ``studies`` gives the steps that a stay reaches in each study, ``names`` those of the criteria.
    """
    cells = [(study, step) for study in studies for step in range(1, len(names) + 1)]
    column = "{}_{}".format
    each = stays.groupBy("patient_id").agg(*(F.count_if(studies[study] >= step).alias(column(study, step)) for study, step in cells))
    sums = each.agg(*(F.struct(F.coalesce(F.sum(column(*c)), F.lit(0)).alias("stays"),
                               F.count_if((F.col(column(*c)) > 0) & F.col("patient_id").isNotNull()).alias("patients")).alias(column(*c)) for c in cells))
    left = lambda study, step: F.col(column(study, step))["stays"]
    rows = [F.struct(F.lit(study).alias("study"), F.lit(step).alias("step"), F.lit(names[step - 1]).alias("criterion"), left(study, step).alias("stays"),
                     F.col(column(study, step))["patients"].alias("patients"), (left(study, max(1, step - 1)) - left(study, step)).alias("removed"))
            for study, step in cells]
    return sums.select(F.inline(F.array(*rows)))
