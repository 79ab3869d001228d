"""Activity measures, threshold labels and the per-cell vote."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from gridpulse.sources.schemas import MEASURES

MEASURES_COLUMNS = MEASURES

LIVING = "living"
WORKING = "working"
NONE = "none"


def row_total(null_as_zero: bool = True) -> Column:
    """Unweighted sum of the five measures; nulls count as 0."""
    cols = [F.coalesce(F.col(c), F.lit(0.0)) if null_as_zero else F.col(c) for c in MEASURES]
    return reduce(lambda a, b: a + b, cols)


def label_by_thresholds(value: Column, lo: Column, avg: Column, hi: Column) -> Column:
    """'living' if lo <= v < avg; 'working' if avg <= v <= hi; else 'none'.

    NaN anywhere gives 'none' (SQL would order NaN above every number).
    """
    nan = F.isnan(value) | F.isnan(lo) | F.isnan(avg) | F.isnan(hi)
    return (
        F.when(nan, F.lit(NONE))
        .when((value >= lo) & (value < avg), F.lit(LIVING))
        .when((value >= avg) & (value <= hi), F.lit(WORKING))
        .otherwise(F.lit(NONE))
    )


def label_flags(label: Column) -> tuple[Column, Column]:
    """0/1 flags (is_living, is_working)."""
    return (
        F.when(label == LIVING, 1).otherwise(0),
        F.when(label == WORKING, 1).otherwise(0),
    )


def majority_label(living_votes: Column, working_votes: Column, literal: bool = False) -> Column:
    """'living' on more living votes; otherwise 'working'.

    Corrected rules need at least one working vote for 'working' and give
    'none' to a cell without votes; the literal rules give 'working' then.
    """
    if literal:
        return F.when(living_votes > working_votes, F.lit(LIVING)).otherwise(F.lit(WORKING))
    return (
        F.when(living_votes > working_votes, F.lit(LIVING))
        .when(working_votes >= 1, F.lit(WORKING))
        .otherwise(F.lit(NONE))
    )
