"""Prepayment speeds as column expressions.

SMM (single monthly mortality) is the fraction of a balance prepaid in one month, and CPR
(conditional prepayment rate) is its annualized form. Every argument may be a column, a column name
or a number.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from poolspeed.functions.columns import ColumnLike, as_column, clip_upper

# Standard PSA ramp: at 100 PSA, CPR increases by 0.2% per month until loan month 30.
RAMP_STEP = 0.002
RAMP_MONTHS = 30


def smm_to_cpr(smm: ColumnLike) -> Column:
    """Convert monthly SMM to annual CPR. There is no range check; null and NaN propagate."""
    return 1.0 - F.pow(1.0 - as_column(smm), 12.0)


def cpr_to_smm(cpr: ColumnLike) -> Column:
    """Convert annual CPR to monthly SMM. There is no range check; values above 1 return NaN."""
    return 1.0 - F.pow(1.0 - as_column(cpr), 1.0 / 12.0)


def ramp_month(loan_month: ColumnLike) -> Column:
    """Return the PSA ramp month: the 1-based loan month, capped at ``RAMP_MONTHS``."""
    return clip_upper(as_column(loan_month), RAMP_MONTHS)


def psa_cpr(speed: ColumnLike, loan_month: ColumnLike) -> Column:
    """Return the CPR at a multiple of the PSA ramp (1.0 is 100 PSA), capped at 1."""
    return clip_upper(as_column(speed) * RAMP_STEP * ramp_month(loan_month), 1.0)


def psa_multiple(cpr: ColumnLike, loan_month: ColumnLike) -> Column:
    """Convert a CPR to a multiple of the PSA ramp."""
    return as_column(cpr) / (RAMP_STEP * ramp_month(loan_month))


def scurve_cpr(
    incentive: ColumnLike,
    loan_month: ColumnLike,
    floor: ColumnLike,
    ceiling: ColumnLike,
    midpoint: ColumnLike,
    steepness: ColumnLike,
    seasoning_months: ColumnLike,
) -> Column:
    """Return CPR as a logistic function of refinancing incentive, scaled by the seasoning ramp."""
    floor = as_column(floor)
    ramp_length = F.greatest(as_column(seasoning_months), F.lit(1.0))
    seasoning = clip_upper(as_column(loan_month) / ramp_length, 1.0)
    exp_term = F.exp(
        -as_column(steepness) * (as_column(incentive) - as_column(midpoint))
    )
    return seasoning * (floor + (as_column(ceiling) - floor) / (1.0 + exp_term))
