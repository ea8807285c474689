"""Rate-independent prepayment models: constant CPR and the PSA ramp."""

from abc import abstractmethod
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from poolspeed.functions.columns import double_array
from poolspeed.functions.speeds import RAMP_MONTHS, RAMP_STEP, cpr_to_smm, psa_cpr
from poolspeed.models.base import FormulaModel, Month, cpr_array_to_smm
from poolspeed.models.block import PoolBlock
from poolspeed.status import INVALID_CPR_MESSAGE, INVALID_SPEED_MESSAGE

SEASONED_AGE = RAMP_MONTHS - 1


class AgeDrivenModel(FormulaModel):
    """A model whose speed depends only on loan age and is constant from loan month 30.

    There are only 30 distinct paths, so lookup tables replace most per-pool computation.
    """

    @abstractmethod
    def ramp_cpr(self) -> np.ndarray:
        """Return the CPR for loan months 1 to 30."""

    def smm(self, month: Month) -> Column:
        # Spark constant-folds the plateau, so pow() is only evaluated for months on the ramp.
        plateau_smm = cpr_to_smm(
            self.cpr(month._replace(loan_month=F.lit(RAMP_MONTHS)))
        )
        ramp_smm = cpr_to_smm(self.cpr(month))
        return F.when(month.loan_month >= RAMP_MONTHS, plateau_smm).otherwise(ramp_smm)

    def smm_matrix(self, block: PoolBlock, rates: np.ndarray | None) -> np.ndarray:
        return self._smm_by_age(block.horizon)[
            np.minimum(block["age"][:, 0], SEASONED_AGE)
        ]

    def survival(self, age: Column, months: Column) -> Column:
        """Return the fraction of a pool that has not prepaid after the next ``months`` months."""
        monthly_survival = 1.0 - self._smm_by_age(RAMP_MONTHS)
        lookup_table = np.insert(np.cumprod(monthly_survival, axis=1), 0, 1.0, axis=1)
        lookup_months = F.least(months, F.lit(RAMP_MONTHS))
        index = (
            F.least(age, F.lit(SEASONED_AGE)) * lookup_table.shape[1] + lookup_months
        )
        plateau_survival = F.pow(
            float(monthly_survival[-1, -1]), months - lookup_months
        )
        return (
            F.get(double_array(lookup_table.ravel()), index.cast("int"))
            * plateau_survival
        )

    def mean_smm(self, age: Column, horizon: int) -> Column:
        """Return a pool's unweighted mean SMM over the horizon."""
        means = double_array(self._smm_by_age(horizon).mean(axis=1))
        return F.get(means, F.least(age, F.lit(SEASONED_AGE)).cast("int"))

    def _smm_by_age(self, horizon: int) -> np.ndarray:
        ages = np.add.outer(np.arange(RAMP_MONTHS), np.arange(horizon))
        return cpr_array_to_smm(self.ramp_cpr())[np.minimum(ages, SEASONED_AGE)]


@dataclass(frozen=True)
class ConstCpr(AgeDrivenModel):
    """A constant CPR for every pool and month."""

    annual_cpr: float

    def __post_init__(self) -> None:
        super().__post_init__()
        if not 0 <= self.annual_cpr <= 1:
            raise ValueError(INVALID_CPR_MESSAGE % self.annual_cpr)

    def cpr(self, month: Month) -> Column:
        return F.lit(float(self.annual_cpr))

    def ramp_cpr(self) -> np.ndarray:
        return np.full(RAMP_MONTHS, float(self.annual_cpr))


@dataclass(frozen=True)
class Psa(AgeDrivenModel):
    """A multiple of the standard PSA ramp. ``speed`` scales the CPR, which is capped at 1."""

    speed: float = 1.0

    def __post_init__(self) -> None:
        super().__post_init__()
        if np.isnan(self.speed) or self.speed < 0:
            raise ValueError(INVALID_SPEED_MESSAGE % self.speed)

    def cpr(self, month: Month) -> Column:
        return psa_cpr(float(self.speed), month.loan_month)

    def ramp_cpr(self) -> np.ndarray:
        return np.minimum(self.speed * RAMP_STEP * np.arange(1, RAMP_MONTHS + 1), 1.0)


def const_cpr(annual_cpr: float, model_version: int = 0) -> ConstCpr:
    """Create a constant-CPR model; ``annual_cpr`` must be in [0, 1]."""
    return ConstCpr(annual_cpr, model_version=model_version)


def psa(speed: float = 1.0, model_version: int = 0) -> Psa:
    """Create a PSA model; a ``speed`` of 1.5 means 150 PSA."""
    return Psa(speed, model_version=model_version)
