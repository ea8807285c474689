"""Models driven by the refinancing incentive: a pool's coupon minus the market rate."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from poolspeed.functions.speeds import scurve_cpr
from poolspeed.models.base import FormulaModel, Month, PathModel, cpr_array_to_smm
from poolspeed.models.block import PoolBlock
from poolspeed.status import INVALID_SCURVE_MESSAGE


def seasoning_ramp(
    loan_month: np.ndarray, seasoning_months: np.ndarray | float
) -> np.ndarray:
    """Return the seasoning multiplier: a loan's speed as a fraction of its fully seasoned speed."""
    return np.minimum(loan_month / np.maximum(seasoning_months, 1.0), 1.0)


def logistic(x: np.ndarray) -> np.ndarray:
    """Compute the standard logistic function; very negative inputs return exactly 0."""
    with np.errstate(over="ignore"):
        return 1.0 / (1.0 + np.exp(-x))


@dataclass(frozen=True)
class RefiSCurve(FormulaModel):
    """An S-curve where CPR rises from ``floor`` to ``ceiling`` as incentive passes ``midpoint``.

    New loans ramp up linearly over ``seasoning_months``; a value of 1 or less disables seasoning.
    """

    floor: float = 0.05
    ceiling: float = 0.45
    midpoint: float = 0.0075
    steepness: float = 400.0
    seasoning_months: float = 0.0

    needs_scenario = True

    def __post_init__(self) -> None:
        super().__post_init__()
        if not (
            np.isfinite(self.parameters).all() and 0 <= self.floor <= self.ceiling <= 1
        ):
            raise ValueError(f"{INVALID_SCURVE_MESSAGE}, got {self.parameters}")

    @property
    def parameters(self) -> tuple[float, ...]:
        """The five parameters, in the order of a configuration's ``scurve_`` columns."""
        values = (
            self.floor,
            self.ceiling,
            self.midpoint,
            self.steepness,
            self.seasoning_months,
        )
        return tuple(float(value) for value in values)

    def cpr(self, month: Month) -> Column:
        return scurve_cpr(
            F.col("wac") - month.mortgage_rate, month.loan_month, *self.parameters
        )

    def refinancing(self, incentive: np.ndarray) -> np.ndarray:
        """Return a seasoned pool's refinancing CPR, excluding the floor, at the given incentive."""
        return (self.ceiling - self.floor) * logistic(
            self.steepness * (incentive - self.midpoint)
        )

    def smm_at(self, incentive: np.ndarray, loan_month: np.ndarray) -> np.ndarray:
        """Return the SMM at the given incentives and loan months."""
        seasoning = seasoning_ramp(loan_month, self.seasoning_months)
        return cpr_array_to_smm(seasoning * (self.floor + self.refinancing(incentive)))

    def smm_matrix(self, block: PoolBlock, rates: np.ndarray | None) -> np.ndarray:
        return self.smm_at(block["wac"] - rates, block.loan_month)


@dataclass(frozen=True)
class Behavioral(PathModel):
    """An S-curve with multiplicative burnout and seasonality, as in Richard and Roll (1989).

    The curve's floor is housing turnover. The refinancing component decays by ``exp(-beta * X)``,
    where X is the pool's cumulative positive incentive over prior months. ``month_factors``
    starts with January, and ``start_month`` is the calendar month of ``t = 0``.
    """

    curve: RefiSCurve = RefiSCurve()
    beta: float = 0.0
    month_factors: tuple[float, ...] = (1.0,) * 12
    start_month: int = 1

    needs_scenario = True
    outputs = ("burnout", "smm", "cpr")

    def __post_init__(self) -> None:
        super().__post_init__()
        if not 0 <= self.beta < np.inf:
            raise ValueError(
                f"burnout strength must be finite and >= 0, got {self.beta}"
            )
        if len(self.month_factors) != 12 or not all(
            0 <= f < np.inf for f in self.month_factors
        ):
            raise ValueError(
                f"need twelve finite month factors >= 0, got {self.month_factors}"
            )
        if self.start_month not in range(1, 13):
            raise ValueError(f"start month must be in 1..12, got {self.start_month}")

    def components(self, block: PoolBlock, rates: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return turnover CPR, refinancing CPR before burnout, and the burnout multiplier."""
        incentive = block["wac"] - rates
        cumulative_incentive = np.zeros(block.shape)
        np.cumsum(
            np.maximum(incentive[:, :-1], 0.0), axis=1, out=cumulative_incentive[:, 1:]
        )
        seasonality = np.take(self.month_factors, (self.start_month - 1 + block.t) % 12)
        scale = (
            seasoning_ramp(block.loan_month, self.curve.seasoning_months) * seasonality
        )
        refinancing = scale * self.curve.refinancing(incentive)
        return (
            scale * self.curve.floor,
            refinancing,
            np.exp(-self.beta * cumulative_incentive),
        )

    def paths(
        self, block: PoolBlock, rates: np.ndarray | None
    ) -> dict[str, np.ndarray]:
        turnover, refinancing, burnout = self.components(block, rates)
        cpr = np.minimum(turnover + refinancing * burnout, 1.0)
        return {"burnout": burnout, "smm": cpr_array_to_smm(cpr), "cpr": cpr}
