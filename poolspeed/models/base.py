"""Model interfaces used by the projection and cash-flow operators."""

import operator
from abc import ABC, abstractmethod
from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column

from poolspeed.functions.rules import UINT32_MAX
from poolspeed.functions.speeds import cpr_to_smm
from poolspeed.models.block import PoolBlock

LOAN_TERMS = ("age", "original_term", "balance", "wac")


class Month(NamedTuple):
    """Columns for one pool and projection month. Tape columns can also be referenced by name."""

    t: Column
    loan_month: Column
    mortgage_rate: Column


def cpr_array_to_smm(cpr: np.ndarray) -> np.ndarray:
    """Convert an array of CPR values to SMM."""
    return 1.0 - np.power(1.0 - cpr, 1.0 / 12.0)


@dataclass(frozen=True)
class Model(ABC):
    """An immutable model. ``model_version`` is audit metadata and does not affect calculations."""

    model_version: int = field(default=0, kw_only=True)

    needs_scenario = False
    inputs = LOAN_TERMS
    outputs = ("smm",)

    def __post_init__(self) -> None:
        if not 0 <= operator.index(self.model_version) <= UINT32_MAX:
            raise ValueError(
                f"model version must be in 0..{UINT32_MAX}, got {self.model_version}"
            )

    @abstractmethod
    def smm_matrix(self, block: PoolBlock, rates: np.ndarray | None) -> np.ndarray:
        """Return SMM per pool and month. ``rates`` broadcasts to that shape; None if unused."""


class FormulaModel(Model):
    """A stateless model: each month is computed independently, so it runs inside the JVM."""

    @abstractmethod
    def cpr(self, month: Month) -> Column:
        """Return the annualized prepayment rate (CPR) for ``month``."""

    def smm(self, month: Month) -> Column:
        """Return the monthly prepayment rate (SMM) for ``month``."""
        return cpr_to_smm(self.cpr(month))


class PathModel(Model):
    """A path-dependent model: it carries state between months, so it computes whole paths."""

    @abstractmethod
    def paths(
        self, block: PoolBlock, rates: np.ndarray | None
    ) -> Mapping[str, np.ndarray]:
        """Return a pools-by-months matrix for each name in ``outputs``."""

    def smm_matrix(self, block: PoolBlock, rates: np.ndarray | None) -> np.ndarray:
        return self.paths(block, rates)["smm"]
