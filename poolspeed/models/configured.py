"""Config-driven models, built from a config mapping or from per-row config columns."""

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from poolspeed.functions.speeds import RAMP_MONTHS, RAMP_STEP, psa_cpr, scurve_cpr
from poolspeed.models.age_driven import ConstCpr, Psa
from poolspeed.models.base import (
    LOAN_TERMS,
    FormulaModel,
    Model,
    Month,
    cpr_array_to_smm,
)
from poolspeed.models.block import PoolBlock
from poolspeed.models.rate_driven import (
    Behavioral,
    RefiSCurve,
    logistic,
    seasoning_ramp,
)

# Values of ``model_type`` in a configuration.
CONST_CPR = "CONST_CPR"
PSA = "PSA"
REFI_SCURVE = "REFI_SCURVE"
# The type of a stored behavioral fit, which has more parameters than the config table supports.
BEHAVIORAL = "BEHAVIORAL"

SCURVE_COLUMNS = (
    "scurve_floor",
    "scurve_ceiling",
    "scurve_midpoint",
    "scurve_steepness",
    "scurve_seasoning_months",
)
SCURVE_SCHEMA = ", ".join(f"{name} double" for name in SCURVE_COLUMNS)
PARAMETER_COLUMNS = ("model_type", "param", *SCURVE_COLUMNS)


def model_from_config(config: Mapping) -> Model:
    """Build a model from a configuration or a stored fit; raise ``ValueError`` if it is invalid."""

    def get_param(name: str) -> float:
        return np.nan if config.get(name) is None else config[name]

    version = config.get("model_version") or 0
    if config.get("model_type") == BEHAVIORAL:
        curve = RefiSCurve(*map(get_param, SCURVE_COLUMNS))
        factors = config.get("month_factors") or ()
        start_month = config.get("start_month") or 1
        return Behavioral(
            curve, get_param("beta"), tuple(factors), start_month, model_version=version
        )
    registry = {
        CONST_CPR: (ConstCpr, ["param"]),
        PSA: (Psa, ["param"]),
        REFI_SCURVE: (RefiSCurve, SCURVE_COLUMNS),
    }
    if config.get("model_type") not in registry:
        raise ValueError(f"unknown model type: {config.get('model_type')!r}")
    model_cls, param_names = registry[config["model_type"]]
    return model_cls(*map(get_param, param_names), model_version=version)


@dataclass(frozen=True)
class ConfiguredModel(FormulaModel):
    """Reads its type and parameters from each row, so one pass can mix any valid configurations.

    If no row uses an S-curve, set ``needs_scenario=False`` so that coupon and rates are optional.
    """

    needs_scenario: bool = True

    inputs = (*LOAN_TERMS, *PARAMETER_COLUMNS)

    def cpr(self, month: Month) -> Column:
        model_type = F.col("model_type")
        cpr = F.when(model_type == CONST_CPR, F.col("param"))
        cpr = cpr.when(model_type == PSA, psa_cpr("param", month.loan_month))
        if not self.needs_scenario:
            return cpr
        incentive = F.col("wac") - month.mortgage_rate
        return cpr.otherwise(scurve_cpr(incentive, month.loan_month, *SCURVE_COLUMNS))

    def smm_matrix(self, block: PoolBlock, rates: np.ndarray | None) -> np.ndarray:
        model_type = block["model_type"][:, 0]
        cpr = np.repeat(block["param"], block.horizon, axis=1)

        psa_block = block.where(model_type == PSA)
        ramp_month = np.minimum(psa_block.loan_month, RAMP_MONTHS)
        cpr[model_type == PSA] = np.minimum(
            psa_block["param"] * RAMP_STEP * ramp_month, 1.0
        )

        if self.needs_scenario:
            scurve_block = block.where(model_type == REFI_SCURVE)
            floor, ceiling, midpoint, steepness, seasoning_months = (
                scurve_block[name] for name in SCURVE_COLUMNS
            )
            response = logistic(steepness * (scurve_block["wac"] - rates - midpoint))
            seasoned_cpr = floor + (ceiling - floor) * response
            cpr[model_type == REFI_SCURVE] = (
                seasoning_ramp(scurve_block.loan_month, seasoning_months) * seasoned_cpr
            )
        return cpr_array_to_smm(cpr)
