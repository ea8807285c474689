"""Prepayment models: immutable objects that compute a pool's monthly prepayment speeds."""

from poolspeed.models.age_driven import AgeDrivenModel, ConstCpr, Psa, const_cpr, psa
from poolspeed.models.base import FormulaModel, Model, Month, PathModel
from poolspeed.models.block import PoolBlock, Runoff
from poolspeed.models.configured import ConfiguredModel, model_from_config
from poolspeed.models.rate_driven import Behavioral, RefiSCurve

__all__ = [
    "AgeDrivenModel",
    "Behavioral",
    "ConfiguredModel",
    "ConstCpr",
    "FormulaModel",
    "Model",
    "Month",
    "PathModel",
    "PoolBlock",
    "Psa",
    "RefiSCurve",
    "Runoff",
    "const_cpr",
    "model_from_config",
    "psa",
]
