"""Mortgage prepayment analytics on Spark: speeds, cash flows, valuation and calibration."""

import sys

from pyspark import cloudpickle

from poolspeed.functions.speeds import cpr_to_smm, smm_to_cpr
from poolspeed.functions.sql import register_sql
from poolspeed.models import (
    Behavioral,
    Model,
    RefiSCurve,
    const_cpr,
    model_from_config,
    psa,
)
from poolspeed.operators.cashflows import add_cashflows, project_cashflows
from poolspeed.operators.projection import (
    month_grid,
    project,
    project_models,
    project_paths,
)
from poolspeed.operators.tape import pool_rejects, pool_tape
from poolspeed.session import build_session
from poolspeed.sources.output import Output
from poolspeed.sources.tables import tape_from_columns

__version__ = "0.1.0"

__all__ = [
    "Behavioral",
    "Model",
    "Output",
    "RefiSCurve",
    "build_session",
    "const_cpr",
    "cpr_to_smm",
    "model_from_config",
    "month_grid",
    "pool_rejects",
    "pool_tape",
    "project",
    "project_cashflows",
    "project_models",
    "project_paths",
    "psa",
    "register_sql",
    "smm_to_cpr",
    "tape_from_columns",
]

# Pickle functions by value and ship them with tasks, so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
