"""Tests for model validation at construction time. No Spark session is required."""

import dataclasses
import math

import pytest

from poolspeed import Behavioral, RefiSCurve, const_cpr, model_from_config, psa


@pytest.mark.parametrize(
    ("build", "message"),
    [
        (lambda: const_cpr(1.5), r"annual CPR must be in \[0, 1\], got 1.500000"),
        (lambda: const_cpr(-0.01), "annual CPR"),
        (lambda: const_cpr(math.nan), "annual CPR"),
        (lambda: psa(-1), "speed multiple must be >= 0, got -1.000000"),
        (lambda: psa(math.nan), "speed multiple"),
        (lambda: psa(model_version=-1), "model version"),
        (lambda: psa(model_version=2**32), "model version"),
        (lambda: RefiSCurve(floor=0.5, ceiling=0.4), "floor <= ceiling"),
        (lambda: RefiSCurve(ceiling=1.1), "floor <= ceiling"),
        (lambda: RefiSCurve(steepness=math.inf), "finite"),
        (lambda: Behavioral(beta=-1), "burnout"),
        (lambda: Behavioral(month_factors=(1.0,) * 11), "twelve"),
        (lambda: Behavioral(start_month=0), "start month"),
        (
            lambda: model_from_config({"model_type": "psa", "param": 1.0}),
            "unknown model type",
        ),
        (
            lambda: model_from_config({"model_type": "PSA", "param": None}),
            "speed multiple",
        ),
    ],
)
def test_invalid_parameters_raise_value_error(build, message):
    with pytest.raises(ValueError, match=message):
        build()


def test_model_from_config_builds_specified_model():
    config = {
        "model_type": "PSA",
        "param": math.inf,
        "model_version": 3,
        "scurve_floor": -5,
    }
    assert model_from_config(config) == psa(math.inf, model_version=3)
    assert model_from_config({"model_type": "CONST_CPR", "param": 1.0}) == const_cpr(
        1.0
    )


def test_model_is_immutable():
    with pytest.raises(dataclasses.FrozenInstanceError):
        psa().speed = 2.0
