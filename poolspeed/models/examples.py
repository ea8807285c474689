"""Two examples of user-defined, path-dependent models."""

import numpy as np

from poolspeed.models.base import cpr_array_to_smm
from poolspeed.models.block import PoolBlock
from poolspeed.models.rate_driven import RefiSCurve

MONTHLY_DECAY = 0.9
MEDIA_BOOST = 1.25


def fading_coupon(block: PoolBlock, rates: None) -> np.ndarray:
    """Return SMM for a CPR that starts at the coupon (must be in [0, 1]) and decays 10% a month."""
    cpr = np.empty(block.shape)
    cpr[:, :1] = block["wac"]
    for t in range(1, block.horizon):
        cpr[:, t] = MONTHLY_DECAY * cpr[:, t - 1]
    return cpr_array_to_smm(cpr)


def media_effect(block: PoolBlock, rates: np.ndarray) -> dict[str, np.ndarray]:
    """Return survival and SMM, scaling refinancing by survival and boosting it at new rate lows."""
    curve = RefiSCurve()
    refi_cpr = curve.refinancing(block["wac"] - rates)
    prior_min_rate = np.minimum.accumulate(rates, axis=-1)[..., :-1]
    refi_cpr[:, 1:] *= np.where(rates[..., 1:] < prior_min_rate, MEDIA_BOOST, 1.0)

    survival = np.ones(block.shape)
    smm = np.empty(block.shape)
    for t in range(block.horizon):
        if t > 0:
            survival[:, t] = survival[:, t - 1] * (1.0 - smm[:, t - 1])
        smm[:, t] = cpr_array_to_smm(curve.floor + refi_cpr[:, t] * survival[:, t])
    return {"survival": survival, "smm": smm}
