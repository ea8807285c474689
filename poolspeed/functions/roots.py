"""Root finding for many small problems at once, inside a task."""

from collections.abc import Callable

import numpy as np

_BISECTION_STEPS = 60


def bisect_first_true(
    reached: Callable[[np.ndarray], np.ndarray], low: np.ndarray, high: np.ndarray
) -> np.ndarray:
    """Element by element, the least x in [low, high] where ``reached(x)`` holds, else ``high``.

    ``reached`` must stay true once it has turned true.
    """
    high = np.where(reached(low), low, high)
    for _ in range(_BISECTION_STEPS):
        middle = (low + high) / 2.0
        hit = reached(middle)
        low = np.where(hit, low, middle)
        high = np.where(hit, middle, high)
    return high
