"""Validation statuses for pools, model configurations, scenarios and requests."""

OK = "ok"
NULL_ARGUMENT = "null argument"
INVALID_ARGUMENT = "invalid argument"
UNSUPPORTED = "unsupported operation"
SHORT_PATH = "short path"

# Numeric status codes exposed to callers.
CODES = {OK: 0, NULL_ARGUMENT: 1, INVALID_ARGUMENT: 2, UNSUPPORTED: 4, SHORT_PATH: 7}

# Error messages for invalid arguments. Python and Spark code share these format strings.
INVALID_CPR_MESSAGE = "CONST_CPR: annual CPR must be in [0, 1], got %.6f"
INVALID_SPEED_MESSAGE = "PSA: speed multiple must be >= 0, got %.6f"
INVALID_SCURVE_MESSAGE = (
    "REFI_SCURVE: parameters must be finite, with 0 <= floor <= ceiling <= 1"
)
INVALID_HORIZON_MESSAGE = "horizon must be at least 1 month, got %d"
