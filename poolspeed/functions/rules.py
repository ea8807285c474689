"""Row-level validation rules. Null and NaN values never pass a range check or rule."""

import math
import operator
from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

# Ages, terms and version numbers are unsigned 32-bit integers.
UINT32_MAX = 2**32 - 1


class ValidationRule(NamedTuple):
    """A condition that valid rows satisfy, and the rejection reason for rows that fail it."""

    reason: str
    holds: Column


def all_rules_pass(rules: Sequence[ValidationRule]) -> Column:
    """Combine the rules with a plain AND, so Spark can push the predicate down to the scan."""
    return reduce(operator.and_, (rule.holds for rule in rules))


def first_failure_reason(rules: Sequence[ValidationRule]) -> Column:
    """Return the reason for the first rule a row fails, or null if it passes them all."""
    return F.coalesce(
        *(F.when(is_false_or_null(rule.holds), rule.reason) for rule in rules)
    )


def is_false_or_null(condition: Column) -> Column:
    """Check that ``condition`` is false or null."""
    return ~F.coalesce(condition, F.lit(False))


def is_finite(value: Column) -> Column:
    """Check that ``value`` is finite. Spark orders NaN above infinity, so NaN fails too."""
    return (value > -math.inf) & (value < math.inf)


def is_positive(value: Column) -> Column:
    """Check that ``value`` is positive and finite."""
    return (value > 0.0) & (value < math.inf)


def is_fraction(value: Column) -> Column:
    """Check that ``value`` is in [0, 1], the valid range for rates and speeds."""
    return value.between(0.0, 1.0)


def is_uint32(value: Column) -> Column:
    """Check that ``value`` is in the uint32 range used for ages, terms and version numbers."""
    return value.between(0, UINT32_MAX)
