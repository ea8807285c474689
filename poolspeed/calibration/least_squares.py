"""Distributed weighted nonlinear least squares with bound constraints.

A Levenberg-Marquardt step only needs the Gram matrix of the Jacobian and residuals. That matrix is
a sum over rows, so Spark computes it in one pass and collects only a few hundred values to the
driver.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

GramFunction = Callable[[np.ndarray, pa.RecordBatch], np.ndarray]
Evaluator = Callable[[Sequence[np.ndarray]], Sequence[np.ndarray]]

MAX_STEPS = 500
_MIN_DAMPING, _MAX_DAMPING = 1e-9, 1e6
_MAX_SMALL_IMPROVEMENTS = 2
_SCAN_POINTS = 41
_LOCAL_SCAN_FACTORS = np.geomspace(0.75, 4 / 3, 12)
# Early stopping: end the search after _PATIENCE consecutive generations without improvement, plus
# one per _MINIMA_PER_GENERATION distinct initial minima, as many minima indicate a rough surface.
_PATIENCE, _MINIMA_PER_GENERATION = 2, 5
_NUM_PARENTS = 8
# Relative tolerances: errors within _EQUAL are equal; parents must differ by more than _DISTINCT.
_EQUAL, _DISTINCT = 1e-4, 2e-3


class NotConvergedError(ArithmeticError):
    """Raised when the optimizer has not converged after ``MAX_STEPS`` iterations."""


class Solution(NamedTuple):
    """Parameters with their weighted sum of squared residuals."""

    parameters: np.ndarray
    squared_error: float
    converged: bool = False


def make_distributed_evaluator(
    gram: GramFunction, observations_df: DataFrame
) -> Evaluator:
    """Build an evaluator that computes all candidates' Gram matrices in one pass over the data."""

    def evaluate(candidates: Sequence[np.ndarray]) -> np.ndarray:
        size = len(candidates[0]) + 1

        def sum_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            sums = np.zeros((len(candidates), size, size))
            for batch in batches:
                sums += [gram(candidate, batch) for candidate in candidates]
            yield pa.record_batch({"slot": np.arange(sums.size), "value": sums.ravel()})

        partial_sums_df = observations_df.mapInArrow(
            sum_partition, "slot bigint, value double"
        )
        totals = sorted(partial_sums_df.groupBy("slot").agg(F.sum("value")).collect())
        return np.array([value for _, value in totals]).reshape(-1, size, size)

    return evaluate


def minimize(
    evaluate: Evaluator,
    starts: Sequence[np.ndarray],
    bounds: np.ndarray,
    tolerance: float,
) -> Solution:
    """Optimize from all ``starts`` in shared passes over the data and return the best solution.

    Each Gram matrix has the residual in its last row and column. ``bounds`` has one row of lower
    and one of upper bounds. Raises :class:`NotConvergedError` if the best fit has not converged.
    """
    best = min(
        _run_descents(evaluate, starts, bounds, tolerance),
        key=attrgetter("squared_error"),
    )
    if not best.converged:
        raise NotConvergedError(f"the fit was still improving after {MAX_STEPS} steps")
    return best


def search(
    spark: SparkSession,
    gram: GramFunction,
    cells: pa.RecordBatch,
    draw_starts: Callable[[np.random.Generator], np.ndarray],
    bounds: np.ndarray,
    tolerance: float,
) -> list[Solution]:
    """Return the lowest distinct minima over a bounded batch of ``cells``, best first.

    Executors optimize a generation of random starting points, then refine the best results by
    coordinate search to escape local minima. Each later generation applies crossover to the best
    minima so far and new random points, which finds the narrow basins that large payoffs create in
    the loss surface.
    """

    def evaluate(candidates: Sequence[np.ndarray]) -> list[np.ndarray]:
        return [gram(candidate, cells) for candidate in candidates]

    def descend(start: np.ndarray) -> Solution:
        return _run_descents(evaluate, [start], bounds, tolerance)[0]

    def refine(start: np.ndarray) -> Solution:
        return _refine_by_coordinate_search(evaluate, start, bounds, tolerance)

    def refine_best(solutions: list[Solution]) -> list[Solution]:
        return _solve_on_executors(
            spark,
            refine,
            [solution.parameters for solution in solutions[:_NUM_PARENTS]],
        )

    rng = np.random.default_rng(0)
    stalled_generations = 0
    solutions = _deduplicate_solutions(
        _solve_on_executors(spark, descend, draw_starts(rng))
    )
    minima, patience = (
        _deduplicate_solutions(refine_best(solutions)),
        _PATIENCE + len(solutions) // _MINIMA_PER_GENERATION,
    )
    while stalled_generations < patience:
        starts = _crossover(
            [minimum.parameters for minimum in minima], draw_starts(rng), rng
        )
        solutions = _deduplicate_solutions(_solve_on_executors(spark, descend, starts))
        previous_best, minima = (
            minima[0],
            _deduplicate_solutions(minima + refine_best(solutions))[:_NUM_PARENTS],
        )
        stalled_generations = (
            stalled_generations + 1
            if _is_within_tolerance(_EQUAL, minima[0], previous_best)
            else 0
        )
    return minima


def _solve_on_executors(
    spark: SparkSession,
    solve: Callable[[np.ndarray], Solution],
    starts: Sequence[np.ndarray],
) -> list[Solution]:
    @F.arrow_udf("array<double>")
    def solve_udf(indices: pa.Array) -> pa.Array:
        solutions = (solve(starts[index]) for index in indices.to_pylist())
        return pa.array(
            [[solution.squared_error, *solution.parameters] for solution in solutions]
        )

    rows = spark.range(len(starts)).select(solve_udf("id")).collect()
    return [Solution(np.array(values[1:]), values[0]) for (values,) in rows]


def _refine_by_coordinate_search(
    evaluate: Evaluator, start: np.ndarray, bounds: np.ndarray, tolerance: float
) -> Solution:
    """Alternate a full-range scan of each parameter with a descent until neither improves the fit."""
    best = Solution(start, evaluate([start])[0][-1, -1])
    grid_points = np.linspace(*bounds, _SCAN_POINTS)
    while True:
        current = best.parameters
        for axis_mask in np.eye(len(current), dtype=bool):
            local_points = np.clip(current * _LOCAL_SCAN_FACTORS[:, None], *bounds)
            candidates = np.vstack(
                [
                    current,
                    np.where(
                        axis_mask, np.vstack([grid_points, local_points]), current
                    ),
                ]
            )
            current = candidates[
                np.argmin([gram[-1, -1] for gram in evaluate(candidates)])
            ]
        (refined,) = _run_descents(evaluate, [current], bounds, tolerance)
        if _is_within_tolerance(_EQUAL, refined, best):
            return refined
        best = refined


class _DescentState:
    """State of one Levenberg-Marquardt run. After a rejected step, tries several higher dampings."""

    def __init__(self, parameters: np.ndarray, gram: np.ndarray):
        self.parameters, self.gram = parameters, gram
        self.dampings, self.small_gains = [1e-4], 0

    @property
    def converged(self) -> bool:
        return (
            self.small_gains == _MAX_SMALL_IMPROVEMENTS
            or self.dampings[0] > _MAX_DAMPING
        )

    def propose(self, bounds: np.ndarray) -> list[np.ndarray]:
        return [
            _step(self.parameters, self.gram, bounds, damping)
            for damping in self.dampings
        ]

    def learn(
        self, candidates: list[np.ndarray], grams: list[np.ndarray], tolerance: float
    ):
        best_index = int(np.argmin([gram[-1, -1] for gram in grams]))
        improvement = self.gram[-1, -1] - grams[best_index][-1, -1]
        if improvement > 0:
            self.parameters, self.gram = candidates[best_index], grams[best_index]
            self.dampings = [max(self.dampings[best_index] / 10, _MIN_DAMPING)]
        else:
            self.dampings = [self.dampings[-1] * factor for factor in (10, 100, 1000)]
        if abs(improvement) <= tolerance * self.gram[-1, -1]:
            self.small_gains += 1
        elif improvement > 0:
            self.small_gains = 0


def _run_descents(
    evaluate: Evaluator,
    starts: Sequence[np.ndarray],
    bounds: np.ndarray,
    tolerance: float,
) -> list[Solution]:
    states = [
        _DescentState(*args) for args in zip(starts, evaluate(starts), strict=True)
    ]
    for _ in range(MAX_STEPS):
        proposals = {
            state: state.propose(bounds) for state in states if not state.converged
        }
        if not proposals:
            break
        grams = iter(
            evaluate(
                [
                    candidate
                    for candidates in proposals.values()
                    for candidate in candidates
                ]
            )
        )
        for state, candidates in proposals.items():
            state.learn(candidates, [next(grams) for _ in candidates], tolerance)
    return [
        Solution(state.parameters, float(state.gram[-1, -1]), state.converged)
        for state in states
    ]


def _step(
    start: np.ndarray, gram: np.ndarray, bounds: np.ndarray, damping: float
) -> np.ndarray:
    hessian = gram[:-1, :-1]
    neg_gradient = gram[:-1, -1]
    at_bound = np.where(neg_gradient < 0, start <= bounds[0], start >= bounds[1])
    free = ~at_bound & (hessian.diagonal() > 1e-200)
    scale = np.sqrt(hessian.diagonal()[free])
    damped_hessian = hessian[np.ix_(free, free)] / np.outer(
        scale, scale
    ) + damping * np.eye(len(scale))
    updated = start.copy()
    updated[free] += np.linalg.solve(damped_hessian, neg_gradient[free] / scale) / scale
    return np.clip(updated, *bounds)


def _is_within_tolerance(share: float, lower: Solution, higher: Solution) -> bool:
    return higher.squared_error <= (1.0 + share) * lower.squared_error


def _deduplicate_solutions(solutions: list[Solution]) -> list[Solution]:
    """Sort solutions by ascending error and deduplicate those with nearly equal errors."""
    distinct = []
    for solution in sorted(solutions, key=attrgetter("squared_error")):
        if not distinct or not _is_within_tolerance(_DISTINCT, distinct[-1], solution):
            distinct.append(solution)
    return distinct


def _crossover(
    parents: list[np.ndarray], random_starts: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Replace some parameters of each random start with values from two randomly chosen parents."""
    parent_a, parent_b = rng.choice(parents, (2, len(random_starts)))
    inherited = np.where(rng.random(random_starts.shape) < 0.75, parent_a, parent_b)
    mutation_rate = rng.uniform(0.05, 0.9, (len(random_starts), 1))
    return np.where(
        rng.random(random_starts.shape) < mutation_rate, random_starts, inherited
    )
