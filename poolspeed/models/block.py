"""Batches of a few hundred pools as NumPy arrays, which tasks pass to vectorized models."""

from functools import cached_property

import numpy as np
import pyarrow as pa


class PoolBlock:
    """A batch of pools, with one row per pool and one column per projection month.

    ``block["wac"]`` is a column vector and ``block.t`` a row vector, so arithmetic on them
    broadcasts to one value per pool and month.
    """

    def __init__(self, rows: pa.RecordBatch, horizon: int):
        self.rows = rows
        self.horizon = horizon
        self.shape = (rows.num_rows, horizon)
        self.t = np.arange(horizon)

    def __getitem__(self, name: str) -> np.ndarray:
        return self.rows.column(name).to_numpy(zero_copy_only=False)[:, None]

    def where(self, mask: np.ndarray) -> "PoolBlock":
        """Return a block containing only the pools where ``mask`` is true."""
        return PoolBlock(self.rows.filter(mask), self.horizon)

    @cached_property
    def loan_month(self) -> np.ndarray:
        """The 1-based loan month for each pool and projection month."""
        return self["age"] + (self.t + 1.0)

    @cached_property
    def months_left(self) -> np.ndarray:
        """Months to maturity at each month boundary 0..horizon; 0 once a pool has matured."""
        remaining_term = self["original_term"] - self["age"]
        return np.maximum(remaining_term - np.arange(self.horizon + 1.0), 0.0)

    @cached_property
    def scheduled_factor(self) -> np.ndarray:
        """The fraction of the balance outstanding at each month boundary, without prepayments."""
        log_growth = np.log1p(self["wac"] / 12.0)
        annuity = np.where(
            log_growth > 0, -np.expm1(-self.months_left * log_growth), self.months_left
        )
        return annuity / annuity[:, :1]

    @cached_property
    def instalment_share(self) -> np.ndarray:
        """Scheduled principal as a fraction of each month's opening balance."""
        rate = self["wac"] / 12.0
        term = np.maximum(self.months_left[:, :-1], 1.0)
        with np.errstate(over="ignore"):
            return np.divide(
                rate, np.expm1(term * np.log1p(rate)), out=1.0 / term, where=rate > 0
            )


class Runoff:
    """The monthly cash flows of a block at the given speeds, per unit of starting balance."""

    def __init__(self, block: PoolBlock, smm: np.ndarray):
        self._block = block
        self._smm = smm
        self._survival = np.ones((block.shape[0], block.horizon + 1))
        np.cumprod(1.0 - smm, axis=1, out=self._survival[:, 1:])
        self.balance = block.scheduled_factor * self._survival
        self.opening = self.balance[:, :-1]

    @property
    def interest(self) -> np.ndarray:
        """Monthly interest on the opening balance."""
        return self.opening * (self._block["wac"] / 12.0)

    @cached_property
    def exposure(self) -> np.ndarray:
        """The balance after scheduled principal, which is the amount available to prepay."""
        return self._block.scheduled_factor[:, 1:] * self._survival[:, :-1]

    @property
    def scheduled(self) -> np.ndarray:
        """Scheduled principal."""
        return self.opening * self._block.instalment_share

    @property
    def prepaid(self) -> np.ndarray:
        """Prepaid principal."""
        return self._smm * self.exposure

    @property
    def principal_with_balloon(self) -> np.ndarray:
        """Total principal, with the remaining balance paid as a balloon in the final month."""
        principal = self.opening - self.balance[:, 1:]
        principal[:, -1] = self.opening[:, -1]
        return principal

    @property
    def cash(self) -> np.ndarray:
        """Total cash flow: interest plus principal, including the final balloon payment."""
        return self.interest + self.principal_with_balloon
