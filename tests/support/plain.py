"""Pure-Python reference implementations of the prepayment and cash flow formulas."""

import math
from typing import NamedTuple


class MonthlyCashFlow(NamedTuple):
    opening: float
    interest: float
    scheduled: float
    prepaid: float
    closing: float


def cpr_to_smm(cpr):
    return 1 - (1 - cpr) ** (1 / 12)


def psa_path(speed, age, horizon=360):
    return [
        cpr_to_smm(min(speed * 0.002 * min(age + t + 1, 30), 1)) for t in range(horizon)
    ]


def scurve_path(age, wac, rates, parameters=(0.05, 0.45, 0.0075, 400, 30)):
    floor, ceiling, midpoint, steepness, seasoning = parameters

    def compute_cpr(t, rate):
        refi_response = 1 / (
            1 + math.exp(min(-steepness * (wac - rate - midpoint), 700))
        )
        return min((age + t + 1) / max(seasoning, 1), 1) * (
            floor + (ceiling - floor) * refi_response
        )

    return [cpr_to_smm(compute_cpr(t, rate)) for t, rate in enumerate(rates)]


def amortize(pool, smm_path):
    """Return a pool's monthly cash flows until maturity or the end of ``smm_path``."""
    flows = []
    balance = pool["balance"]
    rate = pool["wac"] / 12
    for remaining_term, smm in zip(
        range(pool["original_term"] - pool["age"], 0, -1), smm_path
    ):
        payment = (
            balance * rate / (1 - (1 + rate) ** -remaining_term)
            if rate
            else balance / remaining_term
        )
        scheduled = balance if remaining_term == 1 else payment - balance * rate
        prepaid = smm * (balance - scheduled)
        closing = balance - scheduled - prepaid
        flows.append(
            MonthlyCashFlow(balance, balance * rate, scheduled, prepaid, closing)
        )
        balance = closing
    return flows


def price(flows, rates):
    """Return the price per 100 of balance, with any remaining balance repaid in the last month."""
    present_value = flows[-1].closing
    for flow, rate in reversed(list(zip(flows, rates))):
        present_value = (
            present_value + flow.interest + flow.scheduled + flow.prepaid
        ) / (1 + rate / 12)
    return 100 * present_value / flows[0].opening


def average_life(flows):
    """Return the average life in months, with any remaining balance repaid in the last month."""
    weighted_principal = sum(
        month * (f.scheduled + f.prepaid) for month, f in enumerate(flows, 1)
    )
    return (weighted_principal + len(flows) * flows[-1].closing) / flows[0].opening
