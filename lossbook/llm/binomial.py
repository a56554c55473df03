"""Exact one-sided confidence bounds for a binomial proportion."""

import math

import numpy as np


def lower_tail(successes: int, trials: int, p: float) -> float:
    """Return the binomial CDF, P(X <= ``successes``), for ``p`` strictly between 0 and 1."""
    if successes >= trials:
        return 1.0
    # Terms further than this from the largest one are negligible at double precision.
    radius = int(12 * math.sqrt(trials * p * (1 - p))) + 60
    mode = int(trials * p)
    first = max(0, min(successes, mode) - radius)
    last = min(successes, mode + radius)
    log_first = (
        math.lgamma(trials + 1)
        - math.lgamma(first + 1)
        - math.lgamma(trials - first + 1)
        + first * math.log(p)
        + (trials - first) * math.log1p(-p)
    )
    counts = np.arange(first, last, dtype=np.float64)
    log_ratios = np.log((trials - counts) / (counts + 1) * p / (1 - p))
    return min(
        1.0, float(np.exp(log_first + np.append(0.0, np.cumsum(log_ratios))).sum())
    )


def upper_bound(successes: int, trials: int, alpha: float) -> float:
    """Return the one-sided Clopper-Pearson upper bound at confidence level ``1 - alpha``."""
    low, high = 0.0, 1.0
    for _ in range(40):
        mid = (low + high) / 2
        low, high = (
            (mid, high) if lower_tail(successes, trials, mid) > alpha else (low, mid)
        )
    return high
