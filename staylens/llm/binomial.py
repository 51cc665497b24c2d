"""Exact tail probabilities and confidence bounds for the binomial distribution."""

import math

import numpy as np


def binomial_cdf(successes: int, trials: int, p: float) -> float:
    """Return P(X <= `successes`) for X ~ Binomial(`trials`, `p`)."""
    if successes >= trials or p <= 0:
        return 1.0
    if p >= 1:
        return 0.0
    k = np.arange(1, successes + 1)
    log_ratios = np.log((trials - k + 1) / k * (p / (1 - p)))
    log_pmf = trials * math.log1p(-p) + np.concatenate([[0], np.cumsum(log_ratios)])
    return min(float(np.exp(log_pmf).sum()), 1.0)


def clopper_pearson_upper_bound(successes: int, trials: int, alpha: float) -> float:
    """Return the one-sided upper bound on the success probability at confidence `1 - alpha`."""
    low, high = 0.0, 1.0
    while high - low > 1e-12:
        mid = (low + high) / 2
        low, high = (
            (mid, high) if binomial_cdf(successes, trials, mid) > alpha else (low, mid)
        )
    return high
