"""Exact binomial tail probabilities and confidence bounds."""

import math

import numpy as np


def binomial_cdf(successes: int, trials: int, p: float) -> float:
    """Return the probability of at most `successes` in `trials` with success probability `p`."""
    if successes >= trials or p <= 0:
        return float(successes >= 0)
    if successes < 0 or p >= 1:
        return 0.0
    if successes > trials * p:
        return 1 - binomial_cdf(trials - successes - 1, trials, 1 - p)
    log_coefficient = (
        math.lgamma(trials + 1)
        - math.lgamma(successes + 1)
        - math.lgamma(trials - successes + 1)
    )
    log_pmf = (
        log_coefficient
        + successes * math.log(p)
        + (trials - successes) * math.log1p(-p)
    )
    # Truncate the sum: the remaining terms are negligible at double precision.
    counts = np.arange(successes, max(0, successes - 50 - 10 * math.isqrt(trials)), -1)
    ratios = counts * (1 - p) / ((trials - counts + 1) * p)
    return math.exp(log_pmf) * (1 + float(np.cumprod(ratios).sum()))


def clopper_pearson_upper_bound(successes: int, trials: int, alpha: float) -> float:
    """Return the Clopper-Pearson upper bound, which the true rate exceeds with probability at most `alpha`."""
    low, high = 0.0, 1.0
    for _ in range(50):
        mid = (low + high) / 2
        low, high = (
            (mid, high) if binomial_cdf(successes, trials, mid) > alpha else (low, mid)
        )
    return high
