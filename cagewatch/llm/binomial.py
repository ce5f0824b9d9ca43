"""Exact confidence bounds for a binomial proportion."""

from __future__ import annotations

import math

import numpy as np


def clopper_pearson_upper_bound(events: int, trials: int, significance: float) -> float:
    """Compute the one-sided Clopper-Pearson upper bound by bisection.

    The bound is the rate at which the probability of at most ``events`` in ``trials`` equals
    ``significance``, which must be below 0.5.
    """
    if events >= trials:
        return 1.0
    low, high = events / trials, 1.0
    for _ in range(50):
        middle = (low + high) / 2
        if middle < 1 and _binomial_cdf(events, trials, middle) > significance:
            low = middle
        else:
            high = middle
    return high


def _binomial_cdf(events: int, trials: int, rate: float) -> float:
    """Return the binomial CDF at ``events``. Assumes ``rate`` exceeds the observed rate."""
    log_pmf = (
        math.lgamma(trials + 1)
        - math.lgamma(events + 1)
        - math.lgamma(trials - events + 1)
        + events * math.log(rate)
        + (trials - events) * math.log1p(-rate)
    )
    # Terms shrink as the count decreases; truncate once they are negligible in double precision.
    counts = np.arange(events, max(events - 10 * math.isqrt(events) - 50, 0), -1)
    ratios = counts / (trials - counts + 1) * (1 - rate) / rate
    return math.exp(log_pmf) * (1 + np.cumprod(ratios).sum())
