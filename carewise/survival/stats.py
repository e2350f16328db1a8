"""Tail probabilities for the model's tests, on model-sized numbers."""

from __future__ import annotations

import math

Z_95 = 1.959964  # two-sided 95% normal quantile used for all limits


def normal_two_sided_p(z: float) -> float:
    """P(|Z| > |z|) for a standard normal Z."""
    return math.erfc(abs(z) / math.sqrt(2.0))


def chi2_upper_tail(x: float, df: int) -> float:
    """P(X > x) for a chi-squared X with integer ``df`` degrees of freedom (closed form series)."""
    if df <= 0:
        raise ValueError("df must be positive")
    if x <= 0:
        return 1.0
    half = x / 2.0
    if df % 2 == 0:
        term = math.exp(-half)
        total = term
        for k in range(1, df // 2):
            term *= half / k
            total += term
        return min(1.0, total)
    total = math.erfc(math.sqrt(half))
    log_half = math.log(half)
    for k in range(1, (df - 1) // 2 + 1):
        total += math.exp((k - 0.5) * log_half - half - math.lgamma(k + 0.5))
    return min(1.0, total)


def significance_mark(p: float | None) -> str:
    """'***' below 0.001, '**' below 0.01, '*' below 0.05, '.' below 0.1, else ''."""
    if p is None or math.isnan(p):
        return ""
    for cut, mark in ((0.001, "***"), (0.01, "**"), (0.05, "*"), (0.1, ".")):
        if p < cut:
            return mark
    return ""
