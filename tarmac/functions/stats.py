"""Exact tail probabilities for test statistics."""

from __future__ import annotations

import math
import sys

from pyspark import cloudpickle

# The functions travel to tasks with their code, so executors need no copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _beta_share(a: float, b: float, x: float) -> float:
    """The regularised incomplete beta function, by its continued fraction."""
    if x <= 0 or x >= 1:
        return float(x >= 1)
    if x > (a + 1) / (a + b + 2):
        return 1 - _beta_share(b, a, 1 - x)
    # 1 + s1 / (1 + s2 / (1 + ...)), evaluated from the front by Lentz's method.
    tiny, value, c, d = 1e-300, 1.0, 1.0, 0.0
    for i in range(1, 10_000):
        m = i // 2
        if i % 2:
            step = -(a + m) * (a + b + m) * x / ((a + 2 * m) * (a + 2 * m + 1))
        else:
            step = m * (b - m) * x / ((a + 2 * m - 1) * (a + 2 * m))
        d = 1 / ((1 + step * d) or tiny)
        c = (1 + step / c) or tiny
        value *= c * d
        if abs(c * d - 1) < 1e-15:
            break
    log_front = a * math.log(x) + b * math.log1p(-x) + math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b)
    return math.exp(log_front) / value / a


def t_upper_tail(t: float | None, degrees: float | None) -> float | None:
    """The chance that Student's t with these degrees of freedom is at least ``t``."""
    if t is None or degrees is None:
        return None
    tail = _beta_share(degrees / 2, 0.5, degrees / (degrees + t * t)) / 2
    return tail if t >= 0 else 1 - tail
