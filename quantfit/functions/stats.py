"""Scalar distribution functions for results sized by the number of terms.

These run on the driver over p-sized summaries only (never per data row).
"""

from __future__ import annotations

import math


def _fraction(a: float, b: float, x: float) -> float:
    """The continued fraction 1/(1 + d1/(1 + d2/(1 + ...))) of the incomplete beta function.

    It is evaluated from the inside out, twice as deep each time, until the value
    no longer changes.
    """
    def coefficient(n: int) -> float:
        m = n // 2
        scale = x / ((a + n - 1) * (a + n))
        return -(a + m) * (a + b + m) * scale if n % 2 else m * (b - m) * scale

    depth, last = 16, math.nan
    while True:
        inner = 1.0
        for n in range(depth, 0, -1):
            inner = 1.0 + coefficient(n) / inner
        if abs(inner - last) <= 1e-15 * abs(inner) or depth > 1 << 17:
            return 1.0 / inner
        depth, last = 2 * depth, inner


def betainc(a: float, b: float, x: float) -> float:
    """Regularised incomplete beta I_x(a, b)."""
    if x <= 0.0:
        return 0.0
    if x >= 1.0:
        return 1.0
    lbeta = math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b)
    front = math.exp(lbeta + a * math.log(x) + b * math.log1p(-x))
    if x < (a + 1.0) / (a + b + 2.0):
        return front * _fraction(a, b, x) / a
    return 1.0 - front * _fraction(b, a, 1.0 - x) / b


def t_two_sided_p(t: float, df: float) -> float | None:
    """P(|T| >= |t|) for Student's t on ``df`` degrees of freedom."""
    if t is None or df is None or df <= 0 or math.isnan(t):
        return None
    if math.isinf(t):
        return 0.0
    return betainc(df / 2.0, 0.5, df / (df + t * t))


def t_quantile(two_sided_p: float, df: float) -> float:
    """The t above zero that Student's t on ``df`` degrees of freedom exceeds in size with this probability."""
    low, high = 0.0, 1.0
    while t_two_sided_p(high, df) > two_sided_p:
        low, high = high, 2 * high
    while high - low > 1e-13 * high:
        middle = (low + high) / 2
        low, high = (middle, high) if t_two_sided_p(middle, df) > two_sided_p else (low, middle)
    return high


def f_upper_p(f: float, df1: float, df2: float) -> float:
    """P(F >= f) for an F-distributed value on ``df1`` and ``df2`` degrees of freedom."""
    return betainc(df2 / 2.0, df1 / 2.0, df2 / (df2 + df1 * f)) if f > 0 else 1.0
