"""Exact half-up rounding of ratios, averages and percentages.

Rounding a binary double to two places is not exact (``round(1.005, 2)``
depends on the representation), so every reported ratio is computed in
integer arithmetic::

    round_half_up(scale * a / b, 2) = sign(a) * ((200*|scale*a| + b) div 2b) / 100

The final division by 100 is the only floating-point step, which makes
results identical on any engine that follows IEEE 754.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_DEC = "decimal(38,0)"


def _as_col(x) -> Column:
    return x if isinstance(x, Column) else F.lit(x)


def exact_div(a: Column, b: Column) -> Column:
    """Integral quotient of non-negative integral decimals, computed exactly.

    ``a - pmod(a, b)`` is a multiple of ``b``, so the decimal division has no
    rounding step.
    """
    return ((a - F.pmod(a, b)) / b).cast(_DEC)


def half_up(num, den, scale: int = 1) -> Column:
    """``round_half_up(scale * num / den, 2)`` as a double; NULL when ``den`` is 0 or NULL.

    ``num`` and ``den`` must be integral (counts, sums of counts, microseconds)
    and ``den`` non-negative. Values are widened to ``decimal(38,0)`` so sums
    of microseconds cannot overflow.
    """
    n = _as_col(num).cast(_DEC) * F.lit(scale).cast(_DEC)
    d = _as_col(den).cast(_DEC)
    mag = (F.abs(n) * F.lit(200).cast(_DEC) + d).cast(_DEC)
    q = exact_div(mag, (d * F.lit(2).cast(_DEC)).cast(_DEC))
    value = (F.signum(n) * q.cast("double")) / F.lit(100.0)
    return F.when(d != 0, value).cast("double")


def pct(num, den) -> Column:
    """Percentage ``100 * num / den`` rounded half-up to 2 places."""
    return half_up(num, den, 100)


def ratio(num, den) -> Column:
    """Ratio ``num / den`` rounded half-up to 2 places."""
    return half_up(num, den, 1)
