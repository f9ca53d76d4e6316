"""Column expressions for rounding, division and link functions."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_even(c, digits: int) -> Column:
    """Round to ``digits`` places, ties to even, on the binary value (as NumPy does).

    Spark's ``round``/``bround`` work on the decimal expansion, so 1.015
    gives 1.02 there; scaling and ``rint`` give 1.01 like NumPy.
    """
    scale = float(10 ** digits)
    return F.rint(col(c) * F.lit(scale)) / F.lit(scale)


def safe_div(num, den) -> Column:
    """num / den, NULL when den is zero or NULL."""
    return F.try_divide(col(num).cast("double"), col(den).cast("double"))


def div_or_zero(num, den) -> Column:
    """num / den, 0 when den is zero (the metric convention for empty classes)."""
    return F.coalesce(safe_div(num, den), F.lit(0.0))


def sigmoid(c) -> Column:
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-col(c)))


def pearson(x, y) -> Column:
    """Pearson correlation over rows where both are non-null; NULL if either side is constant.

    ``regr_*`` aggregates skip a row when either input is NULL (pairwise
    complete rows), and ``try_divide`` turns a zero variance into NULL
    instead of raising.
    """
    x, y = col(x), col(y)
    return F.try_divide(
        F.regr_sxy(y, x),
        F.sqrt(F.regr_sxx(y, x) * F.regr_syy(y, x)),
    )


def finite(value: float | None) -> float | None:
    if value is None or (isinstance(value, float) and (math.isnan(value) or math.isinf(value))):
        return None
    return value
