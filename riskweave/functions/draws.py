"""Keyed pseudo-random draws.

A draw is a pure function of (seed, salt, key): the same seed gives the
same value for a key under any partitioning, row order or rerun, unlike
``rand(seed)`` whose stream depends on partition layout.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_53 = float(2 ** 53)


def keyed_hash(seed: int, salt: str, *keys) -> Column:
    """64-bit xxHash of the seed/salt tag and the key columns."""
    cols = [F.col(k) if isinstance(k, str) else k for k in keys]
    return F.xxhash64(F.lit(f"{seed}:{salt}"), *cols)


def keyed_uniform(seed: int, salt: str, *keys) -> Column:
    """Uniform draw in the open interval (0, 1) from the top 53 bits of the keyed hash."""
    h = F.shiftrightunsigned(keyed_hash(seed, salt, *keys), 11)
    return (h.cast("double") + F.lit(0.5)) / F.lit(TWO_53)


def keyed_normal(seed: int, salt: str, *keys) -> Column:
    """Standard normal draw by Box-Muller from two keyed uniforms."""
    u1 = keyed_uniform(seed, salt + "#1", *keys)
    u2 = keyed_uniform(seed, salt + "#2", *keys)
    return F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(2.0 * math.pi) * u2)


def keyed_exponential(seed: int, salt: str, scale: float, *keys) -> Column:
    return F.lit(-scale) * F.log(keyed_uniform(seed, salt, *keys))


def keyed_beta_order(seed: int, salt: str, a: int, b: int, *keys) -> Column:
    """Beta(a, b) for integer a, b: the a-th smallest of a + b - 1 keyed uniforms."""
    n = a + b - 1
    us = F.array(*[keyed_uniform(seed, f"{salt}#{i}", *keys) for i in range(n)])
    return F.element_at(F.array_sort(us), a)


def keyed_choice(seed: int, salt: str, values: list[str], probs: list[float], *keys) -> Column:
    """Categorical draw: value i when the keyed uniform falls in its probability slice."""
    u = keyed_uniform(seed, salt, *keys)
    expr = None
    cum = 0.0
    for v, p in zip(values[:-1], probs[:-1]):
        cum += p
        expr = (F.when(u < F.lit(cum), F.lit(v)) if expr is None else expr.when(u < F.lit(cum), F.lit(v)))
    last = F.lit(values[-1])
    return last if expr is None else expr.otherwise(last)


def keyed_bernoulli(seed: int, salt: str, p: float, *keys) -> Column:
    return (keyed_uniform(seed, salt, *keys) < F.lit(p)).cast("int")
