"""Distribution tails, quantiles and gamma-family functions as Spark columns.

Tail probabilities call Apache Commons Math, which ships with Spark, through
``java_method``; they are meant for result-sized tables (one row per model
term or test).  The gamma-family functions used per observation by iterative
fits are plain column arithmetic (recurrence plus asymptotic series), so they
stay inside whole-stage code generation.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_GAMMA = "org.apache.commons.math3.special.Gamma"
_BETA = "org.apache.commons.math3.special.Beta"
_ERF = "org.apache.commons.math3.special.Erf"


def _c(c: Column | str | float) -> Column:
    if isinstance(c, Column):
        return c
    if isinstance(c, str):
        return F.col(c)
    return F.lit(float(c))


def _java(cls: str, method: str, *args: Column) -> Column:
    return F.java_method(F.lit(cls), F.lit(method), *[a.cast("double") for a in args]).cast("double")


def _guard(value: Column, *inputs: Column) -> Column:
    ok = None
    for c in inputs:
        cond = c.isNotNull() & ~F.isnan(c.cast("double"))
        ok = cond if ok is None else ok & cond
    return F.when(ok, value)


def chi2_upper(x: Column | str, df: Column | str | float) -> Column:
    """P(X > x) for a chi-square variable with ``df`` degrees of freedom."""
    x, df = _c(x), _c(df)
    return _guard(_java(_GAMMA, "regularizedGammaQ", df / 2.0, F.greatest(x, F.lit(0.0)) / 2.0), x, df)


def f_upper(f: Column | str, d1: Column | str | float, d2: Column | str | float) -> Column:
    """P(X > f) for an F variable on (d1, d2) degrees of freedom."""
    f, d1, d2 = _c(f), _c(d1), _c(d2)
    x = d2 / (d2 + d1 * F.greatest(f, F.lit(0.0)))
    return _guard(_java(_BETA, "regularizedBeta", x, d2 / 2.0, d1 / 2.0), f, d1, d2)


def t_two_sided(t: Column | str, df: Column | str | float) -> Column:
    """Two-sided Student t p-value."""
    t = _c(t)
    return f_upper(t * t, 1.0, df)


def normal_two_sided(z: Column | str) -> Column:
    """Two-sided standard normal p-value, erfc(|z| / sqrt 2)."""
    z = _c(z)
    return _guard(_java(_ERF, "erfc", F.abs(z) / math.sqrt(2.0)), z)


def normal_quantile(p: Column | str) -> Column:
    """Inverse standard normal distribution function."""
    p = _c(p)
    return _guard(F.lit(math.sqrt(2.0)) * _java(_ERF, "erfInv", p * 2.0 - 1.0), p)


def normal_density(z: Column | str) -> Column:
    z = _c(z)
    return F.exp(-z * z / 2.0) / math.sqrt(2.0 * math.pi)


# Gamma-family functions for x > 0.  Shift the argument up by SHIFT with the
# recurrence, then use the asymptotic (Stirling) series, accurate to about
# 1e-15 relative once the argument is at least 8.  With NumPy's logarithm as
# ``log`` they take arrays or numbers instead of columns.
SHIFT = 8


def lgamma(x, log=F.log):
    """ln Gamma(x) for x > 0."""
    z = x + float(SHIFT)
    z2 = z * z
    series = (
        (z - 0.5) * log(z) - z + 0.5 * math.log(2.0 * math.pi)
        + (1.0 / 12.0 - (1.0 / 360.0 - (1.0 / 1260.0 - (1.0 / 1680.0 - 1.0 / (1188.0 * z2)) / z2) / z2) / z2) / z
    )
    shift = None
    for k in range(SHIFT):
        term = log(x + float(k))
        shift = term if shift is None else shift + term
    return series - shift


def digamma(x, log=F.log):
    """psi(x) = d/dx ln Gamma(x) for x > 0."""
    z = x + float(SHIFT)
    w = 1.0 / (z * z)
    series = log(z) - 0.5 / z - w * (
        1.0 / 12.0 - w * (1.0 / 120.0 - w * (1.0 / 252.0 - w * (1.0 / 240.0 - w / 132.0)))
    )
    shift = None
    for k in range(SHIFT):
        term = 1.0 / (x + float(k))
        shift = term if shift is None else shift + term
    return series - shift


def trigamma(x):
    """psi'(x) for x > 0."""
    z = x + float(SHIFT)
    w = 1.0 / (z * z)
    series = 1.0 / z + w / 2.0 + (1.0 / z) * w * (
        1.0 / 6.0 - w * (1.0 / 30.0 - w * (1.0 / 42.0 - w * (1.0 / 30.0 - w * 5.0 / 66.0)))
    )
    shift = None
    for k in range(SHIFT):
        term = 1.0 / ((x + float(k)) * (x + float(k)))
        shift = term if shift is None else shift + term
    return series + shift
