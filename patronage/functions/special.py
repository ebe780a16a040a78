"""P-values as Spark expressions.

Spark SQL has no ``erfc``, incomplete beta or incomplete gamma, but the Apache
Commons Math library that ships with Spark does. ``try_reflect`` calls its static
methods on the executors and returns text, which is cast back to double. Only
the few result rows of a test ever reach these expressions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_SPECIAL = "org.apache.commons.math3.special."


def _call(cls: str, method: str, *args: Column) -> Column:
    return F.try_reflect(F.lit(_SPECIAL + cls), F.lit(method), *args).cast("double")


def beta_two_sided_p(r: Column, n: Column) -> Column:
    """Two-sided p of a correlation r over n pairs: I(1 - r^2; (n - 2)/2, 1/2).

    1 when n = 2, null when r is null or n < 2.
    """
    n_d = n.cast("double")
    x = F.greatest(F.lit(0.0), F.least(F.lit(1.0), F.lit(1.0) - r * r))
    p = _call("Beta", "regularizedBeta", x, (n_d - F.lit(2.0)) / F.lit(2.0), F.lit(0.5))
    return (
        F.when(r.isNull() | (n < 2), F.lit(None).cast("double"))
        .when(n == 2, F.lit(1.0))
        .when(F.abs(r) >= 1.0, F.lit(0.0))
        .when(p.isNotNull(), F.least(F.lit(1.0), p))
    )


def chi2_upper_tail(stat: Column, dof: Column) -> Column:
    """Upper tail of the chi-square distribution: Q(dof/2, stat/2)."""
    return F.when(
        stat.isNotNull() & (dof > 0),
        _call("Gamma", "regularizedGammaQ", dof.cast("double") / 2.0, F.greatest(stat, F.lit(0.0)) / 2.0),
    )


def normal_two_sided_p(z: Column) -> Column:
    """Two-sided normal p for a non-negative z: min(1, erfc(z / sqrt 2))."""
    p = _call("Erf", "erfc", z / F.lit(2.0**0.5))
    return F.when(p.isNotNull(), F.least(F.lit(1.0), p))
