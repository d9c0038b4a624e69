"""Statistical tail functions used by the drift tests.

They run on the one summary row a test produces, never on raw rows.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import DoubleType

# Terms of the Kolmogorov series; for lam >= 1 the 20th is below exp(-800).
_KS_TERMS = 20


@pandas_udf(DoubleType())
def erfc(x: pd.Series) -> pd.Series:
    """Complementary error function, elementwise (null stays null)."""
    return x.map(lambda v: math.erfc(v) if v is not None and not math.isnan(v) else None)


def kolmogorov_tail(lam: Column) -> Column:
    """Asymptotic Kolmogorov tail P(K > lam), capped to [0, 1].

    For lam >= 1 the alternating series 2 * sum (-1)^(k-1) exp(-2 k^2 lam^2)
    converges in a few terms.  Below 1 it needs many terms, so the equal Jacobi
    theta form 1 - sqrt(2 pi) / lam * sum exp(-(2k-1)^2 pi^2 / (8 lam^2)) is used.
    """
    series = F.lit(0.0)
    for k in range(1, _KS_TERMS + 1):
        series = series + F.lit(float((-1) ** (k - 1))) * F.exp(F.lit(-2.0 * k * k) * lam * lam)
    series = F.lit(2.0) * series
    theta = F.lit(0.0)
    for k in range(1, _KS_TERMS + 1):
        theta = theta + F.exp(F.try_divide(F.lit(-((2 * k - 1) ** 2) * math.pi ** 2 / 8.0), lam * lam))
    small = F.lit(1.0) - F.try_divide(F.lit(math.sqrt(2 * math.pi)), lam) * theta
    value = (F.when(lam.isNull(), F.lit(None).cast("double"))
             .when(lam <= 0, F.lit(1.0))
             .when(lam < 1.0, small)
             .otherwise(series))
    return F.least(F.greatest(value, F.lit(0.0)), F.lit(1.0))


def chi2_sf(x: float, k: int) -> float | None:
    """Chi-square survival function for integer degrees of freedom, in closed form."""
    if x is None or k is None or math.isnan(x) or k < 1:
        return None
    if x <= 0:
        return 1.0
    half = x / 2.0
    if k % 2 == 0:
        term, total = 1.0, 1.0
        for i in range(1, k // 2):
            term *= half / i
            total += term
        return min(1.0, math.exp(-half) * total)
    total = math.erfc(math.sqrt(half))
    term = math.sqrt(2.0 * x / math.pi) * math.exp(-half)
    for i in range(1, (k + 1) // 2):
        total += term
        term *= x / (2 * i + 1)
    return min(1.0, max(0.0, total))


@pandas_udf(DoubleType())
def _chi2_sf_udf(x: pd.Series, k: pd.Series) -> pd.Series:
    return pd.Series([chi2_sf(a, None if pd.isna(b) else int(b)) for a, b in zip(x, k)], dtype="float64")


def chi2_tail(stat: Column, dof: Column) -> Column:
    """Chi-square survival function P(X > stat) for integer degrees of freedom (else null)."""
    return _chi2_sf_udf(stat.cast("double"), dof.cast("double"))


def normal_two_sided(z: Column) -> Column:
    """Two-sided normal p-value of a z statistic."""
    return erfc(F.abs(z) / F.lit(math.sqrt(2.0)))
