"""Exact rounding and tail probabilities for the drift tests."""

import math
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    ceil,
    exp,
    greatest,
    lit,
    rint,
    sequence,
    sqrt,
    when,
)

# Constants of the erfc approximation 7.1.26 in Abramowitz and Stegun; its absolute error is below 1.5e-7.
_ERFC_SCALE = 0.3275911
_ERFC_COEFFICIENTS = (0.254829592, -0.284496736, 1.421413741, -1.453152027, 1.061405429)


def rounded_ratio(numerator: Column, denominator: Column, decimals: int) -> Column:
    """Divide with half-even rounding. Scaling before dividing avoids floating-point error on exact ties."""
    scale = float(10**decimals)
    # Adding zero normalizes -0.0 to 0.0.
    return rint(numerator * scale / denominator) / scale + 0.0


def kolmogorov_p_value(statistic: Column, m: Column, n: Column) -> Column:
    """Compute the asymptotic p-value of a two-sample KS statistic, with Stephens' small-sample correction.

    Returns 1 where the series is indistinguishable from 1, and 0 where it is below 1e-12.
    """
    sqrt_effective_n = sqrt(m.cast("double") * n / (m + n))
    scaled = (sqrt_effective_n + 0.12 + 0.11 / sqrt_effective_n) * statistic
    # Terms beyond k = 5 / scaled are below exp(-50) and do not affect the sum.
    series = aggregate(
        sequence(lit(1), ceil(5 / greatest(scaled, lit(0.2))).cast("int")),
        lit(0.0),
        lambda acc, k: acc + (k % 2 * 4 - 2) * exp(-2 * F.pow(k * scaled, 2)),
        lambda acc: when(acc < 1e-12, 0.0).otherwise(acc),
    )
    return when(scaled < 0.2, 1.0).otherwise(series)


def _erfc(x: Column) -> Column:
    t = 1 / (1 + _ERFC_SCALE * x)
    polynomial = reduce(
        lambda acc, coeff: (acc + coeff) * t, reversed(_ERFC_COEFFICIENTS), lit(0.0)
    )
    return polynomial * exp(-x * x)


def chi_square_p_value(statistic: Column, dof: Column) -> Column:
    """Compute the chi-square upper-tail probability, in closed form for 0 to 4 degrees of freedom."""
    half = statistic / 2
    normal_tail = _erfc(sqrt(half))
    decay = exp(-half)
    return (
        when(dof == 0, 1.0)
        .when(dof == 1, normal_tail)
        .when(dof == 2, decay)
        .when(dof == 3, normal_tail + sqrt(2 * statistic / math.pi) * decay)
        .when(dof == 4, (1 + half) * decay)
    )
