"""The lower tail of the binomial distribution as a column expression."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from playlake.functions.arrays import bind


def binomial_p_value(failures: Column, trials: Column, rate: float) -> Column:
    """Return the exact p-value P(X <= ``failures``) for the null hypothesis that the failure rate is at least ``rate``.

    Returns 1 when the failure count is at or above its expected value, since such counts cannot reject the null.
    """
    log_max_term = (
        _log_factorial(trials)
        - _log_factorial(failures)
        - _log_factorial(trials - failures)
        + failures * math.log(rate)
        + (trials - failures) * math.log1p(-rate)
    )
    # Terms more than ten standard deviations below the observed count are negligible in double precision.
    lower_bound = F.greatest(failures - F.ceil(10 * F.sqrt(failures)) - 40, F.lit(0))

    def add_term(relative_sum: Column, count: Column) -> Column:
        return 1 + relative_sum * count * (1 - rate) / ((trials - count + 1) * rate)

    tail = F.exp(log_max_term) * F.aggregate(
        F.sequence(lower_bound, failures), F.lit(0.0), add_term
    )
    return F.when(failures < trials * rate, tail).otherwise(1.0)


def _log_factorial(count: Column) -> Column:
    """Compute log(count!), using Stirling's series (accurate to 12 digits) above 20, where count! overflows a long."""

    def log_factorial(n: Column) -> Column:
        series = 1 / (12 * n) - 1 / (360 * n**3) + 1 / (1260 * n**5)
        stirling = n * F.log(n) - n + F.log(2 * math.pi * n) / 2 + series
        return F.when(n <= 20, F.log(F.factorial(n.cast("int")))).otherwise(stirling)

    return bind(count.cast("double"), log_factorial)
