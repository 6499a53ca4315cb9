"""How sure the winning trend of a series is.

The months of a series are counted a random number of times, as if they had
fallen differently, and the trends are scored again.  How often each wins over
many such resamples is its share.  Counts follow from a hash of the month and the
resample, so they don't depend on how the rows are spread over tasks.
"""

from __future__ import annotations

from itertools import accumulate
from math import exp, factorial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salescast.operators.accuracy import METHODS, best_of, scorable

#: Resamples; a share is then off by about 1% on average.
RESAMPLES = 2000
#: Chances that a month counts at most 0, 1, 2, ... times: the Poisson distribution with mean 1.
AT_MOST = list(accumulate(exp(-1) / factorial(k) for k in range(13)))


def poisson_count(seed: int, *identity: Column) -> Column:
    """A draw from the Poisson distribution with mean 1 that depends on ``identity`` only."""
    uniform = F.shiftrightunsigned(F.xxhash64(F.lit(seed), *identity), 11) / float(1 << 53)
    return sum(((uniform >= limit).cast("int") for limit in AT_MOST), F.lit(0))


def win_shares(history: DataFrame, keys: list[str], actual: str = "sales", methods=METHODS, resamples: int = RESAMPLES,
               seed: int = 1) -> DataFrame:
    """``(*keys, method, win_share)``: how often each method has the lowest error.

    ``history`` has ``t``, the actual values and those fitted by each method.  Winners
    are chosen as on the whole series.  Resamples without a score don't count; a
    series that never has one gets null shares.
    """
    rows = history.select(*keys, F.explode(F.sequence(F.lit(1), F.lit(resamples))).alias("_resample"), "t", actual, *[fitted for _, fitted, _ in methods])
    counted = rows.withColumn("_times", poisson_count(seed, *[F.col(key) for key in keys], F.col("t"), F.col("_resample"))).filter("_times > 0")

    def error(fitted: str) -> Column:
        scored = F.when(scorable(actual, fitted), F.col("_times"))
        return F.try_divide(F.sum(scored * F.abs((F.col(actual) - F.col(fitted)) / F.col(actual))), F.sum(scored)) * 100

    scores = counted.groupBy(*keys, "_resample").agg(*[error(fitted).alias(f"mape_{name}") for name, fitted, _ in methods])
    wins = scores.withColumn("_winner", best_of(methods)[0]).groupBy(*keys).agg(
        F.count("_winner").alias("_n"), *[F.count_if(F.col("_winner") == name).alias(name) for name, _, _ in methods])
    shares = F.array(*[F.struct(F.lit(name).alias("method"), F.try_divide(F.col(name), F.col("_n")).alias("win_share")) for name, _, _ in methods])
    return wins.select(*keys, F.inline(shares))
