"""Drift flags from mergeable quantile sketches, with an exact pass only where they can't decide.

A KLL sketch of a few kilobytes per feature and group gives the share of values at most any value,
to within a known error.  The greatest difference between two such shares, the Kolmogorov-Smirnov
statistic, is then known to within a little more.  Most features lie clear of the threshold; for the
others values are counted and compared exactly.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from attrition.operators.monitoring import ks_from_counts, long_values
from attrition.session import materialize

#: Size of a sketch.  A rank is off by more than 2.3 / K ** 0.97 in one case of a hundred; RANK_ERROR allows three times that.
K = 2000
RANK_ERROR = 3 * 2.3 / K**0.97
#: Each side is read off its sketch at GRID + 1 quantiles, which gives shares to within 1 / GRID.
GRID = 200


def sketches(values: DataFrame, keys: list[str]) -> DataFrame:
    """One sketch per key of long values (keys, value)."""
    return values.groupBy(*keys).agg(F.kll_sketch_agg_double("value", F.lit(K)).alias("sketch"))


def _distance(one: Column, other: Column) -> Column:
    """The greatest difference of shares at the quantiles of both sketches."""
    ranks = F.lit([i / GRID for i in range(GRID + 1)])
    sides = F.array(F.kll_sketch_get_quantile_double(one, ranks), F.kll_sketch_get_quantile_double(other, ranks))

    def at_most(side: Column, value: Column) -> Column:
        return F.greatest(F.size(F.filter(side, lambda q: q <= value)) - 1, F.lit(0)) / GRID

    # the arrays are bound once, not read off the sketches again for every value
    return F.transform(F.array(sides), lambda s: F.array_max(F.transform(F.flatten(s), lambda v: F.abs(at_most(s[0], v) - at_most(s[1], v)))))[0]


def drifted_features(reference: DataFrame, current: DataFrame, features: list[str], group: str, threshold: str = "0.10") -> DataFrame:
    """(group, feature, drifted, exact): whether the statistic exceeds ``threshold``, and whether values were counted.

    Features without values on either side have no row.
    """
    there, here = long_values(reference, features, []), long_values(current, features, [group])
    first = sketches(there, ["feature"]).withColumnRenamed("sketch", "reference")
    near = materialize(sketches(here, [group, "feature"]).join(first, "feature").select(group, "feature", _distance(F.col("reference"), F.col("sketch")).alias("ks")))
    limit = float(Decimal(threshold))
    above = F.col("ks") - 2 * RANK_ERROR - 1 / GRID > limit
    below = F.col("ks") + 2 * RANK_ERROR + 2 / GRID < limit  # between two quantiles a share grows by 1 / GRID
    clear = near.where(above | below).select(group, "feature", above.alias("drifted"), F.lit(False).alias("exact"))
    unsure = near.where(~(above | below)).select(group, "feature")
    if unsure.isEmpty():
        return clear

    def counts(values: DataFrame, keys: list[str]) -> DataFrame:
        left = values.join(unsure.select(*keys).distinct(), keys, "left_semi")
        return left.groupBy(*keys, "value").agg(F.count("*").alias("cnt"))

    exact = ks_from_counts(counts(there, ["feature"]), counts(here, [group, "feature"]), group, threshold)
    return clear.unionByName(exact.select(group, "feature", "drifted", F.lit(True).alias("exact")))
