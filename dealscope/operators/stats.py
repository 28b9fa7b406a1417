"""Exact statistics of groups too large for one task.

``exact_median`` finds the median of each group (the mean of the two middle
values for an even count) without gathering a group's values in one place:

1. count each group and derive the two middle ranks;
2. count the values per group and logarithmic bin; a group has at most a
   few thousand bins whatever its size, and running counts over them find
   the bin holding each middle rank;
3. inside those bins only, count the distinct values and find the exact
   value at each rank.

Every step is a grouped count (combined on the map side) or a window over
one group's bins or one bin's distinct values.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Bins per unit of natural logarithm: neighbouring bin edges differ by 0.1%.
BINS_PER_LOG_UNIT = 1000


def exact_median(
    df: DataFrame, keys: Sequence[str], value: str, name: str = "median",
    bins_per_log_unit: int = BINS_PER_LOG_UNIT,
) -> DataFrame:
    """Median of the positive ``value`` per group of ``keys``, as column ``name``.

    Groups match null keys to null keys.  Values must be finite and
    above zero.
    """
    keys = list(keys)
    v = df.select(*keys, F.col(value).alias("_v")).withColumn(
        "_bin", F.floor(F.log(F.col("_v")) * F.lit(bins_per_log_unit))
    )
    sizes = v.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).select(
        *keys,
        F.floor((F.col("_n") + 1) / 2).cast("long").alias("_k1"),
        F.floor((F.col("_n") + 2) / 2).cast("long").alias("_k2"),
    )
    hist = v.groupBy(*keys, "_bin").agg(F.count(F.lit(1)).alias("_c"))
    by_bin = Window.partitionBy(*keys).orderBy("_bin").rowsBetween(Window.unboundedPreceding, 0)
    hist = hist.withColumn("_hi", F.sum("_c").over(by_bin)).withColumn("_lo", F.col("_hi") - F.col("_c"))
    located = _null_safe_join(hist, sizes, keys)
    targets = located.filter(
        ((F.col("_lo") < F.col("_k1")) & (F.col("_k1") <= F.col("_hi")))
        | ((F.col("_lo") < F.col("_k2")) & (F.col("_k2") <= F.col("_hi")))
    ).select(*keys, "_bin", "_lo", "_k1", "_k2")
    inside = _null_safe_join(v, targets, keys + ["_bin"])
    distinct = inside.groupBy(*keys, "_bin", "_lo", "_k1", "_k2", "_v").agg(F.count(F.lit(1)).alias("_m"))
    by_value = Window.partitionBy(*keys, "_bin").orderBy("_v").rowsBetween(Window.unboundedPreceding, 0)
    ranked = distinct.withColumn("_upto", F.col("_lo") + F.sum("_m").over(by_value)).withColumn(
        "_from", F.col("_upto") - F.col("_m") + F.lit(1)
    )

    def at(rank: str):
        return F.max(F.when((F.col("_from") <= F.col(rank)) & (F.col(rank) <= F.col("_upto")), F.col("_v")))

    picked = ranked.groupBy(*keys).agg(at("_k1").alias("_a"), at("_k2").alias("_b"))
    return picked.select(*keys, ((F.col("_a") + F.col("_b")) / F.lit(2.0)).alias(name))


def _null_safe_join(left: DataFrame, right: DataFrame, on: list[str]) -> DataFrame:
    renamed = right.select(*[F.col(c).alias(f"_r_{c}") if c in on else F.col(c) for c in right.columns])
    cond = None
    for c in on:
        eq = F.col(c).eqNullSafe(F.col(f"_r_{c}"))
        cond = eq if cond is None else cond & eq
    return left.join(renamed, cond).drop(*[f"_r_{c}" for c in on])
