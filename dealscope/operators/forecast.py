"""Next-week forecast of each phrase key's lowest daily price.

A key's lows move around a level, so the forecast is the weighted mean of
its daily lows, recent days counting more; a line through them, extended,
predicts worse.  The line's slope is reported beside it.  Listings priced
like accessories (below a fifth of their phrase's median) are left out
first: the low of a day should be the product's price, not a charger's.  A
key has one row per observed day, so the fit is a grouped aggregate whose
work is spread like any other.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dealscope.operators.market import OUTLIER_FACTOR, with_phrase_median
from dealscope.operators.trends import usable_by_key

# Days after which an observation counts half for a key, and days forecast.
HALF_LIFE_DAYS = 30.0
HORIZON_DAYS = 7
# The advice is to wait when the forecast low is this much below today's.
WAIT_MARGIN = 0.05
# Day that weights are counted from (2026-01-01); it keeps their powers small and cancels out.
ORIGIN_DAY = 20_454


def daily_lows(listings: DataFrame) -> DataFrame:
    """Lowest product price of each key on each observed day, with a day number."""
    priced = with_phrase_median(listings).filter(
        F.col("price") >= F.lit(OUTLIER_FACTOR) * F.col("phrase_median")
    )
    rows = usable_by_key(priced.drop("phrase_median", "ratio"), timed=True)
    lows = rows.groupBy("query_key", F.to_date("observed_at").alias("day")).agg(
        F.min("price").alias("day_min")
    )
    return lows.withColumn("x", F.unix_date("day").cast("double"))


def fit_trends(lows: DataFrame, half_life: float = HALF_LIFE_DAYS) -> DataFrame:
    """Per key: last observed day and low, weighted mean of all its daily lows, and their slope.

    A day's weight halves with every ``half_life`` days before the key's last
    one.  Weights counted from a fixed day give the same result, so one grouped
    pass of sums is enough.
    """
    x = F.col("x") - F.lit(float(ORIGIN_DAY))
    w = F.exp(x * F.lit(math.log(2) / half_life))
    sums = lows.groupBy("query_key").agg(
        F.max("day").alias("last_day"), F.max_by("day_min", "day").alias("last_min"),
        F.count(F.lit(1)).alias("history_days"),
        F.sum(w).alias("_w"), F.sum(w * x).alias("_x"), F.sum(w * F.col("day_min")).alias("_y"),
        F.sum(w * x * x).alias("_xx"), F.sum(w * x * F.col("day_min")).alias("_xy"),
    )
    spread = F.col("_w") * F.col("_xx") - F.col("_x") * F.col("_x")
    slope = F.when(
        (F.col("history_days") > 1) & (spread > 0),
        (F.col("_w") * F.col("_xy") - F.col("_x") * F.col("_y")) / spread,
    )
    level = F.col("_y") / F.col("_w")
    return sums.withColumns({"level": level, "slope": slope}).drop("_w", "_x", "_y", "_xx", "_xy")


def forecast(lows: DataFrame, half_life: float = HALF_LIFE_DAYS, horizon: int = HORIZON_DAYS) -> DataFrame:
    """``horizon`` forecast rows per key, from the day after the newest one in ``lows``, and an advice."""
    newest = lows.agg(F.max("day")).first()[0]
    fits = fit_trends(lows, half_life)
    days = fits.withColumn("horizon", F.explode(F.sequence(F.lit(1), F.lit(horizon))))
    day = F.date_add(F.lit(newest).cast("date"), F.col("horizon"))
    rows = days.select(
        "query_key", "last_day", "last_min", "history_days",
        F.coalesce("slope", F.lit(0.0)).alias("slope_per_day"),
        F.col("horizon").cast("int").alias("horizon"),
        day.alias("forecast_day"),
        F.round("level", 0).alias("predicted_min"),
    )
    week_low = F.min("predicted_min").over(Window.partitionBy("query_key"))
    return rows.withColumn(
        "advice",
        F.when(week_low < F.col("last_min") * F.lit(1 - WAIT_MARGIN), F.lit("wait")).otherwise(F.lit("buy_now")),
    )

