"""How much the weather adds to a game's results, as least-squares fits for each park.

A fit with two causes follows from variances and covariances alone, which Spark adds up within
tasks first. They are taken around the means, so large values with a small spread stay exact.
"""

from __future__ import annotations

from itertools import combinations_with_replacement

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from diamondwx.operators.backtest import METRICS

#: The wind direction, in degrees, that blows straight out to dead center.
OUT_TO_CENTER = 202.5
#: Below this share of the causes' own spread, what tells them apart is rounding.
LEAST_INDEPENDENCE = 1e-9


def weather_effects(history: DataFrame) -> DataFrame:
    """Per site and metric: effects of temperature and of wind blowing out, with standard errors.

    ``history`` has each game once, with its weather; games lacking a measure are left out. The
    effects are those of one more degree Fahrenheit and of one more mph straight out. They are null
    with fewer than four games, a metric that never varies, or causes that can't be told apart.
    """
    angle = F.radians(F.col("wind_direction_degrees") - OUT_TO_CENTER)
    games = history.select(
        "site_id",
        F.col("temperature_f").cast("double").alias("t"),
        (F.col("wind_speed_mph") * F.cos(angle)).alias("w"),
        *(F.col(name).cast("double").alias(metric) for metric, name in METRICS.items()),
    )
    results = games.dropna(subset=["t", "w"]).unpivot(["site_id", "t", "w"], list(METRICS), "metric", "y").dropna(subset=["y"])
    spreads = {a + b: F.covar_pop(a, b) for a, b in combinations_with_replacement("twy", 2)}
    fits = results.groupBy("site_id", "metric").agg(
        F.count("*").alias("game_count"),
        (F.min("y") < F.max("y")).alias("varies"),
        *(spread.alias(name) for name, spread in spreads.items()),
    )
    tt, tw, ty, ww, wy, yy = map(F.col, spreads)
    apart = tt * ww - tw * tw
    fits = fits.withColumn("apart", F.when((F.col("game_count") > 3) & F.col("varies") & (apart > LEAST_INDEPENDENCE * tt * ww), apart))
    fits = fits.withColumns({"by_t": (ww * ty - tw * wy) / F.col("apart"), "by_w": (tt * wy - tw * ty) / F.col("apart")})
    unexplained = F.greatest(yy - F.col("by_t") * ty - F.col("by_w") * wy, F.col("by_t") * 0)
    fits = fits.withColumn("unexplained", unexplained)
    # Spreads are means over the games, so the games cancel out but for the degrees of freedom.
    noise = F.col("unexplained") / F.when(F.col("game_count") > 3, F.col("game_count") - 3) / F.col("apart")
    return fits.select(
        "site_id",
        "metric",
        "game_count",
        F.col("by_t").alias("temperature_effect"),
        F.sqrt(noise * ww).alias("temperature_error"),
        F.col("by_w").alias("out_wind_effect"),
        F.sqrt(noise * tt).alias("out_wind_error"),
        F.when(F.col("varies"), 1 - F.col("unexplained") / F.when(F.col("varies"), yy)).alias("r_squared"),
    )
