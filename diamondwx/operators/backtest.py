"""Do games in similar weather predict a game better than the park's plain average?

Every past game is predicted from earlier ones only. All games of a park's day share their
weather, so days are compared, not games: each day is looked up in the grid cells that its
tolerance box touches, and the plain averages are running totals over the park's days.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from diamondwx.operators.history import games_weather_join
from diamondwx.operators.similarity import DEFAULT_TOLERANCE, Tolerance, band_join

METRICS = {"runs": "total_runs", "home_runs": "total_home_runs", "minutes": "game_time_minutes"}
MEASURES = ["temperature_f", "wind_speed_mph", "wind_direction_degrees"]


def unique_history(games: DataFrame, weather: DataFrame) -> DataFrame:
    """Games with the weather of their site-day, each game once."""
    return games_weather_join(games.dropDuplicates(["game_id"]), weather, dedupe=True)


def day_outcomes(games: DataFrame, weather: DataFrame) -> DataFrame:
    """How many games of each site-day had each result, with the day's weather.

    Temperature and wind speed are in tenths, so that their differences are exact.
    """
    tenths = {name: F.round(F.col(name) * 10).cast("long") for name in MEASURES[:2]}
    history = unique_history(games, weather).withColumns(tenths | {m: F.col(c).cast("long") for m, c in METRICS.items()})
    keys = ["site_id", "date", *MEASURES]
    results = history.unpivot(keys, list(METRICS), "metric", "value")
    return results.groupBy(*keys, "metric", "value").agg(F.count("*").alias("games"))


def _prediction(metric: str, total: str, count: str) -> Column:
    """The mean of earlier results, null without any."""
    return F.try_divide(F.col(f"{metric}_{total}"), F.col(f"{metric}_{count}"))


def prediction_errors(outcomes: DataFrame, tolerance: Tolerance = DEFAULT_TOLERANCE) -> DataFrame:
    """Mean absolute errors of both predictions per site and metric, from ``day_outcomes``.

    Only games with a result and a similar earlier game count.
    """
    sums = {}
    for metric in METRICS:
        own = F.when(F.col("metric") == metric, F.col("games"))
        sums[f"{metric}_sum"] = F.coalesce(F.sum(own * F.col("value")), F.lit(0))
        sums[f"{metric}_n"] = F.coalesce(F.sum(F.when(F.col("value").isNotNull(), own)), F.lit(0))
    days = outcomes.groupBy("site_id", "date", *MEASURES).agg(*(total.alias(name) for name, total in sums.items()))

    earlier = Window.partitionBy("site_id").orderBy("date").rowsBetween(Window.unboundedPreceding, -1)
    plain = days.select("site_id", "date", *(F.sum(name).over(earlier).alias(f"{name}_before") for name in sums))
    tested = days.select("site_id", F.col("date").alias("tested_date"), *(F.col(m).alias(f"target_{m}") for m in MEASURES))
    in_tenths = Tolerance(10 * tolerance.temperature_f, 10 * tolerance.wind_speed_mph, tolerance.wind_direction_degrees)
    similar = (
        band_join(tested.dropna(), days, in_tenths)
        .where("date < tested_date")
        .groupBy("site_id", F.col("tested_date").alias("date"))
        .agg(*(F.sum(name).alias(name) for name in sums))
    )
    predicted = F.explode(
        F.array(
            *(
                F.struct(
                    F.lit(metric).alias("metric"),
                    _prediction(metric, "sum", "n").alias("similar"),
                    _prediction(metric, "sum_before", "n_before").alias("plain"),
                )
                for metric in METRICS
            )
        )
    )
    predictions = similar.join(plain, ["site_id", "date"]).select("site_id", "date", predicted.alias("p")).select("site_id", "date", "p.*")

    counted = F.when(F.col("value").isNotNull() & F.col("similar").isNotNull(), F.col("games"))
    tested_games = F.coalesce(F.sum(counted), F.lit(0))

    def mean_error(prediction: str) -> Column:
        return F.try_divide(F.sum(counted * F.abs(F.col(prediction) - F.col("value"))), F.sum(counted))

    return outcomes.join(predictions, ["site_id", "date", "metric"], "left").groupBy("site_id", "metric").agg(
        tested_games.alias("tested_games"),
        mean_error("similar").alias("similar_error"),
        mean_error("plain").alias("plain_error"),
    )
