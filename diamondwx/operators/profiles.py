"""One profile for tables of any columns: counts, dates, means and daily series."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from diamondwx.functions.rounding import half_even
from diamondwx.operators.baselines import optional

SERIES = "array<struct<date:date,value:double>>"


def table_profile(rows: DataFrame, roles: dict[str, str | None], series_dates: int = 120) -> DataFrame:
    """One row that sums up a table; what needs a column that the table lacks is null or empty.

    The table is read once: its rows are added up by date, and everything else follows from
    these days, of which the calendar allows few.
    """
    measures = {"temperature": roles["temperature"], "wind_speed": roles["wind_speed"]}
    rain = roles["precipitation"]
    sums = [F.count("*").alias("rows"), (F.count_if(F.col(rain) > 0) if rain else F.lit(None).cast("long")).alias("wet")]
    for name, column in measures.items():
        value = optional(column, "double")
        sums += [F.sum(value.cast("decimal(28,12)")).alias(f"{name}_sum"), F.count(value).alias(f"{name}_n")]
    days = rows.groupBy(optional(roles["date"], "date").alias("date")).agg(*sums)

    def mean(total: Column, count: Column) -> Column:
        return half_even(total.cast("double") / F.nullif(count, F.lit(0)), 2)

    in_order = Window.orderBy("date")
    has = {name: F.col("date").isNotNull() & (F.col(f"{name}_n") > 0) for name in measures}
    days = days.withColumns({f"{name}_day": F.count_if(own).over(in_order) for name, own in has.items()})

    def series(name: str) -> Column:
        day = F.struct("date", mean(F.col(f"{name}_sum"), F.col(f"{name}_n")).alias("value"))
        first = has[name] & (F.col(f"{name}_day") <= series_dates)
        return F.array_sort(F.collect_list(F.when(first, day))).cast(SERIES).alias(f"{name}_over_time")

    return days.agg(
        F.coalesce(F.sum("rows"), F.lit(0)).alias("record_count"),
        F.min("date").alias("date_min"),
        F.max("date").alias("date_max"),
        *(mean(F.sum(f"{name}_sum"), F.sum(f"{name}_n")).alias(f"avg_{name}") for name in measures),
        F.sum("wet").alias("precipitation_days"),
        *(series(name) for name in measures),
    )
