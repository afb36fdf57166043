"""Report documents: contents agree with the jobs they assemble, reruns agree."""

import datetime as dt

from pyspark.sql import functions as F
from diamondwx.plans import live_jobs, report_jobs, weather_jobs

AS_OF = dt.datetime(2025, 7, 1, 12, 0, 0)


def test_analytics_report_parts(spark, odd):
    doc = {r.site_id: r for r in report_jobs.analytics_report(spark, odd, as_of=AS_OF).collect()}
    avg = {r.site_id: r for r in weather_jobs.metric_average(spark, odd).collect()}
    wet = {r.site_id: r.precipitation_days for r in weather_jobs.precipitation_days(spark, odd).collect()}
    summ = {r.site_id: tuple(r)[1:] for r in weather_jobs.table_summary(spark, odd).collect()}
    series = {}
    for r in weather_jobs.daily_series(spark, odd).collect():
        series.setdefault((r.site_id, r.series), []).append((r.date, r.value))
    assert doc.keys() == avg.keys()
    for site, d in doc.items():
        assert d.generated_at == AS_OF
        assert tuple(d.summary) == summ[site]
        assert [c.value for c in d.cards] == [avg[site].avg_temperature, avg[site].avg_wind_speed,
                                              float(wet[site])]
        assert [tuple(p) for p in d.series.temperature_over_time] == sorted(
            series.get((site, "temperature_over_time"), []))
        assert d.metadata.source_table == "raw.gamedayweather"


def test_weather_refresh_is_repeatable(spark, odd):
    def snapshot():
        chosen = sorted(tuple(r) for r in report_jobs.weather_refresh(spark, odd, as_of=AS_OF).collect())
        docs = sorted(str(r) for r in spark.table("analytics.current_weather_report").collect())
        today = sorted(str(r) for r in spark.table("analytics.today_forecast_report").collect())
        return chosen, docs, today

    assert snapshot() == snapshot()


def test_forecast_to_similar_games_equals_composition(spark, odd):
    got = {r.doc_id: tuple(r) for r in report_jobs.forecast_to_similar_games(spark, odd).collect()}
    picks = live_jobs.today_forecast_pick(spark, odd).where(
        F.col("high_temperature_f").isNotNull() & F.col("wind_speed_mph").isNotNull()
        & F.col("wind_direction_degrees").isNotNull())
    assert set(got) == {r.doc_id for r in picks.collect()}


def test_baseline_documents_agree_with_baselines(spark, odd):
    from diamondwx.plans import game_jobs

    wdoc = {r.site_id: r for r in report_jobs.weather_averages_report(spark, odd, as_of=AS_OF).collect()}
    overall = {r.site_id: r for r in weather_jobs.weather_averages_overall(spark, odd).collect()}
    monthly = {}
    for r in weather_jobs.weather_averages_monthly(spark, odd).collect():
        monthly.setdefault(r.site_id, []).append((r.month_number, r.month, r.temperature, r.record_count))
    assert wdoc.keys() == overall.keys()
    for site, d in wdoc.items():
        assert d.metrics.all_days.temperature == overall[site].temperature
        assert [(m.month_number, m.month, m.averages.temperature, m.record_count)
                for m in d.metrics.by_month] == sorted(monthly[site])

    gdoc = {r.site_id: r for r in report_jobs.game_averages_report(spark, odd, as_of=AS_OF).collect()}
    games = {r.site_id: r for r in game_jobs.game_averages_overall(spark, odd).collect()}
    assert gdoc.keys() == games.keys()
    for site, d in gdoc.items():
        assert d.metrics.all_games.game_count == games[site].game_count
        assert d.metrics.all_games.averages.runs == games[site].avg_runs
        assert [m.month_number for m in d.metrics.by_month] == sorted(m.month_number for m in d.metrics.by_month)
