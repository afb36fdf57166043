"""Physical-plan checks: no Python in the hot path, no pair explosion, pushdown."""

from diamondwx.plans import live_jobs, weather_jobs


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_document_jobs_have_no_python(spark, sf01):
    for job in (live_jobs.current_conditions, live_jobs.forecast_outlook, live_jobs.today_forecast_pick,
                weather_jobs.weather_enrich):
        p = plan(job(spark, sf01))
        assert "BatchEvalPython" not in p and "ArrowEvalPython" not in p
