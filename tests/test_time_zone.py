"""Results must not depend on the session time zone."""

import pytest

from diamondwx.plans import live_jobs


@pytest.mark.parametrize("job", [live_jobs.today_forecast_pick, live_jobs.month_baseline_lookup,
                                 live_jobs.forecast_outlook, live_jobs.current_conditions])
def test_session_zone_does_not_matter(spark, odd, job):
    utc = {tuple(r) for r in job(spark, odd).collect()}
    spark.conf.set("spark.sql.session.timeZone", "Pacific/Kiritimati")
    try:
        other = {tuple(r) for r in job(spark, odd).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert utc == other
