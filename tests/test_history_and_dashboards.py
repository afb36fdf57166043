"""Jobs that combine several others, against plain-Python readings of the same tables."""

import csv
import datetime as dt
import re
from collections import Counter, defaultdict

import pytest

from diamondwx.plans import archive_jobs, dashboard_jobs, history_jobs, live_jobs, load_jobs, report_jobs, weather_jobs
from diamondwx.sources.tables import Tables

AS_OF = dt.datetime(2025, 7, 1, 12, 0, 0)


def parsed_date(text):
    if not re.fullmatch(r"\d{4}([/-])\d{1,2}\1\d{1,2}", text or ""):
        return None
    try:
        return dt.date(*map(int, re.split("[/-]", text)))
    except ValueError:
        return None


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_history_from_landing_equals_a_plain_reading(spark, request, which):
    base = request.getfixturevalue(which)
    t = Tables(spark, base)
    sites = {}
    for row in t.sites.orderBy("site_id").collect():
        sites.setdefault(row.park_id, row.site_id)
    weather = {(r.site_id, r.date): r for r in archive_jobs.daily_weather_latest(spark, base).collect()}
    days, lacking = defaultdict(list), Counter()
    for line in t.raw_lines.where("source_file like '%.txt'").collect():
        cells = next(csv.reader([line.line.removesuffix("\r")]), [])
        if not cells or len(cells) > 161:
            continue
        cells += [""] * (161 - len(cells))
        day, site = parsed_date(cells[0]), sites.get(cells[16])
        lacks = "date" if not day else "site" if not site else "weather" if (site, day) not in weather else None
        if lacks:
            lacking[lacks] += 1
        else:
            days[site, day].append((line.line_id, cells))
    expected = Counter()
    for (site, day), records in days.items():
        w = weather[site, day]
        measured = (
            None if w.temperature_2m_mean is None else round(w.temperature_2m_mean * 9.0 / 5.0 + 32.0, 1),
            None if w.windspeed_10m_max is None else round(w.windspeed_10m_max * 0.621371, 1),
            w.wind_direction_10m_dominant,
        )
        for line_id, cells in records:
            total = lambda a, b: int(cells[a]) + int(cells[b]) if cells[a] and cells[b] else None
            minutes = int(cells[18]) if cells[18] else None
            expected[(line_id, site, day, cells[6], cells[3], total(9, 10), total(25, 53), minutes, *measured)] += len(records)
    assert Counter(map(tuple, history_jobs.history_from_landing(spark, base).collect())) == expected
    unmatched = spark.table("raw.landed_games_unmatched").groupBy("lacks").count().collect()
    assert {row.lacks: row["count"] for row in unmatched} == lacking


def test_profiles_pool_all_sites_and_leave_out_absent_columns(spark, odd):
    found = {row.table_name: row for row in load_jobs.table_profiles(spark, odd).collect()}
    assert found.keys() == load_jobs.ranking_candidates(spark, odd).keys()
    rows = weather_jobs.enriched_weather(Tables(spark, odd).gameday_weather).collect()
    weather = found["raw.gamedayweather"]
    days = defaultdict(list)
    for row in rows:
        if row.date and row.temperature_2m_mean_fahrenheit is not None:
            days[row.date].append(row.temperature_2m_mean_fahrenheit)
    every = [row.temperature_2m_mean_fahrenheit for row in rows if row.temperature_2m_mean_fahrenheit is not None]
    assert weather.record_count == len(rows) and weather.avg_temperature == pytest.approx(sum(every) / len(every), abs=0.0051)
    assert weather.precipitation_days == sum((row.precipitation_sum_inches or 0) > 0 for row in rows)
    assert [point.date for point in weather.temperature_over_time] == sorted(days)[:120]
    assert all(p.value == pytest.approx(sum(days[p.date]) / len(days[p.date]), abs=0.0051) for p in weather.temperature_over_time)
    games, averages = found["raw.gamestats"], found["main.ball_averages"]
    assert games.date_min and games.avg_temperature is games.precipitation_days is None and games.wind_speed_over_time == []
    assert averages.record_count and averages.date_max is None


def test_profile_reads_its_table_once(spark, odd):
    weather = load_jobs.table_profiles(spark, odd).where("table_name = 'raw.gamedayweather'")
    plan = weather._jdf.queryExecution().optimizedPlan().toString()
    assert len(re.findall(r"Relation \[.*temperature_2m_mean", plan)) == 1


def test_failed_refresh_leaves_all_earlier_reports(spark, odd, monkeypatch):
    first = sorted(map(tuple, report_jobs.analytics_refresh(spark, odd, as_of=AS_OF).collect()))
    assert {row[0] for row in first} == {"analytics", "weather_averages", "ball_averages", "forecast_similarity"}
    targets = live_jobs.forecast_targets_load(spark, odd, quarantine=False).count()
    assert sum(count for report, _, count in first if report == "forecast_similarity") == targets
    assert first == sorted(map(tuple, report_jobs.analytics_refresh(spark, odd, as_of=AS_OF).collect()))

    def fail(*_, **__):
        raise RuntimeError("made to fail")

    monkeypatch.setattr(report_jobs, "similarity_report", fail)
    with pytest.raises(RuntimeError):
        report_jobs.analytics_refresh(spark, odd, as_of=AS_OF.replace(year=2026))
    for name in ("analytics_report", "weather_averages_report", "game_averages_report", "similarity_report"):
        assert [row[0] for row in spark.table(f"analytics.{name}").select("generated_at").distinct().collect()] == [AS_OF]


def test_dashboard_sentences_follow_from_the_figures(spark, odd):
    refreshed = {row.site_id: row for row in report_jobs.weather_refresh(spark, odd).collect()}
    similar = {row.doc_id: row for row in report_jobs.forecast_to_similar_games(spark, odd, write=False).collect()}
    temperatures = {row.obs_id: row for row in live_jobs.temperature_vs_baseline(spark, odd).collect()}
    baselines = {row.obs_id: row for row in live_jobs.month_baseline_lookup(spark, odd).collect()}
    cards = dashboard_jobs.dashboard_cards(spark, odd).collect()
    assert {row.site_id for row in cards} == {site for site, row in refreshed.items() if row.obs_id is not None}
    for card in cards:
        chosen, month = refreshed[card.site_id], dt.date(2000, baselines[card.obs_id].month_number, 1).strftime("%B")
        assert (card.obs_id, card.doc_id, card.month) == (chosen.obs_id, chosen.doc_id, month)
        t = temperatures[card.obs_id]
        words = None if t.direction is None else f"{t.magnitude_degrees}° {t.direction} {month} average"
        assert (card.temperature_f, card.temperature_comparison) == (t.temperature_f, words)
        games = similar.get(card.doc_id)
        assert card.matched_game_count == (games and games.matched_game_count)
        if not card.matched_game_count:
            assert card.runs_comparison == card.minutes_comparison == "No similar games found"
            continue
        from_games = f"from {card.matched_game_count} similar games"
        if card.similar_runs is None or card.month_runs is None:
            assert card.runs_comparison == f"Compared with this month's average {from_games}"
        else:
            number, side, rest = card.runs_comparison.split(" ", 2)
            assert float(number) == pytest.approx(abs(card.similar_runs - card.month_runs), abs=0.0501) and not number.endswith(".0")
            assert side == ("above" if card.similar_runs >= card.month_runs else "below") and rest == f"{month} average {from_games}"
            assert " min " in card.minutes_comparison or card.month_minutes is None or card.similar_minutes is None
