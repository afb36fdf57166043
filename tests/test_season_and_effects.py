"""Audits, updates, effects and calendars against plain-Python readings of the same tables."""

import csv
import datetime as dt
import random
import re
from collections import Counter, defaultdict
from zoneinfo import ZoneInfo

import numpy as np
import pytest
from diamondwx.operators.audit import line_score_runs
from diamondwx.operators.backtest import METRICS, unique_history
from diamondwx.operators.effects import weather_effects
from diamondwx.plans import archive_jobs, evaluation_jobs, live_jobs, load_jobs, season_jobs
from diamondwx.sources.gamelog import GAMELOG_SCHEMA
from diamondwx.sources.tables import Tables
from tests.test_history_and_dashboards import parsed_date

FIELDS = [field.split()[0] for field in " ".join(GAMELOG_SCHEMA.split()).split(",") if field.split()]


def landed_records(t: Tables) -> list[dict]:
    records = []
    for line in t.raw_lines.where("source_file like '%.txt'").collect():
        cells = next(csv.reader([line.line.removesuffix("\r")]), [])
        if cells and len(cells) <= 161:
            values = dict.fromkeys(FIELDS) | {name: cell or None for name, cell in zip(FIELDS, cells)}
            records.append({"line_id": line.line_id} | values)
    return records


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_weather_effects_equal_a_least_squares_fit(spark, request, which):
    base = request.getfixturevalue(which)
    t = Tables(spark, base)
    games = defaultdict(list)
    for row in unique_history(t.games, t.gameday_weather).collect():
        for metric, name in METRICS.items():
            measures = (row.temperature_f, row.wind_speed_mph, row.wind_direction_degrees)
            if None not in (*measures, row[name]):
                games[row.site_id, metric].append((*measures, row[name]))
    found = {(row.site_id, row.metric): row for row in evaluation_jobs.weather_effects(spark, base).collect()}
    assert found.keys() == games.keys()
    for key, rows in games.items():
        warmth, speed, direction, y = np.array(rows, float).T
        causes = np.column_stack([np.ones(len(y)), warmth, speed * np.cos(np.radians(direction - 202.5))])
        row = found[key]
        assert row.game_count == len(y)
        if len(y) < 4 or np.ptp(y) == 0 or np.linalg.matrix_rank(causes) < 3:
            assert row[3:] == (None,) * 5
            continue
        effects = np.linalg.lstsq(causes, y, rcond=None)[0]
        rest = ((y - causes @ effects) ** 2).sum()
        errors = np.sqrt(np.diag(np.linalg.inv(causes.T @ causes)) * rest / (len(y) - 3))
        expected = (effects[1], errors[1], effects[2], errors[2], 1 - rest / ((y - y.mean()) ** 2).sum())
        assert row[3:] == pytest.approx(expected, rel=1e-6, abs=1e-6)


def test_effects_that_cannot_be_told_apart_are_null(spark):
    names = ["site_id", "temperature_f", "wind_speed_mph", "wind_direction_degrees", *METRICS.values()]
    # Site 1: wind always follows the temperature. Site 2: an exact fit. Site 3: too few games.
    rows = [(1, 60.0 + i, 2.0 * i, 202, i % 3, 1, None) for i in range(6)]
    rows += [(2, 60.0 + i, float(i % 2), 202, 2 * i, 1, 100 + i) for i in range(6)]
    rows += [(3, 60.0 + i, float(i % 2), 202, i, i, i) for i in range(3)]
    kinds = "site_id long, temperature_f double, wind_speed_mph double, wind_direction_degrees long"
    schema = ", ".join([kinds, *(f"{name} long" for name in names[4:])])
    found = {(r.site_id, r.metric): r for r in weather_effects(spark.createDataFrame(rows, schema)).collect()}
    assert set(found) == {(1, "runs"), (1, "home_runs"), *((site, metric) for site in (2, 3) for metric in METRICS)}
    nulls = [key for key, row in found.items() if row.temperature_effect is None]
    assert set(nulls) == set(found) - {(2, "runs"), (2, "minutes")}
    assert found[2, "runs"].temperature_effect == pytest.approx(2) and found[2, "runs"].r_squared == pytest.approx(1)


def test_line_scores_add_up(spark):
    lines = {"01(10)0x": 11, "000": 0, "x": 0, "(12)(10)1": 23, "01-2": None, "(5)": None, "(10": None, "": None, None: None}
    frame = spark.createDataFrame([(line,) for line in lines], "line string")
    assert {r[0]: r[1] for r in frame.select("line", line_score_runs(frame.line)).collect()} == lines


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_audit_equals_a_plain_reading(spark, request, which):
    base = request.getfixturevalue(which)
    expected = Counter()
    for record in landed_records(Tables(spark, base)):
        for side, other in (("visiting", "home"), ("home", "visiting")):
            number = lambda name: None if record[name] is None else int(record[name])
            own = lambda name: number(f"{side}_{name}")
            extra = [own("doubles"), own("triples"), own("home_runs")]
            line, score = record[f"{side}_line_score"], own("score")
            if line and score is not None and re.fullmatch(r"([0-9x]|\(\d{2,}\))+", line):
                runs = sum(int(n) for n in re.findall(r"\d{2,}(?=\))|\d(?!\d*\))", line))
                expected[record["line_id"], side, "line_score", runs, score] += runs != score
            pairs = {
                "home_runs": (own("home_runs"), score),
                "rbi": (own("rbi"), score),
                "hits": (own("hits"), own("at_bats")),
                "extra_base_hits": (None if None in extra else sum(extra), own("hits")),
                "earned_runs": (own("team_earned_runs"), number(f"{other}_score")),
            }
            for rule, (figure, bound) in pairs.items():
                if None not in (figure, bound):
                    expected[record["line_id"], side, rule, figure, bound] += figure > bound
    found = load_jobs.gamelog_audit(spark, base).drop("source_file", "line_no").collect()
    assert Counter(map(tuple, found)) == +expected


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_calendar_equals_a_plain_reading(spark, request, which):
    base = request.getfixturevalue(which)
    t = Tables(spark, base)
    zones = {row.site_id: ZoneInfo(row.timezone or "UTC") for row in t.sites.collect()}
    current = {row.obs_id: row for row in live_jobs.current_conditions(spark, base).collect()}
    reports = {}
    observed = live_jobs.observation_flatten(spark, base).selectExpr("obs_id", "site_id", "fetched_at", "unix_micros(observed_at) as at")
    for row in observed.where("at is not null").orderBy("fetched_at", "obs_id").collect():
        reports.setdefault((row.site_id, row["at"]), current[row.obs_id])
    hours = defaultdict(list)
    for (site, micros), report in reports.items():
        local = dt.datetime.fromtimestamp(micros // 1_000_000, zones.get(site, dt.timezone.utc))
        hours[site, local.month, local.hour].append(report)

    def mean(values):
        values = [value for value in values if value is not None]
        return sum(values) / len(values) if values else None

    found = {tuple(row[:3]): tuple(row[3:]) for row in live_jobs.comfort_calendar(spark, base).collect()}
    assert found.keys() == hours.keys()
    for key, rows in hours.items():
        rated = [r.comfort in ("Excellent", "Good") for r in rows if None not in (r.temperature_f, r.humidity_percent)]
        means = mean(r.temperature_f for r in rows), mean(r.feels_like_f for r in rows)
        assert found[key] == pytest.approx((len(rows), *means, len(rated), mean(rated)))


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_season_update_equals_a_plain_reading(spark, request, which):
    base = request.getfixturevalue(which)
    t = Tables(spark, base)
    sites = {}
    for row in t.sites.orderBy("site_id").collect():
        sites.setdefault(row.park_id, row.site_id)
    landed = {}
    for record in sorted(landed_records(t), key=lambda record: record["line_id"]):
        site, day = sites.get(record["park_id"]), parsed_date(record["date"])
        if site is not None and day:
            complete = record["home_team"] and record["game_number"]
            key = (site, day, record["home_team"], record["game_number"], None if complete else record["line_id"])
            landed[key] = record
    expected, replaced = {}, defaultdict(list)
    for game in {row.game_id: row for row in t.games.collect()}.values():
        key = (game.site_id, parsed_date(game.date), game.home_team, game.game_number, None)
        if key in landed:
            replaced[key].append(game.game_id)
        else:
            expected[game.game_id, None] = ("kept", *key[:4])
    for key, record in landed.items():
        change = ("replaced" if key in replaced else "added", *key[:4])
        expected[min(replaced.get(key, []), default=None), record["line_id"]] = change

    found = season_jobs.season_update(spark, base).collect()
    columns = ("change", "site_id", "date", "home_team", "game_number")
    assert len(found) == len(expected)
    assert {(row.game_id, row.line_id): tuple(row[c] for c in columns) for row in found} == expected
    archived = {(row.site_id, row.date): row for row in archive_jobs.daily_weather_latest(spark, base).collect()}
    weather = {(row.site_id, parsed_date(row.date)): row for row in t.gameday_weather.collect()}
    for row in found:
        day = weather.get((row.site_id, row.date)) or archived.get((row.site_id, row.date)) if row.date else None
        warmth = None if day is None or day.temperature_2m_mean is None else day.temperature_2m_mean * 1.8 + 32
        assert row.temperature_f == pytest.approx(warmth, abs=0.051)
    stored = spark.table("raw.season_games")
    assert stored.count() == len(expected) and set(FIELDS) <= set(stored.columns)
    again = season_jobs.season_update(spark, base).collect()
    assert Counter(map(tuple, again)) == Counter(map(tuple, found))


def test_current_conditions_parse_each_body_once(spark, odd):
    plan = live_jobs.current_conditions(spark, odd)._jdf.queryExecution().optimizedPlan().toString()
    assert len(re.findall(r"from_json\(", plan)) <= 3  # both kinds of bodies, and the list of stations


def test_games_that_stay_are_not_shuffled(spark):
    # Made-up games: 1 is replaced, 2 comes twice, 3 has no team to compare.
    games = [(1, 7, "2024-05-01", "A", "0", "x"), (2, 7, "2024-05-02", "A", "0", "y"), (2, 7, "2024-05-02", "A", "0", "y"),
             (3, 7, "2024-05-01", None, "0", "z"), (4, 7, "2024-05-03", "A", "0", "z")]
    games = spark.createDataFrame(games, "game_id long, site_id long, day string, home_team string, game_number string, notes string")
    kept = season_jobs.remaining_games(games, games.where("game_id = 1 or game_id = 3"))
    assert sorted(row.game_id for row in kept.collect()) == [2, 3, 4]
    staying = kept._jdf.queryExecution().executedPlan().toString().split("Aggregate")[0]  # what precedes the repeated ones
    assert "LeftAnti" in staying and "Exchange hashpartitioning" not in staying
