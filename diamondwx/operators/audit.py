"""Game records whose own figures contradict each other."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Digits are innings, a number in parentheses an inning of ten runs or more, x an unplayed half.
LINE_SCORE = r"^([0-9x]|\([1-9][0-9]+\))+$"


def line_score_runs(line: Column) -> Column:
    """All runs of a line score such as ``01(10)0x``; null for text of another form."""
    innings = F.regexp_extract_all(line, F.lit(r"\([0-9]+\)|[0-9]"), F.lit(0))
    runs = F.aggregate(innings, F.lit(0).cast("long"), lambda total, inning: total + F.translate(inning, "()", "").try_cast("long"))
    return F.when(line.rlike(LINE_SCORE), runs)


def _checks(side: str, other: str) -> list[Column]:
    """Rule, figure and bound of each check of one side."""

    def own(name: str) -> Column:
        return F.col(f"{side}_{name}")

    rules = {
        "line_score": (line_score_runs(own("line_score")), own("score")),
        "home_runs": (own("home_runs"), own("score")),
        "rbi": (own("rbi"), own("score")),
        "hits": (own("hits"), own("at_bats")),
        "extra_base_hits": (own("doubles") + own("triples") + own("home_runs"), own("hits")),
        "earned_runs": (own("team_earned_runs"), F.col(f"{other}_score")),
    }
    return [
        F.struct(F.lit(side).alias("side"), F.lit(rule).alias("rule"), figure.alias("figure"), bound.alias("bound"))
        for rule, (figure, bound) in rules.items()
    ]


def contradictions(records: DataFrame) -> DataFrame:
    """A row for each record, side and broken rule, with the two figures compared.

    The runs of a line score must equal the side's score; every other figure may not exceed its
    bound. Rules with a missing figure are not broken, and repeated records are audited each.
    """
    checks = F.explode(F.array(*_checks("visiting", "home"), *_checks("home", "visiting")))
    broken = F.when(F.col("rule") == "line_score", F.col("figure") != F.col("bound")).otherwise(F.col("figure") > F.col("bound"))
    return records.select("line_id", "source_file", "line_no", checks.alias("c")).select("line_id", "source_file", "line_no", "c.*").where(broken)
