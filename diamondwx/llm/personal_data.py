"""Find and redact personal data: fixed patterns, widened by a weakly supervised span classifier.

Fixed patterns find e-mail addresses, IP addresses, payment cards and phone numbers. Looser
patterns propose more candidates, on which three labelers vote: the number's format, a
gazetteer of domains, address ranges, card issuers and calling codes, and the words before it. Expectation-maximisation over the
votes estimates how reliable each labeler is; the resulting probabilities train a classifier
of span features, which decides on the candidates. Everything runs as column expressions; only
counts of vote patterns, a table of fixed size, reach the driver.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from diamondwx.llm.gazetteer import LISTED, RULED_OUT
from diamondwx.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone")

_LOCAL = r"[A-Za-z0-9._%+-]"
_LABEL = r"[A-Za-z0-9-]++"
# A match can only begin where a run of such characters does, or where the last match ended;
# saying so keeps long runs without an @ linear.
EMAIL = rf"(?:\G|(?<!{_LOCAL})){_LOCAL}++@{_LABEL}(?:\.{_LABEL})++"
SPELLED_EMAIL = rf"(?<!{_LOCAL}){_LOCAL}++ ?[(\[]at[)\]] ?{_LABEL}(?: ?(?:\.|[(\[]dot[)\]]) ?{_LABEL})++"
#: Runs of characters that hold every IP address, card and phone number.
NUMBERS = r"[0-9+(][0-9 .()+-]{6,}+"
IP = r"[0-9]++(?:\.[0-9]++){3}"
IP_PART = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
CARD = r"[0-9](?:[ -]?[0-9])++"
PHONE = r"\+[0-9][ ().0-9-]+[0-9]"
LOCAL_PHONE = r"(?:\([0-9]|[0-9])[ ().0-9-]+[0-9]"

# Words that announce each kind within the characters before it, and words that speak against it.
CUES = {
    "email": "mail|contact|write|address",
    "ip": "ip|host|server|address|from",
    "card": "card|visa|master|amex|credit|pay",
    "phone": "phone|tel|call|fax|mobile|cell|contact",
}
COUNTER_CUES = r"version|isbn|order|invoice|serial|no\.|nr\.|id|[$€£#=]"
# Usual ways to group the digits.
FORMAT = {
    "email": "@",
    "ip": "^[0-9]{1,3}(?:[.][0-9]{1,3}){3}$",
    "card": "^(?:[0-9]{4}([ -]?)[0-9]{4}\\1[0-9]{4}\\1[0-9]{4}|[0-9]{4}[ -]?[0-9]{6}[ -]?[0-9]{5})$",
    "phone": "^(?:[+][0-9]{1,3}[ .-]?)?[(]?[0-9]{2,4}[)]?[ .-][0-9]{3,4}[ .-][0-9]{3,4}$",
}
CONTEXT_CHARACTERS = 24


def _found(text: Column, pattern: str, offset: Column | int = 0, before: Column | str = "") -> Column:
    """All matches from left to right: start and end in characters, value, and what stands before."""
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    gaps = F.split(text, pattern, -1)
    paired = F.zip_with(values, gaps, lambda value, gap: F.struct(value.alias("value"), gap.alias("gap")))
    before = F.lit(before) if isinstance(before, str) else before
    start = F.struct(
        (F.lit(offset) if isinstance(offset, int) else offset).cast("long").alias("at"),
        F.array().cast("array<struct<start:long,end:long,value:string,before:string>>").alias("spans"),
    )

    def step(done: Column, pair: Column) -> Column:
        begin = done["at"] + F.length(pair["gap"])
        end = begin + F.length(pair["value"])
        lead = F.lower(F.right(F.concat(before, pair["gap"]), F.lit(CONTEXT_CHARACTERS)))
        span = F.struct(begin.alias("start"), end.alias("end"), pair["value"].alias("value"), lead.alias("before"))
        return F.struct(end.alias("at"), F.array_append(done["spans"], span).alias("spans"))

    matched = F.filter(paired, lambda pair: pair["value"].isNotNull())
    return F.aggregate(matched, start, step, lambda done: done["spans"])


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _passes_luhn(digits: Column) -> Column:
    def add(total: Column, place: Column) -> Column:
        digit = F.substr(digits, -place, F.lit(1)).cast("int")
        doubled = digit * 2 - F.when(digit > 4, 9).otherwise(0)
        return total + F.when(place % 2 == 0, doubled).otherwise(digit)

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add) % 10 == 0


def _is_card(value: Column, least: int, most: int) -> Column:
    digits = _digits(value)
    return F.when(F.length(digits).between(least, most), _passes_luhn(digits)).otherwise(False)


def _with_kind(spans: Column, kind: str, fixed: bool) -> Column:
    return F.transform(
        spans,
        lambda span: F.struct(
            F.lit(KINDS.index(kind)).alias("kind"),
            *(span[name].alias(name) for name in ("start", "end", "value", "before")),
            F.lit(fixed).alias("fixed"),
        ),
    )


def _number_spans(text: Column, offset: Column | int = 0, before: Column | str = "") -> Column:
    """Spans in one run of number characters: those of the fixed patterns, and candidates."""
    ips = F.filter(
        _found(text, IP, offset, before), lambda span: span["value"].rlike(rf"^{IP_PART}(?:[.]{IP_PART}){{3}}$")
    )
    cards = _found(text, CARD, offset, before)
    phones = F.filter(
        _found(text, PHONE, offset, before), lambda span: F.length(_digits(span["value"])).between(8, 15)
    )
    short_cards = F.filter(cards, lambda span: _is_card(span["value"], 13, 15))
    local_phones = F.filter(
        _found(text, LOCAL_PHONE, offset, before),
        lambda span: F.length(_digits(span["value"])).between(7, 12) & span["value"].rlike("[ ().-]"),
    )
    fixed = F.concat(
        _with_kind(ips, "ip", True),
        _with_kind(F.filter(cards, lambda span: _is_card(span["value"], 16, 19)), "card", True),
        _with_kind(phones, "phone", True),
    )
    loose = F.concat(_with_kind(short_cards, "card", False), _with_kind(local_phones, "phone", False))
    return _and_candidates(fixed, loose)


def _and_candidates(fixed: Column, loose: Column) -> Column:
    """Fixed spans, and the loose ones that touch none of them."""

    def apart(span: Column) -> Column:
        return ~F.exists(fixed, lambda other: (other["start"] < span["end"]) & (span["start"] < other["end"]))

    return F.concat(fixed, F.filter(loose, apart))


def spans(text: Column) -> Column:
    """All spans of a text in order of kind and start; those that aren't fixed are candidates."""
    none = F.array().cast("array<struct<kind:int,start:long,end:long,value:string,before:string,fixed:boolean>>")
    emails = F.when(text.contains("@"), _with_kind(_found(text, EMAIL), "email", True)).otherwise(none)
    spelled = _with_kind(_found(text, SPELLED_EMAIL), "email", False)
    spelled = F.when(text.rlike(r"[(\[]at[)\]]"), spelled).otherwise(none)
    numbers = F.flatten(
        F.transform(_found(text, NUMBERS), lambda run: _number_spans(run["value"], run["start"], run["before"]))
    )
    return F.array_sort(F.concat(_and_candidates(emails, spelled), numbers))


def _by_kind(kind: Column, patterns: dict[str, str], value: Column) -> Column:
    found = F.lit(False)
    for name, pattern in patterns.items():
        found = F.when(kind == KINDS.index(name), value.rlike(pattern)).otherwise(found)
    return found


def _votes(span: Column) -> dict[str, Column]:
    """For each labeler 1 (personal), -1 (not), or 0 (no opinion)."""
    bare = span["value"].rlike("^[0-9]+$")
    spaced = span["kind"].isin(KINDS.index("email"), KINDS.index("ip"))
    listed = F.when(spaced, span["value"]).otherwise(F.regexp_replace(span["value"], "[^0-9+]", ""))
    return {
        "format": F.when(_by_kind(span["kind"], FORMAT, span["value"]), 1).when(bare, -1).otherwise(0),
        "gazetteer": F.when(_by_kind(span["kind"], RULED_OUT, listed), -1)
        .when(_by_kind(span["kind"], LISTED, listed), 1)
        .otherwise(0),
        "context": F.when(span["before"].rlike(COUNTER_CUES), -1)
        .when(_by_kind(span["kind"], CUES, span["before"]), 1)
        .otherwise(0),
    }


def _features(span: Column) -> dict[str, Column]:
    """What the classifier looks at, each with a small fixed set of values."""
    value = span["value"]
    separators = F.when(value.rlike("[()]"), "brackets").when(value.contains("-"), "dash")
    return {
        "digits": F.least(F.length(_digits(value)), F.lit(20)).cast("string"),
        "separators": separators.when(value.contains(" "), "blank").when(value.contains("."), "dot").otherwise("none"),
        "groups": F.least(F.size(F.split(value, "[^0-9]+")), F.lit(6)).cast("string"),
    }


LABELERS = ("format", "gazetteer", "context")
FEATURES = ("digits", "separators", "groups")


@dataclass
class SpanModel:
    """Log-odds of being personal data: of each kind, and of each kind's feature values."""

    kinds: dict[int, float]
    features: dict[tuple[int, str, str], float]

    def accepts(self, span: Column) -> Column:
        """Whether the candidate is more likely personal than not."""
        odds = _lookup({str(kind): value for kind, value in self.kinds.items()}, span["kind"].cast("string"))
        for name, value in _features(span).items():
            known = {f"{k}:{v}": odd for (k, feature, v), odd in self.features.items() if feature == name}
            odds = odds + _lookup(known, F.concat_ws(":", span["kind"].cast("string"), value))
        return odds > 0


def _lookup(known: dict[str, float], key: Column) -> Column:
    if not known:
        return F.lit(0.0)
    table = F.map_from_arrays(F.lit(list(known)), F.lit(list(known.values())))
    return F.coalesce(F.try_element_at(table, key), F.lit(0.0))


def label_probabilities(patterns: list[Row], rounds: int = 50) -> list[float]:
    """Each vote pattern's probability of being personal data, by expectation-maximisation.

    patterns have kind, a vote of each labeler, fixed and count. Labelers are taken to err
    independently. Spans of the fixed patterns start out as personal, others by their votes;
    then the labelers' reliabilities and each kind's share are estimated in turns.
    """
    chance = [0.95 if p["fixed"] else 1 / (1 + math.exp(-sum(p[name] for name in LABELERS))) for p in patterns]
    for _ in range(rounds):
        totals: dict[tuple, float] = defaultdict(lambda: 1.0)
        for p, yes in zip(patterns, chance):
            for personal, weight in ((True, yes), (False, 1 - yes)):
                totals[p["kind"], p["fixed"], personal] += weight * p["count"]
                totals[personal] += weight * p["count"]
                for name in LABELERS:
                    totals[name, p[name], personal] += weight * p["count"]
        chance = []
        for p in patterns:
            odds = math.log(totals[p["kind"], p["fixed"], True] / totals[p["kind"], p["fixed"], False])
            for name in LABELERS:
                odds += math.log(totals[name, p[name], True] / totals[True])
                odds -= math.log(totals[name, p[name], False] / totals[False])
            chance.append(1 / (1 + math.exp(-max(-30.0, min(30.0, odds)))))
    return chance


def fit_span_model(documents: DataFrame, text_column: str = "text") -> SpanModel:
    """Learn from the spans and candidates of all documents, without labelled examples."""
    found = documents.select(F.explode(spans(F.col(text_column))).alias("span"))
    seen = _votes(found["span"]) | _features(found["span"])
    patterns = (
        found.select("span.kind", "span.fixed", *(column.alias(name) for name, column in seen.items()))
        .groupBy("kind", "fixed", *LABELERS, *FEATURES)
        .count()
        .collect()
    )
    patterns.sort(key=str)
    totals: dict[tuple, float] = defaultdict(lambda: 1.0)
    for p, yes in zip(patterns, label_probabilities(patterns)):
        for personal, weight in ((True, yes), (False, 1 - yes)):
            totals[p["kind"], personal] += weight * p["count"]
            for name in FEATURES:
                totals[p["kind"], name, p[name], personal] += weight * p["count"]
    kinds = {p["kind"]: math.log(totals[p["kind"], True] / totals[p["kind"], False]) for p in patterns}
    features = {}
    for p in patterns:
        for name in FEATURES:
            value = p["kind"], name, p[name]
            features[value] = math.log(totals[*value, True] / totals[*value, False]) - kinds[p["kind"]]
    return SpanModel(kinds, features)


def find_personal_data(documents: DataFrame, model: SpanModel, text_column: str = "text") -> DataFrame:
    """All rows and columns of documents, and personal_data: the spans found in the whole text.

    Each span has kind (a number in KINDS), start and end (characters, end exclusive), value,
    before and fixed. Null texts have none. A column of that name is replaced.
    """
    accepted = F.filter(
        spans(F.coalesce(F.col(text_column), F.lit(""))), lambda span: span["fixed"] | model.accepts(span)
    )
    return documents.withColumn("personal_data", accepted)


def _replace(text: Column, pattern: str, clean: Callable[[Column], Column]) -> Column:
    """The text with each match passed through clean."""
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    parts = F.zip_with(
        F.split(text, pattern, -1),
        matches,
        lambda gap, match: F.concat(gap, F.when(match.isNull(), "").otherwise(clean(match))),
    )
    return F.when(F.size(matches) > 0, F.array_join(parts, "")).otherwise(text)


def redact(text: Column, model: SpanModel) -> Column:
    """The text with each span replaced by its kind in capitals and brackets; e-mail addresses go first."""

    def clean_spelled(value: Column) -> Column:
        span = F.struct(F.lit(KINDS.index("email")).alias("kind"), value.alias("value"))
        return F.when(model.accepts(span), "[EMAIL]").otherwise(value)

    def clean_run(run: Column) -> Column:
        accepted = F.filter(_number_spans(run), lambda span: span["fixed"] | model.accepts(span))
        ordered = F.array_sort(F.transform(accepted, lambda s: F.struct(s["start"], s["end"], s["kind"])))
        begin = F.struct(F.lit(0).cast("long").alias("at"), F.lit("").alias("text"))

        def rest(done: Column) -> Column:
            return (done["at"] + 1).cast("int")

        def step(done: Column, span: Column) -> Column:
            name = F.element_at(F.array(*(F.lit(f"[{kind.upper()}]") for kind in KINDS)), span["kind"] + 1)
            gap = F.substr(run, rest(done), F.greatest(span["start"] - done["at"], F.lit(0)).cast("int"))
            longer = F.when(span["end"] <= done["at"], done["text"]).otherwise(F.concat(done["text"], gap, name))
            return F.struct(F.greatest(span["end"], done["at"]).alias("at"), longer.alias("text"))

        return F.aggregate(ordered, begin, step, lambda done: F.concat(done["text"], F.substr(run, rest(done))))

    without = F.regexp_replace(text, EMAIL, "[EMAIL]")
    return _replace(_replace(without, SPELLED_EMAIL, clean_spelled), NUMBERS, clean_run)


def personal_data_spans(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts, places and a checksum of the personal data in every document."""
    documents = read_table(spark, base_dir, "documents").select("doc_id", "text")
    found = find_personal_data(documents, fit_span_model(documents)).select("doc_id", "personal_data")

    def places(chosen: Column) -> Column:
        names = F.array(*map(F.lit, KINDS))
        return F.array_join(
            F.transform(chosen, lambda s: F.concat_ws(":", F.element_at(names, s["kind"] + 1), s["start"], s["end"])), ","
        )

    fixed = F.filter("personal_data", lambda span: span["fixed"])

    def count(kind: str) -> Column:
        return F.size(F.filter(fixed, lambda span: span["kind"] == KINDS.index(kind))).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id",
        *map(count, KINDS),
        F.sha2(places(fixed), 256).alias("base_sha256"),
        places(F.col("personal_data")).alias("spans"),
    )
