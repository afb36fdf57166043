"""Personal data: fixed patterns against plain Python, and what the public lists know."""

import hashlib
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from diamondwx.llm.gazetteer import LISTED, RULED_OUT
from diamondwx.llm.personal_data import KINDS, find_personal_data, fit_span_model, personal_data_spans

# Pieces of made-up texts; the card numbers are public test numbers.
PIECES = (
    "a.b@c.org x@y @z.de %+@- é 10.0.0.256 10.0.0.25 1.2.3.4.5 007.1.2.3 4111111111111111 4111-1111 5500 0000 0004 "
    "+1 (499) 555-0100 +49 30 123456 + ( ) . - , 378282246310005 mail card"
).split(" ") + [" ", "\n", ""]


def luhn(digits):
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def plain_spans(text):
    """The fixed patterns' spans by kind and start."""
    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda value, digits: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda value, digits: max(map(int, value.split("."))) <= 255),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda value, digits: 16 <= len(digits) <= 19 and luhn(digits)),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda value, digits: 8 <= len(digits) <= 15),
    }
    for kind, (pattern, holds) in rules.items():
        for match in re.finditer(pattern, text or ""):
            if holds(match[0], re.sub("[^0-9]", "", match[0])):
                yield kind, match.start(), match.end()


def test_fixed_spans_equal_plain_python(spark, tmp_path):
    random = np.random.default_rng(0)
    texts = [None, ""] + ["".join(p + " " * random.integers(2) for p in random.choice(PIECES, 12)) for _ in range(1500)]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    found = {row.doc_id: row for row in personal_data_spans(spark, str(tmp_path)).collect()}
    assert len(found) == len(texts)
    for doc_id, text in enumerate(texts):
        expected, row = list(plain_spans(text)), found[doc_id]
        assert [row[f"n_{kind}"] for kind in KINDS] == [sum(k == kind for k, *_ in expected) for kind in KINDS], text
        names = [f"{kind}:{start}:{end}" for kind, start, end in expected]
        assert row.base_sha256 == hashlib.sha256(",".join(names).encode()).hexdigest(), text
        assert set(names) <= set(row.spans.split(",") if row.spans else [])


@pytest.mark.parametrize(
    "kind, listed, ruled_out, unknown",
    [
        ("email", ["a@b.com", "a (at) b (dot) org", "a@b.co.uk"], ["logo@2x.png", "me@host.local"], ["a@b.qqq"]),
        ("ip", ["8.8.4.4", "172.32.0.1", "100.63.0.1"], ["10.1.2.3", "172.16.0.1", "100.64.0.1", "239.1.1.1"], []),
        ("card", ["4111111111111111", "378282246310005", "30569309025904"], ["1234567812345670", "411111111111111"], []),
        ("phone", ["+493012345678", "+14995550100", "004420712345", "2125550100"], ["+21012345678", "+99912345678"], ["12345678"]),
    ],
)
def test_public_lists_tell_values_apart(spark, kind, listed, ruled_out, unknown):
    # Made-up addresses and numbers, and public test cards.
    votes = {value: 1 for value in listed} | {value: -1 for value in ruled_out} | {value: 0 for value in unknown}
    vote = F.when(F.col("value").rlike(RULED_OUT[kind]), -1).when(F.col("value").rlike(LISTED[kind]), 1).otherwise(0)
    assert dict(spark.createDataFrame([(v,) for v in votes], "value string").select("value", vote).collect()) == votes


def test_spans_without_a_fixed_pattern_are_learned(spark):
    # Made-up phone numbers and orders: only the numbers look like phone numbers in a phone's company.
    calls = [(i, f"call my phone 212-555-{i:04} today, mail a{i}@b.org") for i in range(300)]
    orders = [(i + 300, f"order no. {i:04}.{i:04} was shipped") for i in range(300)]
    rows = spark.createDataFrame(calls + orders, "doc_id long, text string")
    found = find_personal_data(rows, fit_span_model(rows))
    kinds = dict(found.select("doc_id", F.transform("personal_data", lambda s: s["kind"])).collect())
    assert all(kinds[i] == [0, 3] for i in range(300)) and not any(kinds[i] for i in range(300, 600))
