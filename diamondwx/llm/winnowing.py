"""Winnowed fingerprints: which hashes of word sequences stand for a text, and where they lie.

Of every WINDOW successive hashes the smallest is kept, the rightmost if several are equal. Two
texts that share GRAM + WINDOW - 1 words in a row therefore share a kept hash.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

GRAM, WINDOW = 3, 4
WORD = r"[^\x20\x09-\x0D]+"


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """Use a value several times but compute it once."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _joined(first: Column, second: Column, distance: int, join: Callable[[Column, Column], Column]) -> Column:
    """Join each element of first with the one of second so many places later, or with null."""
    return F.zip_with(first, F.slice(second, distance + 1, F.greatest(F.size(second), F.lit(1))), join)


def _first(values: Column, dropped: int) -> Column:
    """All but the last so many elements, but one at least."""
    return _let(values, lambda all_values: F.slice(all_values, 1, F.greatest(F.size(all_values) - dropped, F.lit(1))))


def winnow(text: Column) -> Column:
    """The kept hashes of a text as structs of hash and place (of its first word), in text order.

    A text of fewer words than a sequence has one hash of all its words; null and empty texts
    have none.
    """
    words = F.coalesce(F.regexp_extract_all(text, F.lit(WORD), F.lit(0)), F.array().cast("array<string>"))

    def grams(hashes: Column) -> Column:
        rolled = hashes
        for distance in range(1, GRAM):
            rolled = _joined(rolled, hashes, distance, lambda a, b: F.xxhash64(a, b))
        return _first(rolled, GRAM - 1)

    def lower(a: Column, b: Column) -> Column:
        return F.least(a, b)

    def lowest(values: Column) -> Column:
        pairs = _joined(values, values, 1, lower)
        return _first(_let(pairs, lambda two: _joined(two, two, 2, lower)), WINDOW - 1)

    def kept(hashes: Column) -> Column:
        def place(least: Column, begin: Column) -> Column:
            found = F.lit(0)
            for distance in range(1, WINDOW):
                found = F.when(F.get(hashes, begin + distance) == least, distance).otherwise(found)
            return begin + found

        places = F.array_distinct(F.transform(lowest(hashes), place))
        return F.transform(places, lambda at: F.struct(F.get(hashes, at).alias("hash"), at.alias("place")))

    return _let(_let(F.transform(words, lambda word: F.xxhash64(word)), grams), kept)


def likeness(first: Column, second: Column) -> Column:
    """The share of two fingerprints' distinct hashes that both have; 1 if both are empty."""
    a, b = (F.array_distinct(F.transform(kept, lambda x: x["hash"])) for kept in (first, second))
    common = F.size(F.array_intersect(a, b))
    either = F.size(a) + F.size(b) - common
    return F.when(either == 0, 1.0).otherwise(common / either)
