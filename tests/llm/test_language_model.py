"""The language model against plain Python: seatings by listing them all, probabilities by hand."""

from collections import Counter
from math import log10, prod

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from diamondwx.llm import language_model
from diamondwx.llm.language_model import DISCOUNT, STRENGTH, deal, document_scores, score_documents, seat, seatings, unpack


def arrangements(customers):
    """All ways to seat so many customers, as lists of their tables' sizes."""
    if customers == 0:
        yield []
        return
    for sizes in arrangements(customers - 1):
        yield sizes + [1]
        for i in range(len(sizes)):
            yield sizes[:i] + [sizes[i] + 1] + sizes[i + 1 :]


def table_shares(customers, own, served, tables):
    """Probability of each number of tables, given the other pairs' ones."""
    weights = Counter()
    for sizes in arrangements(customers):
        weight = prod(prod(k - DISCOUNT for k in range(1, size)) for size in sizes)
        for k in range(1, len(sizes)):
            weight *= (STRENGTH + DISCOUNT * (own + k)) * (served + k - DISCOUNT) / (STRENGTH + tables + k)
        weights[len(sizes)] += weight
    return [weights[t] / sum(weights.values()) for t in range(1, customers + 1)]


@pytest.mark.parametrize("customers, own, served, tables", [(2, 0, 0, 0), (3, 2, 5, 9), (6, 40, 30, 50), (7, 0, 1, 1000)])
def test_tables_are_drawn_as_often_as_listed_seatings_say(customers, own, served, tables):
    draws = 40_000
    columns = (np.full(draws, value) for value in (customers, own, served, tables))
    taken = seat(*columns, seatings(16), np.random.default_rng(1))
    shares = np.bincount(taken, minlength=customers + 1)[1:] / draws
    assert np.abs(shares - table_shares(customers, own, served, tables)).max() < 0.012


def test_many_customers_take_plausible_tables():
    customers = np.array([1, 2, 255, 256, 257, 5000, 3_000_000])
    rest = np.full(len(customers), 1000)
    taken = seat(customers, rest, rest, rest * 1000, seatings(256), np.random.default_rng(0))
    assert taken[0] == 1 and (taken >= 1).all() and (taken <= customers).all() and taken[-1] < 3_000_000


def test_scores_equal_plain_python_where_no_pair_repeats(spark):
    # Without repeated pairs every customer has a table of its own, so nothing is left to chance.
    texts = ["a b c a c", "B a d\tb d", "e"]
    unseen = ["a b", "b q c", None, "q q"]
    rows = spark.createDataFrame(list(enumerate(texts + unseen)), "doc_id long, text string")
    found = {row.doc_id: row for row in score_documents(rows, rows.where("doc_id < 1")).collect()}
    learned = "a b c a c".split() + [None]
    pairs = Counter(zip([None] + learned, learned))
    assert max(pairs.values()) == 1
    customers, served = Counter(p for p, _ in pairs), Counter(w for _, w in pairs)
    total, size = sum(served.values()), len(served)
    for doc_id, text in enumerate(texts + unseen):
        words = (text or "").lower().split() + [None]
        score = base = 0.0
        for previous, word in zip([None] + words, words):
            n, own = customers[previous], customers[previous]
            parent = (served[word] - DISCOUNT if served[word] else STRENGTH + DISCOUNT * size) / (STRENGTH + total)
            kept = (1 - DISCOUNT) / (STRENGTH + n) if pairs[previous, word] else 0
            score += log10(kept + (STRENGTH + DISCOUNT * own) / (STRENGTH + n) * parent)
            base += log10((learned.count(word) + 0.5) / (len(learned) + 0.5 * (size + 1)))
        row = found[doc_id]
        assert row.n_tokens == len(words) and row.n_known == sum(w in learned for w in words)
        assert row.train_tokens == 6 and abs(row.base_score - base) < 1e-9 and abs(row.score - score) < 1e-5


def test_held_out_texts_are_likelier_than_by_word_frequency(spark, tmp_path):
    # Made-up texts in which the next word mostly follows from the last one.
    random = np.random.default_rng(0)
    steps = random.integers(0, 200, (200, 3))
    texts = []
    for _ in range(400):
        walk = [0]
        while len(walk) < 80:
            walk.append(steps[walk[-1], random.integers(3)])
        texts.append(" ".join(f"w{i}" for i in walk))
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    found = document_scores(spark, str(tmp_path)).where("held_out")
    row = found.agg(F.count("*").alias("n"), F.sum("score").alias("score"), F.sum("base_score").alias("base")).first()
    assert 40 < row.n < 130 and row.score > 0.4 * row.base


def test_pairs_of_common_words_take_few_bytes():
    previous, words = np.random.default_rng(0).integers(0, 1 << 20, (2, 100_000)).astype(np.uint64)
    dealt = deal(previous, words, 3, 1 << 20)
    found = [unpack(dealt.column(name)) for name in ("contexts", "followers")]
    assert sorted(zip(*found)) == sorted(zip(previous, words))
    assert dealt.nbytes < 7 * len(words)


def test_pairs_of_frequent_words_take_fewer_bytes():
    # As in texts, few words are frequent; these have the lowest numbers.
    previous, words = (np.random.default_rng(0).zipf(1.2, (2, 200_000)) % (1 << 20)).astype(np.uint64)
    dealt = deal(previous, words, 3, 1 << 20, counts=np.ones(len(words), np.uint64))
    found = [unpack(dealt.column(name)) for name in ("contexts", "followers")]
    assert sorted(zip(*found)) == sorted(zip(previous, words))
    assert dealt.nbytes < 3 * len(words)


@pytest.mark.parametrize("values", [[7], [0, 2**64 - 1], [2**64 - 1, 0, 5], [3, 3, 3], [2**63, 2**63 + 1, 2**64 - 2]])
def test_packed_values_come_back(values):
    values = np.array(values, np.uint64)
    assert (unpack(pa.chunked_array([[language_model.pack(values)] * 2])) == np.append(values, values)).all()


def test_frequent_words_have_the_lowest_numbers(spark):
    rows = spark.createDataFrame([(" ".join(f"w{i}" for i in range(n)),) for n in range(1, 30)], "text string")
    customers = language_model.Model(rows, 0, 1).scores.customers
    assert len(customers) == 30 and list(customers) == sorted(customers, reverse=True)


def test_words_and_pairs_beyond_the_common_ones_score_alike(spark, monkeypatch):
    # Made-up texts that repeat pairs of frequent and of rare words.
    random = np.random.default_rng(0)
    texts = [" ".join(f"w{i}" for i in random.geometric(0.1, 50)) for _ in range(60)] + ["new w1 w90 new", None]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    training = rows.where("doc_id < 50")
    whole = {row.doc_id: row for row in score_documents(rows, training).collect()}
    monkeypatch.setattr(language_model, "COMMON_WORDS", 8)
    monkeypatch.setattr(language_model, "COMMON_PAIRS", 20)
    found = score_documents(rows, training).collect()
    assert len(found) == len(texts)
    for row in found:
        same = whole[row.doc_id]
        assert row[:4] == same[:4] and row.base_score == pytest.approx(same.base_score)
        assert row.score == pytest.approx(same.score, rel=0.02)
