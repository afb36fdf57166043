"""Toxicity scores from a sparse linear model over hashed word n-grams and skip-grams."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from diamondwx.llm.samples import LabelledSample, labelled_sample
from diamondwx.llm.words import distinct_values, mix, owners, row_blocks, word_hashes
from diamondwx.sources.tables import read_table

#: Feature slots; a text's features are hashed into them.
SLOTS = 1 << 21
BLOCK_BYTES = 4_000_000


def features(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Text number and slot of every word, word pair and pair around one skipped word."""
    words, bounds = word_hashes(column)
    own = owners(bounds)
    texts, slots = [own], [words]
    for distance in (1, 2):
        inside = own[distance:] == own[:-distance]
        pairs = mix(words[:-distance] + np.uint64(distance)) + words[distance:]
        texts.append(own[distance:][inside])
        slots.append(mix(pairs[inside]))
    return np.concatenate(texts), (np.concatenate(slots) % np.uint64(SLOTS)).astype(np.int64)


@dataclass
class ToxicityModel:
    """The slots with a weight other than 0, their weights, and the intercept."""

    slots: np.ndarray
    weights: np.ndarray
    intercept: float

    def scores(self, column: pa.Array, dense: np.ndarray) -> np.ndarray:
        """Each text's probability of label 1; a slot counts once however often it occurs."""
        texts, slots = features(column)
        telling = dense[slots] != 0
        pairs = distinct_values(texts[telling] * SLOTS + slots[telling])
        sums = np.bincount(pairs // SLOTS, dense[pairs % SLOTS], len(column))
        return 1 / (1 + np.exp(-np.clip(sums + self.intercept, -500, 500)))

    def dense(self) -> np.ndarray:
        weights = np.zeros(SLOTS)
        weights[self.slots] = self.weights
        return weights


def _log_odds(share: float) -> float:
    share = min(max(share, 1e-6), 1 - 1e-6)
    return float(np.log(share / (1 - share)))


def fit_toxicity_model(
    sample: LabelledSample, epochs: int = 3, alpha: float = 1.0, beta: float = 1.0, l1: float = 3.0, l2: float = 1.0
) -> ToxicityModel:
    """Follow-the-regularised-leader over the sample's texts in seeded random order.

    Each slot has a learning rate of its own that falls with the gradients it has seen, and
    weights whose evidence stays below ``l1`` are exactly 0. The intercept is moved from the
    sample's mix of classes to that of all labelled documents. With a class missing, every text
    gets the share of label 1 among these.
    """
    labels = np.array(sample.labels, np.float64)
    if not 0 < labels.sum() < len(labels):
        return ToxicityModel(np.zeros(0, np.int64), np.zeros(0), _log_odds(sample.share))
    own_slots = []
    for text in sample.texts:  # one at a time, as the driver holds the whole sample
        own_slots.append(distinct_values(features(pa.array([text]))[1]).astype(np.int32))
    z, n = np.zeros(SLOTS + 1), np.zeros(SLOTS + 1)
    penalty = np.full(SLOTS + 1, l1)
    penalty[SLOTS] = 0  # the intercept

    def weights(at: np.ndarray) -> np.ndarray:
        own = z[at]
        shrunk = np.sign(own) * np.maximum(np.abs(own) - penalty[at], 0)
        return -shrunk / ((beta + np.sqrt(n[at])) / alpha + l2)

    random = np.random.default_rng(0)
    for _ in range(epochs):
        for text in random.permutation(len(labels)):
            at = np.append(own_slots[text], SLOTS)
            now = weights(at)
            gradient = 1 / (1 + np.exp(-np.clip(now.sum(), -30, 30))) - labels[text]
            rate = (np.sqrt(n[at] + gradient * gradient) - np.sqrt(n[at])) / alpha
            z[at] += gradient - rate * now
            n[at] += gradient * gradient
    fitted = weights(np.arange(SLOTS + 1))
    kept = np.flatnonzero(fitted[:SLOTS])
    prior = _log_odds(sample.share) - _log_odds(labels.mean())
    return ToxicityModel(kept, fitted[kept], float(fitted[SLOTS]) + prior)


def score_toxicity(documents: DataFrame, model: ToxicityModel, text_column: str = "text") -> DataFrame:
    """All rows and columns of documents, and toxicity_score: the probability of label 1.

    Whole texts count; null texts score as empty ones and equal texts alike. A column of that
    name is replaced, and all others are kept. An empty table stays empty.
    """
    fitted = documents.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        dense = fitted.value.dense()
        for block in row_blocks(batches, "text", BLOCK_BYTES):
            scores = fitted.value.scores(block.column("text"), dense)
            yield pa.RecordBatch.from_arrays([block.column("row"), pa.array(scores)], ["row", "toxicity_score"])

    rows = documents.select(F.struct(documents.drop("toxicity_score")["*"]).alias("row"), F.col(text_column).alias("text"))
    schema = StructType([rows.schema["row"], StructField("toxicity_score", DoubleType())])
    return rows.mapInArrow(score, schema).select("row.*", "toxicity_score")


def held_out(id_column: str = "doc_id"):
    """Documents that the model doesn't learn from: a fifth, by a checksum of their ids."""
    return F.crc32(F.col(id_column).cast("string").cast("binary")) % 5 == 0


def toxicity_scores(spark: SparkSession, base_dir: str, per_class: int = 4000) -> DataFrame:
    """Every document's probability of being toxic; predicted is 1 from 0.5 on.

    The model learns from up to ``per_class`` labelled documents of each class.
    """
    documents = read_table(spark, base_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, base_dir, "labels").where(~held_out())
    model = fit_toxicity_model(labelled_sample(documents, labels, "toxic", per_class))
    return score_toxicity(documents, model).select(
        "doc_id",
        F.coalesce(held_out(), F.lit(False)).alias("held_out"),
        F.col("toxicity_score").alias("score"),
        (F.col("toxicity_score") >= 0.5).cast("int").alias("predicted"),
    )
