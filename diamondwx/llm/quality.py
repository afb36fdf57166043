"""Quality scores from how well a text compresses with dictionaries of good and of bad text."""

from __future__ import annotations

import random
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from diamondwx.llm.samples import LabelledSample, labelled_sample
from diamondwx.llm.words import text_bytes
from diamondwx.sources.tables import read_table

#: Bytes compressed at a time: short enough that the dictionary decides the size throughout.
WINDOW = 512
DICTIONARY_BYTES = 1 << 16
#: Added to the compressed sizes that normalise a difference, so short texts stay near 0.
DAMPING = 600


def _windows(data: bytes) -> list[bytes]:
    return [data[begin : begin + WINDOW] for begin in range(0, len(data), WINDOW)]


def _dictionary(texts: list[bytes]) -> bytes:
    windows = [window for text in texts for window in _windows(text)]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, windows).as_bytes()
    except zstandard.ZstdError:  # too little text to choose from: it serves as it is
        return b"".join(windows)[-DICTIONARY_BYTES:]


class Compressors:
    """Sizes of a text under the bad and the good dictionary."""

    def __init__(self, bad: bytes, good: bytes):
        self.compressors = []
        for content in (bad, good):
            options = {"write_content_size": False, "write_dict_id": False}
            if len(content) >= 8:
                dictionary = zstandard.ZstdCompressionDict(content)
                dictionary.precompute_compress(level=1)
                options["dict_data"] = dictionary
            self.compressors.append(zstandard.ZstdCompressor(level=1, **options))

    def difference(self, text: bytes) -> float:
        """(bad - good) / (bad + good) in compressed bytes: higher for good text, 0 if empty."""
        windows = _windows(text)
        bad, good = (sum(len(c.compress(window)) for window in windows) for c in self.compressors)
        return (bad - good) / (bad + good + DAMPING)


@dataclass
class QualityModel:
    """Two dictionaries and the steps of a rising curve from size difference to probability."""

    bad: bytes
    good: bytes
    differences: np.ndarray
    probabilities: np.ndarray

    def scores(self, texts: Iterator[bytes]) -> np.ndarray:
        compressors = Compressors(self.bad, self.good)
        found = np.fromiter(map(compressors.difference, texts), np.float64)
        return np.interp(found, self.differences, self.probabilities)


def rising_curve(x: np.ndarray, y: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The non-decreasing steps closest to the weighted points (isotonic regression).

    Points of equal x are one point, at their mean.
    """
    steps: list[np.ndarray] = []
    values, own = np.unique(x, return_inverse=True)
    totals, heights = np.bincount(own, weights), np.bincount(own, weights * y)
    for value, total, height in zip(values, totals, heights):
        steps.append(np.array([total, total * value, height]))
        while len(steps) > 1 and steps[-2][2] * steps[-1][0] >= steps[-1][2] * steps[-2][0]:
            last = steps.pop()
            steps[-1] = steps[-1] + last
    total, xs, ys = np.array(steps).T
    return xs / total, ys / total


def fit_quality_model(sample: LabelledSample) -> QualityModel:
    """Build dictionaries from half of each class and the score's curve from the other half.

    Points count by the share of their class among all labelled documents, which makes the
    score a probability. With a class missing, every text gets the share of label 1.
    """
    texts: tuple[list[bytes], list[bytes]] = ([], [])
    for text, label in zip(sample.texts, sample.labels):
        texts[label].append(text.encode())
    for own in texts:
        random.Random(0).shuffle(own)
    if min(map(len, texts)) < 2:
        return QualityModel(b"", b"", np.zeros(1), np.full(1, sample.share))
    bad, good = (_dictionary(own[::2]) for own in texts)
    compressors = Compressors(bad, good)
    found = [np.array([compressors.difference(text) for text in own[1::2]]) for own in texts]
    weights = [np.full(len(x), share / len(x)) for x, share in zip(found, (1 - sample.share, sample.share))]
    labels = np.repeat([0.0, 1.0], [len(x) for x in found])
    return QualityModel(bad, good, *rising_curve(np.concatenate(found), labels, np.concatenate(weights)))


def score_quality(documents: DataFrame, model: QualityModel, text_column: str = "text") -> DataFrame:
    """All rows and columns of documents, and quality_score: the probability of label 1.

    Whole texts are compressed; null texts score as empty ones and equal texts alike. A column
    of that name is replaced, and all others are kept. An empty table stays empty.
    """
    fitted = documents.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, bounds = text_bytes(batch.column("text"))
            raw, ends = memoryview(data), bounds.tolist()
            scores = fitted.value.scores(raw[a:b].tobytes() for a, b in zip(ends, ends[1:]))
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(scores)], ["row", "quality_score"])

    rows = documents.select(F.struct(documents.drop("quality_score")["*"]).alias("row"), F.col(text_column).alias("text"))
    schema = StructType([rows.schema["row"], StructField("quality_score", DoubleType())])
    return rows.mapInArrow(score, schema).select("row.*", "quality_score")


def held_out(id_column: str = "doc_id"):
    """Documents that the model doesn't learn from: a third, by a checksum of their ids."""
    return F.crc32(F.col(id_column).cast("string").cast("binary")) % 3 == 1


def fit_on_labels(
    documents: DataFrame, labels: DataFrame, per_class: int = 2000
) -> QualityModel:
    """Fit on up to ``per_class`` labelled documents of each class that aren't held out."""
    return fit_quality_model(labelled_sample(documents, labels.where(~held_out()), "quality", per_class))


def quality_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's probability of good quality; predicted is 1 from 0.5 on."""
    documents = read_table(spark, base_dir, "documents").select("doc_id", "text")
    model = fit_on_labels(documents, read_table(spark, base_dir, "labels"))
    return score_quality(documents, model).select(
        "doc_id",
        F.coalesce(held_out(), F.lit(False)).alias("held_out"),
        F.col("quality_score").alias("score"),
        (F.col("quality_score") >= 0.5).cast("int").alias("predicted"),
    )
