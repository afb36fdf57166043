"""Bounded samples of labelled documents for fitting classifiers on the driver."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def spread_sample(rows: DataFrame, limit: int, key: str = "id") -> DataFrame:
    """Up to ``limit`` rows, those whose keys have the lowest hashes.

    Hashes well above the expected limit are left out before rows are sorted, so what leaves
    the tasks doesn't grow with their number.
    """
    half_range, total = float(1 << 63), rows.count()
    order = F.xxhash64(key)
    if total > 4 * limit:
        rows = rows.where(order < int(half_range * (4 * limit / total - 1)))
    return rows.orderBy(order, key).limit(limit)


@dataclass
class LabelledSample:
    """Texts of both classes, and the share of label 1 among all labelled documents."""

    texts: list[str]
    labels: list[int]
    share: float


def labelled_sample(
    documents: DataFrame,
    labels: DataFrame,
    label_column: str,
    per_class: int,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> LabelledSample:
    """Up to ``per_class`` labelled documents of each class, chosen by a hash of their ids.

    Texts are taken whole. Ids with contradicting labels, labels other than 0 and 1 and null
    texts are left out; repeated rows count once.
    """
    agreed = (
        labels.where(F.col(label_column).isin(0, 1) & F.col(id_column).isNotNull())
        .groupBy(F.col(id_column).alias("id"))
        .agg(F.min(label_column).alias("label"), F.max(label_column).alias("other"))
        .where("label = other")
        .select("id", "label")
    )
    counts = dict(agreed.groupBy("label").count().collect())
    of_class = [spread_sample(agreed.where(F.col("label") == c), per_class) for c in (0, 1)]
    chosen = F.broadcast(of_class[0].unionByName(of_class[1]))
    rows = (
        documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
        .where("text is not null")
        .join(chosen, "id")
        .groupBy("id", "label")
        .agg(F.min("text").alias("text"))
        .collect()
    )
    rows.sort(key=lambda row: row["id"])
    total = sum(counts.values())
    return LabelledSample(
        [row["text"] for row in rows], [row["label"] for row in rows], counts.get(1, 0) / total if total else 0.5
    )
