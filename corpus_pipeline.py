"""From raw documents to packed training sequences, in five stages.

Each stage takes the documents that the one before kept and returns documents of the same
columns; the last returns pieces of token sequences. Stages are written as tables in the shared
folder and read again, so a lost executor costs one stage's tasks at most.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from diamondwx.llm.mixing import mix_sources, repeat_documents
from diamondwx.llm.near_duplicates import drop_near_duplicates
from diamondwx.llm.packing import pack_documents
from diamondwx.llm.personal_data import fit_span_model, redact
from diamondwx.llm.quality import fit_on_labels, score_quality
from diamondwx.llm.stored import stored
from diamondwx.sources.tables import read_table


def _with_text(docs: DataFrame, text: Column) -> DataFrame:
    """Documents with another text, and its length where they carry one."""
    changed = docs.withColumn("text", text)
    if "n_chars" not in docs.columns:
        return changed
    return changed.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are more likely good than bad by the labels of others."""
    model = fit_on_labels(docs, read_table(spark, sf_dir, "labels"))
    return score_quality(docs, model).where("quality_score >= 0.5").select(*docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that shares four fifths of its five-word shingles."""
    return drop_near_duplicates(docs)


def remove_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with personal data replaced by its kind."""
    return _with_text(docs, redact(F.col("text"), fit_span_model(docs)))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """A row for each time that the mix of sources uses a document."""
    mixed = repeat_documents(mix_sources(docs)).select(*docs.columns)
    return _with_text(mixed, F.col("text"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token sequences of 2048 ids, as pieces of documents."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality", keep_good),
    ("near_duplicates", keep_one_of_each),
    ("personal_data", remove_personal_data),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), name)
    return STAGES[-1][1](spark, docs, sf_dir)
