"""Intermediate results kept as tables in the cluster's shared folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from diamondwx.session import output_path


def stored(frame: DataFrame, name: str, **options: str) -> DataFrame:
    """Write a frame as a new Parquet table and read it back.

    This cuts the lineage, survives lost executors, and tells the planner the true size, so
    that only tables small enough are broadcast. Options are those of Spark's Parquet writer.
    """
    path = output_path(frame.sparkSession, "intermediate", f"{name}-{uuid.uuid4().hex}")
    frame.write.options(**options).parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)
