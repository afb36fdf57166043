"""Readers for files on shared storage: header CSV exports and published documents."""

from __future__ import annotations

import csv
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from diamondwx.operators.loading import coerce_loaded
from diamondwx.sources.records import OPENED, csv_records

CSV_READ_OPTIONS = {
    "header": "true",
    "nullValue": "NULL",
    "escape": "\"",
}

WHOLE_NUMBER = "^[+-]?[0-9]{1,18}$"
NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"

TODAY_DOCUMENT_SCHEMA = (
    "site_id bigint, todayForecast struct<generatedAt:timestamp,forecastDate:string,"
    "periodName:string,summary:string,highTemperatureF:bigint,windSpeedMph:bigint,"
    "windDirectionCardinal:string,windDirectionDegrees:bigint>"
)


def files_by_header(spark: SparkSession, path: str) -> tuple[dict[str, list[str]], list[str]]:
    """The files under ``path`` by their first line, and those with line breaks in quotes (one short row per file)."""
    lines = spark.read.text(path).select(
        "value", F.col("_metadata.file_path").alias("file"),
        F.struct("_metadata.file_block_start", F.monotonically_increasing_id()).alias("place"))
    # If no line leaves a quote open, no line begins inside quotes.
    firsts = lines.groupBy("file").agg(
        F.min_by("value", "place").alias("header"), F.bool_or(F.col("value").rlike(OPENED)).alias("broken"))
    found: dict[str, list[str]] = {}
    broken = []
    for row in firsts.orderBy("file").collect():
        if row.broken:
            broken.append(unquote(row.file))
        else:
            found.setdefault(row.header.rstrip("\r"), []).append(unquote(row.file))
    return found, broken


def _text_cells(header: str) -> tuple[list[str], StructType]:
    """A header's names, and a text column for each."""
    names = next(csv.reader([header]), [])
    return names, StructType([StructField(f"_c{i}", StringType()) for i in range(len(names))])


def _parsed_records(spark: SparkSession, files: list[str]) -> list[DataFrame]:
    """The rows of files whose cells hold line breaks, a frame for each header."""
    records = csv_records(spark, files)
    of_header: dict[str, list[str]] = {}
    for row in records.where("number = 1").orderBy("file").collect():
        of_header.setdefault(row.record, []).append(row.file)
    parts = []
    for header, own in of_header.items():
        names, cells = _text_cells(header)
        rows = records.where(F.col("file").isin(own) & (F.col("number") > 1) & (F.trim("record") != ""))
        schema = ", ".join(f"{name} string" for name in cells.names)
        parsed = rows.select(F.from_csv("record", schema, CSV_READ_OPTIONS).alias("row"))
        parts.append(coerce_loaded(parsed.select("row.*"), names))
    return parts


def typed_columns(text: DataFrame) -> DataFrame:
    """Text columns as bigint or double where every value is such a number."""
    names = [name for name, kind in text.dtypes if kind == "string"]
    if not names:
        return text
    fits = text.agg(*[F.struct(F.bool_and(F.col(name).rlike(WHOLE_NUMBER)).alias("bigint"),
                               F.bool_and(F.col(name).rlike(NUMBER)).alias("double")).alias(name)
                      for name in names]).first()
    kinds = {name: "bigint" if fits[name].bigint else "double" for name in names if fits[name].double}
    return text.withColumns({name: F.col(name).cast(kind) for name, kind in kinds.items()})


def read_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """Read header CSV files with the text ``NULL`` as null: clean names, parsed dates and
    timestamps, numbers where a column holds nothing else.

    Files may order their columns differently or lack some: cells go by their header's name, and
    a column that a file lacks is null there. Types are chosen from the values of all files.
    Quoted cells may hold line breaks; large files are read by many tasks all the same.
    """
    plain, broken = files_by_header(spark, path)
    parts = _parsed_records(spark, broken) if broken else []
    for header, files in plain.items():
        names, cells = _text_cells(header)
        if names:
            parts.append(coerce_loaded(spark.read.schema(cells).options(**CSV_READ_OPTIONS).csv(files), names))
    if not parts:
        return spark.createDataFrame([], StructType())
    return typed_columns(reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts))


def read_today_documents(spark: SparkSession, path: str) -> DataFrame:
    """Published today's-forecast documents (JSON, one per line) as similarity targets.

    Documents missing the high temperature, wind speed or bearing are dropped; zero
    values are valid.  Columns match ``similarity.forecast_targets`` keyed by site.
    """
    docs = spark.read.schema(TODAY_DOCUMENT_SCHEMA).json(path)
    t = F.col("todayForecast")
    return docs.select(
        "site_id",
        t["generatedAt"].alias("generated_at"),
        t["highTemperatureF"].alias("target_temperature_f"),
        t["windSpeedMph"].alias("target_wind_speed_mph"),
        t["windDirectionDegrees"].alias("target_wind_direction_degrees"),
    ).where(F.col("target_temperature_f").isNotNull() & F.col("target_wind_speed_mph").isNotNull()
            & F.col("target_wind_direction_degrees").isNotNull())
