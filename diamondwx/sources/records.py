"""Records of CSV files whose quoted cells hold line breaks, put together by many tasks per file.

Whether a line begins inside quotes depends on all lines before it. But each line can only do
one of four things to that state: keep it, flip it, open it or close it. What follows the last
opening or closing is a count of flips, so running totals within each part of a file, and then
over its parts, tell every line's state without reading a file in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

_INSIDE = r'[^"]*+(?:""[^"]*+)*+'
_CELLS = rf'(?:(?:"{_INSIDE}"[^,]*+|[^",][^,]*+|),)*+'
#: Lines that end inside quotes if they begin outside, or inside. Quotes only count at a cell's start.
OPENED = rf'^{_CELLS}"{_INSIDE}\z'
STILL_OPEN = rf'^{_INSIDE}(?:\z|"[^,]*+,{_CELLS}"{_INSIDE}\z)'


def _with_state(rows: DataFrame, settled: Column, flips: Column, order: WindowSpec) -> DataFrame:
    """Add ``flipped`` and ``anchor``, running totals up to and with each row.

    ``settled`` is 1 or 0 where a row opens or closes quotes whatever came before, else null.
    """
    rows = rows.withColumn("flipped", F.sum(flips).over(order))
    return rows.withColumn("anchor", F.last(settled + F.col("flipped"), ignorenulls=True).over(order))


def _open(begin: Column) -> Column:
    """1 if a row ends inside quotes, given the state before the first one."""
    return (F.coalesce(F.col("anchor"), begin) + F.col("flipped")) % 2


def csv_records(spark: SparkSession, files: list[str]) -> DataFrame:
    """The records of all files: file, number (from 1 in each file) and record.

    Line breaks within a record become line feeds. A quote that is never closed reaches to the
    end of its file.
    """
    opened, still_open = F.col("value").rlike(OPENED), F.col("value").rlike(STILL_OPEN)
    lines = spark.read.text(files).select(
        "value",
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("part"),
        F.monotonically_increasing_id().alias("line"),
        F.when(opened == still_open, opened.cast("int")).alias("settled"),
        (opened & ~still_open).cast("int").alias("flips"),
    )
    in_part = Window.partitionBy("file", "part").orderBy("line")
    over_parts = Window.partitionBy("file").orderBy("part")
    lines = _with_state(lines, F.col("settled"), F.col("flips"), in_part)

    parts = lines.groupBy("file", "part").agg(
        F.max_by("anchor", "line").alias("anchor"), F.max_by("flipped", "line").alias("flipped")
    )
    settled = F.when(F.col("anchor").isNotNull(), _open(F.lit(0)))
    parts = parts.select("file", "part", settled.alias("settled"), (F.col("flipped") % 2).alias("flips"))
    parts = _with_state(parts, F.col("settled"), F.when(F.col("settled").isNull(), F.col("flips")).otherwise(0), over_parts)
    begins = parts.select("file", "part", F.lag(_open(F.lit(0)), 1, 0).over(over_parts).alias("begin"))

    lines = lines.join(begins, ["file", "part"]).withColumn("open", _open(F.col("begin")))
    lines = lines.withColumn("starts", 1 - F.coalesce(F.lag("open").over(in_part), "begin"))
    lines = lines.withColumn("number", F.sum("starts").over(in_part))
    started = lines.groupBy("file", "part").agg(F.sum("starts").alias("started"))
    earlier = F.sum("started").over(over_parts) - F.col("started")
    lines = lines.join(started.select("file", "part", earlier.alias("earlier")), ["file", "part"])
    lines = lines.withColumn("number", F.col("number") + F.col("earlier"))

    whole = (F.col("starts") == 1) & (F.col("open") == 0)
    pieces = F.array_sort(F.collect_list(F.struct("part", "line", "value")))
    joined = lines.where(~whole).groupBy("file", "number").agg(F.array_join(pieces["value"], "\n").alias("record"))
    return lines.where(whole).select("file", "number", F.col("value").alias("record")).unionByName(joined)
