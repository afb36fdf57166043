"""Writers: catalog tables, quarantines, CSV and JSON documents.

Outputs are published, never overwritten in place: each run writes a new folder
under the shared output directory and then points the catalog table at it.  A
reader therefore sees the previous or the new version, never a half-written one,
and a rerun replaces the table with identical content.  Old versions are left for
the operator's retention policy; nothing here deletes files.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from diamondwx.session import output_path

NAMESPACES = ("raw", "analytics", "main")

JSON_FORMAT = {"ignoreNullFields": "false"}


def run_id() -> str:
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{stamp}-{uuid.uuid4().hex[:12]}"


def ensure_namespaces(spark: SparkSession, names=NAMESPACES) -> None:
    """Create the raw, analytics and main namespaces if absent."""
    for ns in names:
        loc = output_path(spark, "warehouse", f"{ns}.db")
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {ns} LOCATION '{loc}'")


def version_path(spark: SparkSession, kind: str, name: str) -> str:
    return output_path(spark, kind, name.replace(".", "/"), run_id())


def publish_table(spark: SparkSession, df: DataFrame, name: str, fmt: str = "parquet",
                  options: dict | None = None, read_options: dict | None = None) -> str:
    """Write ``df`` to a fresh folder and point catalog table ``name`` at it.

    The table has the schema of ``df``. While that stays the same, an existing table is switched
    with one ``ALTER TABLE ... SET LOCATION`` and is never missing from the catalog; with other
    columns or types it is registered anew. ``read_options`` are the table's own format options
    where they differ from those of the writer.
    """
    path = version_path(spark, "tables", name)
    df.write.format(fmt).options(**(options or {})).save(path)
    return _switch_table(spark, df, name, path, fmt, options or {} if read_options is None else read_options)


def _switch_table(spark: SparkSession, df: DataFrame, name: str, path: str, fmt: str, read_options: dict) -> str:
    """Point catalog table ``name`` at a folder that holds the rows of ``df``."""
    if "." in name:
        ensure_namespaces(spark, [name.split(".")[0]])
    if spark.catalog.tableExists(name):
        if spark.table(name).dtypes == df.dtypes:
            spark.sql(f"ALTER TABLE {name} SET LOCATION '{path}'")
            spark.sql(f"REFRESH TABLE {name}")
            return path
        if spark.catalog.getTable(name).tableType != "EXTERNAL":
            raise ValueError(f"{name} has other columns and owns its files, so it isn't replaced")
        spark.sql(f"DROP TABLE {name}")
    spark.catalog.createTable(name, path=path, source=fmt, schema=df.schema, **read_options)
    return path


def write_quarantine(spark: SparkSession, df: DataFrame, name: str) -> str:
    """Write rejected rows to a new quarantine folder and register ``quarantine_<name>``."""
    return publish_table(spark, df, f"raw.quarantine_{name}")


def write_json_documents(spark: SparkSession, df: DataFrame, name: str) -> str:
    """Publish one JSON document per row (JSON Lines), nulls kept as explicit nulls.

    The documents become catalog table ``name``; republishing switches the table to
    the new folder as a whole.
    """
    return publish_table(spark, df, name, fmt="json", options=JSON_FORMAT)


def write_document_sets(spark: SparkSession, sets: dict[str, DataFrame]) -> None:
    """Publish several sets of documents together, each as ``write_json_documents`` does.

    No table is switched before all sets are written, so a run that fails while it computes or
    writes leaves every earlier set as it was.
    """
    paths = {name: version_path(spark, "tables", name) for name in sets}
    for name, df in sets.items():
        df.write.format("json").options(**JSON_FORMAT).save(paths[name])
    for name, df in sets.items():
        _switch_table(spark, df, name, paths[name], "json", JSON_FORMAT)


CSV_FORMAT = {
    "header": "true",
    "escape": "\"",
    "multiLine": "true",
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

#: Stands for quoted empty text while a file is read, as Spark would take it for a null.
EMPTY_TEXT = "\u0000empty\u0000"


def write_csv(spark: SparkSession, df: DataFrame, name: str, null_text: str = "") -> str:
    """Publish header CSV files as table ``name``, replacing its earlier files.

    Nulls are written as ``null_text``, empty text as a pair of quotes; text with commas, quotes
    or line breaks is quoted, with its quotes doubled.
    """
    cells = {**CSV_FORMAT, "nullValue": null_text}
    return publish_table(spark, df, name, fmt="csv", options={**cells, "emptyValue": "\"\""},
                         read_options={**cells, "emptyValue": ""})


def read_csv(spark: SparkSession, path: str, schema: StructType, null_text: str = "") -> DataFrame:
    """Read the files of ``write_csv`` back to the rows written."""
    cells = spark.read.schema(schema).options(**CSV_FORMAT, nullValue=null_text, emptyValue=EMPTY_TEXT).csv(path)
    return cells.replace(EMPTY_TEXT, "", [name for name, kind in cells.dtypes if kind == "string"])
