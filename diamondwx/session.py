"""Spark session settings and the shared working folder.

Jobs that write tables, quarantines or reports put them under one shared folder:
``spark.diamondwx.outputDir`` when set, else a ``diamondwx`` folder inside the
cluster's ``spark.checkpoint.dir``.  On a local master with neither setting a fresh
temporary folder is used (tests and single-machine runs); on a cluster a missing
setting is an error, never a machine-local folder.
"""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import SparkSession

OUTPUT_DIR_CONF = "spark.diamondwx.outputDir"

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None,
    app_name: str = "diamondwx",
    shuffle_partitions: int | None = None,
    extra: dict | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs rely on.

    The session time zone must be UTC: instants are compared and formatted as UTC
    and converted to a park's zone explicitly.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for k, v in conf.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def _checkpoint_dir(spark: SparkSession) -> str | None:
    """The configured checkpoint folder, else the context's own.

    Spark gives each application a new folder inside the configured one; outputs and stream
    state stay in the configured folder itself, where the next application finds them.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    return configured or sc.getCheckpointDir()


def shared_dir(spark: SparkSession) -> str:
    """Root folder for everything the jobs write, visible to every executor."""
    explicit = spark.conf.get(OUTPUT_DIR_CONF, None)
    if explicit:
        return explicit.rstrip("/")
    ckpt = _checkpoint_dir(spark)
    if not ckpt:
        master = spark.sparkContext.master or ""
        if not master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir (or spark.diamondwx.outputDir) must name a shared "
                "folder when running on a cluster"
            )
        ckpt = tempfile.mkdtemp(prefix="run-", dir=os.environ.get("TMPDIR", "/tmp"))
        spark.sparkContext.setCheckpointDir(ckpt)
        ckpt = spark.sparkContext.getCheckpointDir() or ckpt
    out = ckpt.rstrip("/") + "/diamondwx"
    spark.conf.set(OUTPUT_DIR_CONF, out)
    return out


def output_path(spark: SparkSession, *parts: str) -> str:
    """Path of a named output under the shared folder."""
    return "/".join([shared_dir(spark), *parts])
