"""Versioned, restart-safe table folders.

A stored table lives under a base folder as a series of attempt folders. Each
write goes to a new attempt folder; once Spark has committed it, one row
(folder, tag, time) is appended to the table's ``_commits`` log, itself a
small JSON dataset written by Spark. Readers take, per tag, the newest attempt
in the log, so a write stopped halfway is never visible and a rerun replaces
the table for its readers without deleting anything. A tag, where one is
given, tells what an attempt was made from. Old attempts stay until an operator
prunes them.

Everything goes through the DataFrame reader and writer, so the same code runs
on local disk, HDFS or an object store.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

COMMITS = "_commits"
COMMIT_SCHEMA = "path string, tag long, committed string"
UNTAGGED = -1


def _stamp() -> str:
    return dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")


def new_attempt(base: str) -> str:
    """A fresh attempt folder; names sort by creation time."""
    return f"{base.rstrip('/')}/attempt-{_stamp()}-{uuid.uuid4().hex[:8]}"


def _commit(spark: SparkSession, base: str, folder: str, tag: int) -> None:
    # One row built in the JVM from literals: no Python data to ship.
    row = spark.range(0, 1, 1, 1).select(F.lit(folder).alias("path"), F.lit(tag).cast("long").alias("tag"),
                                          F.lit(_stamp()).alias("committed"))
    row.write.mode("append").json(f"{base.rstrip('/')}/{COMMITS}")


def commits(spark: SparkSession, base: str) -> list[tuple[int, str]]:
    """``(tag, folder)`` of every committed attempt under ``base``, oldest first per tag."""
    try:
        log = spark.read.schema(COMMIT_SCHEMA).json(f"{base.rstrip('/')}/{COMMITS}")
        rows = log.select("tag", "committed", "path").collect()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return []
    return [(r.tag, r.path) for r in sorted(rows, key=lambda r: (r.tag, r.committed, r.path))]


def latest_by_tag(spark: SparkSession, base: str) -> dict[int, str]:
    """The newest committed attempt folder of each tag."""
    newest: dict[int, str] = {}
    for tag, folder in commits(spark, base):
        newest[tag] = folder
    return newest


def committed_attempts(spark: SparkSession, base: str) -> list[str]:
    """Committed attempt folders under ``base``, oldest first."""
    return [folder for _, folder in commits(spark, base)]


def current_attempt(spark: SparkSession, base: str) -> str | None:
    """The newest committed untagged attempt, if any."""
    return latest_by_tag(spark, base).get(UNTAGGED)


def write_attempt(spark: SparkSession, base: str, write: Callable[[str], None], tag: int = UNTAGGED) -> str:
    """Run ``write(folder)`` into a new attempt, then record the commit; return the folder."""
    folder = new_attempt(base)
    write(folder)
    _commit(spark, base, folder, tag)
    return folder


def write_parquet(spark: SparkSession, df: DataFrame, base: str,
                  partition_by: list[str] | None = None, tag: int = UNTAGGED) -> str:
    def write(folder: str) -> None:
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(folder)
    return write_attempt(spark, base, write, tag)


def write_text(spark: SparkSession, lines: DataFrame, base: str, compression: str | None = None) -> str:
    def write(folder: str) -> None:
        writer = lines.write.mode("errorifexists")
        if compression:
            writer = writer.option("compression", compression)
        writer.text(folder)
    return write_attempt(spark, base, write)


def read_current_parquet(spark: SparkSession, base: str, schema=None) -> DataFrame:
    folder = current_attempt(spark, base)
    if folder is None:
        raise FileNotFoundError(f"no committed table under {base}")
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(folder)
