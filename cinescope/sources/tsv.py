"""Tab-separated dump files: plain, gzip or bzip2.

Dump lines are read as text and split on tabs, rather than through the CSV
reader: a quote is ordinary text, an empty field stays an empty string, and a
line that ends early leaves its missing fields NULL, exactly as in the source.
The codec follows the file extension. gzip files cannot be split, so convert
them to Parquet once and query that.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinescope.functions.columns import MISSING


def read_tsv(spark: SparkSession, path: str, columns: list[str], text_columns: tuple[str, ...] = ()) -> DataFrame:
    """Rows of a dump with a header line, every field as its raw text.

    In ``text_columns`` the missing-value marker is read as NULL; elsewhere parsing decides.
    """
    header = "\t".join(columns)
    lines = spark.read.text(path).filter(F.col("value") != header)
    fields = F.split(F.col("value"), "\t", -1)
    values = {name: F.get(fields, i) for i, name in enumerate(columns)}
    return lines.select(*[(F.nullif(value, F.lit(MISSING)) if name in text_columns else value).alias(name)
                          for name, value in values.items()])


def tsv_line(columns: list[str | Column]) -> Column:
    """Fields joined by tabs; trailing NULLs are left off, like a short line, others print the missing-value marker."""
    cols = [F.col(c) if isinstance(c, str) else c for c in columns]
    used = F.greatest(F.lit(0), *[F.when(c.isNotNull(), F.lit(i)) for i, c in enumerate(cols, 1)])
    return F.array_join(F.slice(F.array(*[tsv_field(c) for c in cols]), F.lit(1), used), "\t")


def tsv_field(c: Column) -> Column:
    """A value as dump text: NULL prints the missing-value marker."""
    return F.coalesce(c.cast("string"), F.lit(MISSING))


def write_tsv(df: DataFrame, path: str, columns: list[str], compression: str | None = None) -> None:
    """Write rows as a dump: a header line per file, then one tab-joined line per row.

    The CSV writer is used only for its per-file header. Each row is one
    already-joined column, so the separator never occurs and quoting is off.
    """
    header = "\t".join(columns)
    writer = (df.select(tsv_line(columns).alias(header)).write
              .option("header", True).option("sep", "\u0001").option("quote", "\u0000")
              .option("escapeQuotes", False)
              .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
              .mode("errorifexists"))
    if compression:
        writer = writer.option("compression", compression)
    writer.csv(path)
