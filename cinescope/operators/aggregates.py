"""Grouped summaries used across the jobs.

All are built-in aggregates, so Spark combines them on the map side before
the shuffle; a very large group arrives as one partial row per map task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinescope.operators.ranking import top_k_per_group


def count_by(df: DataFrame, keys: Sequence[str], name: str = "n") -> DataFrame:
    """Rows per key, repeats included."""
    return df.groupBy(*keys).agg(F.count("*").alias(name))


def count_and_mean(df: DataFrame, key: str, value: str, decimals: int = 1,
                   count_name: str = "n", mean_name: str = "mean") -> DataFrame:
    """Group size and the plain mean of ``value``, a number with ``decimals`` decimals.

    The values are summed as whole numbers of 10**-decimals and divided once,
    so the mean is the correctly rounded quotient whatever the summation order.
    """
    scale = 10 ** decimals
    units = F.round(F.col(value) * scale).cast("bigint")
    summed = df.groupBy(key).agg(F.count("*").alias(count_name), F.sum(units).alias("_units"))
    return summed.select(key, count_name,
                         (F.col("_units").cast("double") / (F.col(count_name) * scale).cast("double"))
                         .alias(mean_name))


def arg_max(value: str | Column, measure: str, tie: str) -> Column:
    """Aggregate: ``value`` of the row with the largest ``measure``, ties to the smallest ``tie``.

    Rows with a NULL measure never win; the result is NULL when every measure
    is NULL. The ordering key is guarded so a NULL measure makes the whole key
    NULL, which ``min_by`` skips (a struct holding a NULL is not itself NULL).
    """
    value = F.col(value) if isinstance(value, str) else value
    key = F.when(F.col(measure).isNotNull(), F.struct(-F.col(measure), F.col(tie)))
    return F.min_by(value, key)


def mode_by(df: DataFrame, key: str, value: str, count_name: str = "n") -> DataFrame:
    """Per ``key``, the most frequent ``value`` with its count, ties to the smallest value."""
    counts = count_by(df, [key, value], count_name)
    best = top_k_per_group(counts, [key], [F.desc(count_name), F.asc(value)], 1, rank_col=None)
    return best.select(key, value, count_name)


def collect_distinct(df: DataFrame, key: str, value: str, name: str) -> DataFrame:
    """Per ``key``, the sorted array of distinct ``value``."""
    return df.groupBy(key).agg(F.sort_array(F.collect_set(value)).alias(name))


def collect_sorted(df: DataFrame, key: str, value: str, name: str) -> DataFrame:
    """Per ``key``, the sorted array of ``value``, repeats and NULLs kept; holds each value once in memory."""
    lists = df.groupBy(key).agg(F.sort_array(F.collect_list(value)).alias(name), F.count_if(F.col(value).isNull()).alias("_nulls"))
    nulls = F.array_repeat(F.lit(None).cast(df.schema[value].dataType), F.col("_nulls").cast("int"))
    return lists.select(key, F.when(F.col("_nulls") == 0, F.col(name)).otherwise(F.concat(nulls, name)).alias(name))
