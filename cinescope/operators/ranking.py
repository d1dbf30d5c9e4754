"""Ranking operators: global top-k and top-k within groups.

Both cut at exactly k rows with a total order, so ties never make the answer
depend on partitioning. A ``row_number`` filtered with ``<= k`` is planned with
a partial ``WindowGroupLimit`` before the shuffle, so a huge group sends at most
k rows per input partition across the network.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(df: DataFrame, keys: Sequence[str], order: Sequence[Column], k: int,
                    rank_col: str | None = "rank") -> DataFrame:
    """The first ``k`` rows of every group by ``order``; small groups come back whole."""
    window = Window.partitionBy(*keys).orderBy(*order)
    ranked = df.withColumn("_rank", F.row_number().over(window)).filter(F.col("_rank") <= k)
    if rank_col is None:
        return ranked.drop("_rank")
    return ranked.withColumnRenamed("_rank", rank_col)


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_col: str | None = "rank") -> DataFrame:
    """The global first ``k`` rows by ``order``, numbered 1..k.

    ``orderBy().limit()`` plans as ``TakeOrderedAndProject``: each partition
    keeps its own k best rows, so only k rows per partition reach the final
    merge. Numbering runs after the cut, over at most k rows.
    """
    best = df.orderBy(*order).limit(k)
    if rank_col is None:
        return best
    return best.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))
