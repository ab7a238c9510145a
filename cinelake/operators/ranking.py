"""Top-k, per-group top-k and shares of a total."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinelake.functions.columns import round_half_up


def top_k(df: DataFrame, k: int, order: list[Column]) -> DataFrame:
    """The first ``k`` rows by ``order`` (planned as a per-partition top-k and a merge)."""
    return df.orderBy(*order).limit(k)


def top_k_per_group(df: DataFrame, group: list[str], k: int, order: list[Column],
                    rank_col: str = "rank") -> DataFrame:
    """Rows ranked 1..k within each group by ``order`` (ties must be broken by ``order``).

    ``row_number() <= k`` lets Spark insert a group limit before the shuffle,
    so even a group holding most rows sends only k rows per partition.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return (df.withColumn(rank_col, F.row_number().over(w))
            .filter(F.col(rank_col) <= k))


def with_share(df: DataFrame, measure: str, alias: str = "share_pct") -> DataFrame:
    """Each row's percentage of the column total, rounded half up to 2 places.

    Meant for small results (after a top-k): the total is one global window.
    """
    total = F.sum(measure).over(Window.partitionBy())
    return df.withColumn(alias, round_half_up(F.col(measure) / total * 100, 2))
