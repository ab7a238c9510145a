"""Table profiles: shape, NULL counts and value ranges.

Each profile is one aggregation pass, so all columns are counted in a single
scan with partial aggregation, and an empty table still yields one row of
zeros (counts) or NULLs (ranges).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def non_null_counts(df: DataFrame) -> DataFrame:
    """One row: the number of non-NULL values of every column, under its name."""
    return df.agg(*[F.count(F.col(c)).alias(c) for c in df.columns])


def null_counts(df: DataFrame) -> DataFrame:
    """One row: the number of NULL values of every column, under its name."""
    return df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in df.columns])


def min_max_profile(df: DataFrame, cols: list[str]) -> DataFrame:
    """One row: ``min_<c>`` and ``max_<c>`` of each column, ignoring NULLs."""
    aggs = []
    for c in cols:
        aggs += [F.min(c).alias(f"min_{c}"), F.max(c).alias(f"max_{c}")]
    return df.agg(*aggs)


def table_shapes(layers: dict[str, DataFrame]) -> DataFrame:
    """One row per named table: its row count and column count."""
    rows = [df.agg(F.count(F.lit(1)).alias("total_rows"))
            .select(F.lit(name).alias("layer"), "total_rows",
                    F.lit(len(df.columns)).alias("total_columns"))
            for name, df in layers.items()]
    return reduce(DataFrame.unionByName, rows)


SILVER_RANGE_COLUMNS = ["runtime", "budget", "revenue", "total_votes", "average_vote",
                        "popularity"]
