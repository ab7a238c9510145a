"""Keep one row per key, chosen by an explicit ordering.

Implemented as a grouped ``max_by`` rather than a ranking window: the partial
aggregate runs before the shuffle, so a key that holds a large share of all
rows (a pinned film, say) is already reduced to one row per input partition
when it reaches its reducer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: list[str], order: list[Column | str]) -> DataFrame:
    """For every key keep the row that is greatest by ``order`` (compared in sequence).

    ``order`` should be total within a key (end it with a unique column);
    otherwise the kept row among equals is unspecified.  Columns keep their
    original order.
    """
    payload = [c for c in df.columns if c not in keys]
    ordering = F.struct(*[F.col(o) if isinstance(o, str) else o for o in order])
    picked = (df.groupBy(*keys)
              .agg(F.max_by(F.struct(*payload), ordering).alias("_kept")))
    return picked.select(*[F.col(c) if c in keys else F.col(f"_kept.{c}")
                           for c in df.columns])


def first_per_key(df: DataFrame, keys: list[str], order: list[Column | str]) -> DataFrame:
    """For every key keep the row that is smallest by ``order``; see :func:`latest_per_key`."""
    payload = [c for c in df.columns if c not in keys]
    ordering = F.struct(*[F.col(o) if isinstance(o, str) else o for o in order])
    picked = (df.groupBy(*keys)
              .agg(F.min_by(F.struct(*payload), ordering).alias("_kept")))
    return picked.select(*[F.col(c) if c in keys else F.col(f"_kept.{c}")
                           for c in df.columns])


def newest_rows(df: DataFrame, keys: list[str], order: list[str], row_id: list[str]) -> DataFrame:
    """Rows of ``df`` that are the greatest by ``order`` within each key, in two steps.

    First the winning ``row_id`` of each key is found on the key and order
    columns alone (partial aggregation, so a hot key is reduced before its
    shuffle); then ``df`` is semi-joined to the winners.  Unlike
    :func:`latest_per_key` this lets Spark prune every column the consumer
    does not read.  ``row_id`` must identify a row within a key, up to exact
    repeats, which are dropped.
    """
    win = F.max(F.struct(*order, *[c for c in row_id if c not in order]))
    winners = (df.groupBy(*keys).agg(win.alias("_w"))
               .select(*keys, *[F.col(f"_w.{c}").alias(c) for c in row_id]))
    on = [*keys, *[c for c in row_id if c not in keys]]
    return df.join(winners, on, "left_semi").dropDuplicates(on)
