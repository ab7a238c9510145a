"""Operators over list columns: one row per element, and pairs within a row."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def usable_elements(col: str, distinct: bool = False) -> F.Column:
    """The non-NULL, non-empty elements of a list column (optionally de-duplicated)."""
    kept = F.filter(F.col(col), lambda x: x.isNotNull() & (x != ""))
    return F.array_distinct(kept) if distinct else kept


def explode_elements(df: DataFrame, col: str, alias: str, keep: list[str],
                     empty_label: str | None = None, distinct: bool = False) -> DataFrame:
    """One row per usable element of ``col`` (named ``alias``), with the ``keep`` columns.

    Repeated elements give repeated rows unless ``distinct``.  NULL and ``''``
    elements are dropped.  With ``empty_label``, a row whose list is NULL or
    empty gives one row under that label; otherwise it gives none.
    """
    elements = usable_elements(col, distinct)
    if empty_label is not None:
        empty = F.col(col).isNull() | (F.size(F.col(col)) == 0)
        elements = F.when(empty, F.array(F.lit(empty_label))).otherwise(elements)
    return df.select(*keep, F.explode(elements).alias(alias))


def element_pairs(df: DataFrame, col: str, keep: list[str],
                  left: str, right: str) -> DataFrame:
    """Every unordered pair of two different usable elements of one row's list.

    Pairs are formed inside each row's own (short) list, never across rows;
    ``left < right`` in binary text order, each pair once per row.
    """
    elements = F.array_sort(usable_elements(col, distinct=True))
    pairs = F.flatten(F.transform(
        elements,
        lambda x, i: F.transform(
            F.slice(elements, i + 2, F.greatest(F.size(elements) - i - 1, F.lit(0))),
            lambda y: F.struct(x.alias(left), y.alias(right)))))
    return (df.select(*keep, F.explode(pairs).alias("_pair"))
            .select(*keep, f"_pair.{left}", f"_pair.{right}"))
