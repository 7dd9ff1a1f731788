"""Grouped counts, frequency maps and rankings.

Counts use Spark's two-phase hash aggregation: each task combines its rows
before the shuffle, so a hashtag that holds a third of all rows costs one
partial row per task, not a third of the data in one task.  Rankings use
``TakeOrderedAndProject`` (global top n) and ``WindowGroupLimit`` (top n per
group), which also cut each group down before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def grouped_count(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows per key as a 64-bit ``count``; a null key is a group of its own."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("count"))


def _order(order_by: str, tie_break: Sequence[str]) -> list[Column]:
    return [F.col(order_by).desc()] + [F.col(c).asc() for c in tie_break]


def top_n(
    df: DataFrame, n: int, order_by: str = "count", tie_break: Sequence[str] = (), rank: str | None = None
) -> DataFrame:
    """The first ``n`` rows by ``order_by`` descending, ties by ``tie_break``
    ascending.  With ``rank``, a 1-based position column of that name is added."""
    top = df.orderBy(*_order(order_by, tie_break)).limit(n)
    if rank is None:
        return top
    # At most n rows reach this window, so its single partition stays small.
    w = Window.orderBy(*_order(order_by, tie_break))
    return top.withColumn(rank, F.row_number().over(w))


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    n: int,
    order_by: str = "count",
    tie_break: Sequence[str] = (),
    rank: str | None = None,
) -> DataFrame:
    """The first ``n`` rows of each group of ``keys``; never more than n per group."""
    w = Window.partitionBy(*keys).orderBy(*_order(order_by, tie_break))
    ranked = df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") <= n)
    if rank is None:
        return ranked.drop("_rank")
    return ranked.withColumnRenamed("_rank", rank)


def frequency_map(df: DataFrame, scope: Sequence[str], value: str) -> DataFrame:
    """One row per scope group: ``counts``, a map from each non-null value to its
    frequency, and ``null_count``, the rows whose value is null.

    Spark maps cannot hold a null key, so nulls are reported in their own
    column.  Values are first counted with a partial aggregation; only the
    distinct values of a group meet in its map row.
    """
    per_value = df.groupBy(*scope, value).agg(F.count(F.lit(1)).alias("_n"))
    entries = F.when(F.col(value).isNotNull(), F.struct(F.col(value), F.col("_n")))
    return per_value.groupBy(*scope).agg(
        F.map_from_entries(F.sort_array(F.collect_list(entries))).alias("counts"),
        F.coalesce(F.sum(F.when(F.col(value).isNull(), F.col("_n"))), F.lit(0)).alias("null_count"),
    )


def constants_fanout(df: DataFrame, name: str, constants: Sequence) -> DataFrame:
    """Each row once per constant, with the constant in column ``name``.
    n rows and k constants give n*k rows; no constants give no rows."""
    if not constants:
        return df.withColumn(name, F.lit(None)).limit(0)
    return df.withColumn(name, F.explode(F.array(*[F.lit(c) for c in constants])))
