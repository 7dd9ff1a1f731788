"""Approximate summaries with bounded memory and stated error bounds.

* Heavy hitters: a Misra-Gries summary per input partition (k counters),
  merged by summing.  Every estimate is a lower bound and falls short of the
  true count by at most N / (k + 1) (mergeable summaries, Agarwal et al.,
  2012).  Only k rows per partition are shuffled.
* Distinct counts: HyperLogLog++ (``approx_count_distinct``), partial per
  task and merged in the shuffle.
* Point counts: a count-min sketch of depth d and width w built as a
  DataFrame of at most d * w cells; estimates never undercount and exceed
  the true count by at most (e / w) * N with probability 1 - exp(-d) each.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def misra_gries(df: DataFrame, column: str, k: int) -> DataFrame:
    """Mergeable Misra-Gries summary of ``column``: (value, est_count, rows).

    At most k rows per input partition reach the merge, and
    est <= true <= est + N/(k+1).  Each partition also reports its number of
    non-null rows in a row with a null value, so the merged summary carries
    N without a second pass over the input.
    """
    schema = T.StructType([df.schema[column], T.StructField("est_count", T.LongType())])

    def summarize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: dict = {}
        rows = 0
        for pdf in batches:
            for value, n in pdf[column].value_counts(dropna=True).items():
                counts[value] = counts.get(value, 0) + int(n)
                rows += int(n)
            # Subtracting the (k+1)-th largest count keeps at most k counters.
            # Each cut takes k + 1 times itself off the total, so all cuts
            # together undercount a value by at most partition_rows / (k + 1).
            ordered = sorted(counts.items(), key=lambda kv: -kv[1])
            cut = ordered[k][1] if len(ordered) > k else 0
            counts = {v: n - cut for v, n in ordered[:k] if n > cut}
        yield pd.DataFrame.from_records([*counts.items(), (None, rows)], columns=[column, "est_count"])

    partial = df.select(column).where(F.col(column).isNotNull()).mapInPandas(summarize, schema)
    return partial.groupBy(column).agg(F.sum("est_count").cast("long").alias("est_count"))


def heavy_hitters(df: DataFrame, column: str, support: float = 0.01, error: float = 0.001) -> DataFrame:
    """Values whose count may reach ``support * N``, with counts within ``error * N``.

    Reports every value with true count >= support*N, none with true count
    below (support - 2*error)*N, and est_count within error*N (from below).
    """
    k = math.ceil(1.0 / error)
    summary = misra_gries(df, column, k)
    # The total is one row, so it is broadcast and joined on a constant key.
    total = summary.where(F.col(column).isNull()).select(F.lit(1).alias("_one"), F.col("est_count").alias("_n"))
    counted = summary.where(F.col(column).isNotNull()).withColumn("_one", F.lit(1))
    joined = counted.join(F.broadcast(total), "_one")
    return joined.where(F.col("est_count") >= (support - error) * F.col("_n")).select(column, "est_count")


def count_min_cells(df: DataFrame, column: str, width: int, depth: int, seed: int = 17) -> DataFrame:
    """The count-min sketch of ``column`` as rows (row, col, count); at most depth*width rows."""
    cells = F.array(*[
        F.struct(F.lit(i).alias("row"), F.pmod(F.xxhash64(F.lit(seed + i), F.col(column)), F.lit(width)).alias("col"))
        for i in range(depth)
    ])
    return df.where(F.col(column).isNotNull()).select(F.inline(cells)).groupBy("row", "col").agg(
        F.count(F.lit(1)).alias("count"))


def count_min_sizes(error: float, failure: float) -> tuple[int, int]:
    """Width and depth for estimates within error*N with probability 1 - failure."""
    return math.ceil(math.e / error), math.ceil(math.log(1.0 / failure))


def count_min_lookup(
    requests: DataFrame, key: str, sketch: DataFrame, width: int, depth: int, seed: int = 17
) -> DataFrame:
    """Add ``est_count`` (the minimum over the sketch rows) to each request; null key gives null.

    The sketch has at most depth * width rows whatever the data size, so it
    is broadcast to the requests.
    """
    cells = F.array(*[
        F.struct(F.lit(i).alias("row"), F.pmod(F.xxhash64(F.lit(seed + i), F.col(key)), F.lit(width)).alias("col"))
        for i in range(depth)
    ])
    probes = requests.where(F.col(key).isNotNull()).select("request_id", F.inline(cells))
    est = probes.join(F.broadcast(sketch), ["row", "col"], "left").groupBy("request_id").agg(
        F.min(F.coalesce(F.col("count"), F.lit(0))).cast("long").alias("est_count"))
    return requests.join(est, "request_id", "left")
