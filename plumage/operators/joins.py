"""Joins: count lookups and batch-scoped joins on transactional batch ids.

Lookups first cut the count table down to the requested keys with a
left-semi join and only then left-join the requests, so a handful of requests
never forces a shuffle-sort of the whole table against them.  Broadcasting is
left to the planner, whose size checks see the real sizes at run time (AQE).
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Width of an offset block in the range join of messages to batch slices.
OFFSET_BLOCK = 4096


def lookup_counts(
    requests: DataFrame,
    request_keys: Sequence[str],
    counts: DataFrame,
    count_keys: Sequence[str],
    value: str = "count",
) -> DataFrame:
    """Left-join each request to the count of its key; unknown keys give null.

    ``request_keys[i]`` is matched to ``count_keys[i]``.  Every request row is
    kept, including repeats of the same key under different ids.
    """
    wanted = requests.select(
        *[F.col(r).alias(c) for r, c in zip(request_keys, count_keys)]
    ).where(reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in count_keys]))
    found = counts.join(wanted.distinct(), list(count_keys), "left_semi").select(
        *[F.col(c).alias(f"_k{i}") for i, c in enumerate(count_keys)], F.col(value).alias("_v")
    )
    cond = [requests[r] == found[f"_k{i}"] for i, r in enumerate(request_keys)]
    joined = requests.join(found, cond, "left")
    return joined.drop(*[f"_k{i}" for i in range(len(count_keys))]).withColumnRenamed("_v", value)


def first_attempt_slices(batches: DataFrame) -> DataFrame:
    """One slice per (txid, partition): a replay covers the same offsets, so
    later attempts add nothing."""
    return batches.groupBy("txid", "kafka_partition").agg(
        F.min("start_offset").alias("start_offset"), F.max("next_offset").alias("next_offset")
    )


def assign_txids(messages: DataFrame, batches: DataFrame, block: int = OFFSET_BLOCK) -> DataFrame:
    """Add ``txid``: the batch whose slice of the message's partition covers its offset.

    A range condition alone would join on the partition number only, pairing
    every message of a partition with every slice of it.  Instead both sides
    get an offset-block key: a slice is repeated once per block it spans and a
    message falls into one block, so the join is an equi-join on
    (partition, block) followed by an exact range check.  Messages outside
    every slice get no row.
    """
    slices = first_attempt_slices(batches).where(F.col("next_offset") > F.col("start_offset"))
    slice_blocks = slices.select(
        "txid",
        F.col("kafka_partition").alias("_sp"),
        F.col("start_offset").alias("_start"),
        F.col("next_offset").alias("_next"),
        F.explode(
            F.sequence(
                F.floor(F.col("start_offset") / block).cast("long"),
                F.floor((F.col("next_offset") - 1) / block).cast("long"),
            )
        ).alias("_block"),
    )
    keyed = messages.withColumn("_block", F.floor(F.col("msg_offset") / block).cast("long"))
    joined = keyed.join(
        slice_blocks,
        (keyed["kafka_partition"] == slice_blocks["_sp"])
        & (keyed["_block"] == slice_blocks["_block"])
        & (keyed["msg_offset"] >= slice_blocks["_start"])
        & (keyed["msg_offset"] < slice_blocks["_next"]),
        "inner",
    )
    return joined.drop("_sp", "_start", "_next", "_block")


def batch_inner_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], batch_col: str = "txid"
) -> DataFrame:
    """Inner equi-join of two row sets that only matches rows of the same batch.

    Output columns: the batch id, the keys, then the other left columns, then
    the other right columns.  Equal keys in different batches never match.
    """
    on = [batch_col, *keys]
    l_rest = [c for c in left.columns if c not in on]
    r_rest = [c for c in right.columns if c not in on]
    return left.join(right, on, "inner").select(*on, *l_rest, *r_rest)
