"""Transactional-batch jobs fed one slice file per micro-batch, replays arriving later,
with a forced failure in the middle: totals equal the batch answer."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from plumage.plans import batches as B
from plumage.plans.counts import COUNTRY_HASHTAGS
from plumage.session import fresh_dir
from plumage.streaming import transactional as TX
from tests.compare import assert_same_rows


class Stop(Exception):
    pass


@pytest.fixture(scope="module")
def slices_by_emission(spark, sf001):
    """spout_batches rewritten as one file per (txid, attempt), in emission order."""
    out = fresh_dir(spark, "slices")
    rows = spark.read.parquet(f"{sf001}/spout_batches.parquet")
    keys = rows.select("txid", "attempt").distinct().orderBy("txid", "attempt").collect()
    for i, k in enumerate(keys):
        part = rows.where((F.col("txid") == k.txid) & (F.col("attempt") == k.attempt))
        part.coalesce(1).write.parquet(f"{out}/part={i:05d}")
    return out, len(keys)


def _fail_once(state):
    seen = {"failed": False}

    def hook(batch_id):
        if batch_id == 2 and not seen["failed"]:
            seen["failed"] = True
            raise Stop("forced failure after batch 2 was committed")

    return hook


def _glob(path):
    return f"{path}/part=*"


def test_batch_totals_exact_after_replays_and_failure(spark, sf001, duck001, slices_by_emission):
    path, n = slices_by_emission
    state = fresh_dir(spark, "tx-totals")
    hook = _fail_once(state)
    with pytest.raises(Exception):
        TX.batch_totals(spark, _glob(path), f"{sf001}/tweet_messages.parquet", state,
                        max_files_per_trigger=1, after_batch=hook)
    table = TX.batch_totals(spark, _glob(path), f"{sf001}/tweet_messages.parquet", state, max_files_per_trigger=1)
    assert table.committed_batch() == n - 1
    assert_same_rows(TX.read_batch_totals(table), duck001.sql(B.REPLAY_SAFE_COUNT_SQL).fetchall())


def test_upserted_counts_exact_after_replays_and_failure(spark, sf001, duck001, slices_by_emission):
    path, n_batches = slices_by_emission
    state = fresh_dir(spark, "tx-upsert")
    hook = _fail_once(state)
    args = (spark, _glob(path), f"{sf001}/tweet_messages.parquet", state, COUNTRY_HASHTAGS.rows,
            list(COUNTRY_HASHTAGS.keys), ["string", "string"])
    with pytest.raises(Exception):
        TX.upsert_counts(*args, max_files_per_trigger=1, after_batch=hook)
    table = TX.upsert_counts(*args, max_files_per_trigger=1, compact_after=3)
    assert_same_rows(table.snapshot(), duck001.sql(B.COUNT_TABLE_UPSERT_SQL).fetchall())
    assert n_batches - 4 < table.compacted_version() < n_batches
    plan = table.snapshot_before(n_batches)._jdf.queryExecution().toString()
    assert "(batch_id#" in plan and f" > {table.compacted_version()})" in plan  # older batches are not read


def test_user_updater_skips_replays_across_micro_batches(spark, sf001, duck001, slices_by_emission):
    from plumage.plans.custom import country_counter

    path, _ = slices_by_emission
    state = fresh_dir(spark, "tx-updater")
    args = (spark, _glob(path), f"{sf001}/tweet_messages.parquet", state,
            lambda t: t.where(F.col("country_code").isNotNull()).select("txid", F.col("country_code").alias("country")),
            country_counter, "txid long, country string, count long")
    table = TX.apply_updater(*args, max_files_per_trigger=1)
    totals = table.read().groupBy("country").agg(F.sum("count").cast("long").alias("count"))
    assert_same_rows(totals, duck001.sql(B.COUNTRY_TWEETS_SQL).fetchall())
