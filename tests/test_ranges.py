"""De-duplication by ranges of offsets: exact, with a state that does not grow with the messages."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from plumage.plans import counts as C
from plumage.session import fresh_dir
from plumage.streaming import jobs, ranges
from tests.compare import assert_same_rows


def test_ranges_equal_a_set_of_offsets():
    rng = np.random.default_rng(3)
    starts, ends, seen = np.array([], np.int64), np.array([], np.int64), set()
    for _ in range(200):
        offsets = np.unique(rng.integers(0, 500, rng.integers(1, 8)))
        known = ranges.covered(offsets, starts, ends)
        assert known.tolist() == [int(x) in seen for x in offsets]
        if not known.all():
            starts, ends = ranges.merged(starts, ends, offsets[~known])
        seen.update(offsets.tolist())
        assert {x for a, b in zip(starts, ends) for x in range(a, b)} == seen
        assert (starts[1:] > ends[:-1]).all()


def test_late_and_repeated_messages_count_once(spark, sf001):
    landed, state = fresh_dir(spark, "ranges-landing"), fresh_dir(spark, "ranges")
    messages = spark.read.parquet(f"{sf001}/tweet_messages.parquet")
    # Files in no order of offsets, and a fifth of the messages once more in a later one.
    again = messages.where("msg_offset % 5 = 0")
    messages.repartition(3, F.xxhash64("msg_offset", "kafka_partition")).write.parquet(landed)
    options = {"max_files_per_trigger": 2, "by_ranges": True, "state_partitions": 4}
    jobs.maintain_counts(spark, landed, state, C.HASHTAGS, ["string"], **options)
    again.coalesce(1).write.mode("append").parquet(landed)
    table = jobs.maintain_counts(spark, landed, state, C.HASHTAGS, ["string"], **options)
    assert_same_rows(table.snapshot(), C.batch_counts(spark, sf001, C.HASHTAGS).collect())
    checkpoint = f"{state}/checkpoint"
    operator = spark.read.format("state-metadata").load(checkpoint).where("operatorName LIKE 'transformWithState%'").head()
    held = (spark.read.format("statestore").option("operatorId", operator["operatorId"]).option("stateVarName", "ranges")
            .load(checkpoint).select("key.*", F.explode("value.starts")))
    gaps = messages.select("kafka_partition", "msg_offset").distinct().groupBy("kafka_partition").agg(
        (F.max("msg_offset") - F.min("msg_offset") + 1 - F.count("*")).alias("gaps")).agg(F.sum("gaps")).first()[0]
    blocks = messages.select("kafka_partition", F.floor(F.col("msg_offset") / ranges.BLOCK)).distinct().count()
    assert held.count() <= blocks + gaps
