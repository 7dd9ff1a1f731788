"""Streaming jobs (run to completion over the landed data) against DuckDB at sf0.01."""

import pytest

from plumage.plans import batches, counts, live, rows
from tests.compare import assert_same_rows


def test_partition_trace_tags_every_row(spark, sf001, duck001):
    traced = live.partition_trace(spark, sf001, label="tweets")
    assert_same_rows(traced.select("kafka_partition", "msg_offset", "value"),
                     duck001.sql(live.STREAM_TAP_SQL).fetchall())
    bad = traced.where("label <> 'tweets' OR partition_id < 0 OR partition_id >= partition_count").count()
    assert bad == 0
