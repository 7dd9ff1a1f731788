"""Daily counts are published when a day ends, and corrected by late tweets."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from plumage.plans import counts as C
from plumage.schema import MESSAGE_SCHEMA
from plumage.session import fresh_dir
from plumage.streaming import daily


def land(spark, folder, rows):
    """Made-up messages (offset, day written, day and hour landed, hashtag), as one more file of the stream."""
    out = []
    for offset, written, (day, hour), tag in rows:
        body = {"id": offset, "created_at": f"{dt.date(2026, 3, written):%a %b %d} 10:00:00 +0000 2026",
                "entities": {"hashtags": [{"text": tag}]}}
        landed = dt.datetime(2026, 3, day, hour, tzinfo=dt.timezone.utc)
        out.append({"kafka_partition": 0, "msg_offset": offset, "value": json.dumps(body), "broker_ts": landed})
    rows = [tuple(row.get(name) for name in MESSAGE_SCHEMA.names) for row in out]
    spark.createDataFrame(rows, MESSAGE_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def test_days_are_published_when_over_and_corrected_after_a_failure(spark):
    folder, state = fresh_dir(spark, "daily-landing"), fresh_dir(spark, "daily-state")

    def run(**options):
        daily.publish_days(spark, folder, state, C.DAILY_HASHTAGS, **options)

    def rows(read):
        return sorted((r.day.day, r.content_name, r.on_time, r.late) for r in read(spark, state).collect())

    land(spark, folder, [(1, 2, (2, 11), "a"), (2, 2, (2, 12), "b"), (3, 2, (2, 12), "a")])
    run()
    assert rows(daily.published_days) == []
    assert rows(daily.open_days) == [(2, "a", 2, 0), (2, "b", 1, 0)]

    land(spark, folder, [(4, 3, (3, 11), "a"), (5, 2, (3, 1), "b"), (3, 2, (2, 12), "a")])
    run()
    assert rows(daily.published_days) == [(2, "a", 2, 0), (2, "b", 1, 1)]
    assert rows(daily.open_days) == [(3, "a", 1, 0)]

    def stop(batch_id):
        raise RuntimeError("forced failure")

    land(spark, folder, [(6, 2, (3, 12), "a"), (7, 2, (3, 12), "c")])
    with pytest.raises(Exception):
        run(after_batch=stop)
    run()
    assert rows(daily.published_days) == [(2, "a", 2, 1), (2, "b", 1, 1), (2, "c", 0, 1)]
    assert rows(daily.open_days) == [(3, "a", 1, 0)]
