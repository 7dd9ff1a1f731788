"""Tables in live use: batches that are committed during a compaction, replays, split and late transactions."""

from __future__ import annotations

import datetime as dt
import json
from plumage.operators.parse import hashtag_rows
from plumage.plans import live
from plumage.streaming.tables import BatchTable, CountTable
from plumage.streaming.transactional import upsert_counts
from tests.compare import assert_same_rows


def counts(spark, *rows):
    return spark.createDataFrame(list(rows), "tag string, count bigint")


def test_batch_committed_during_compaction_is_kept(spark, tmp_path, monkeypatch):
    table = CountTable(spark, str(tmp_path / "t"), ["tag"], ["string"])
    table.write_counts(counts(spark, ("a", 1)), 0)
    found = table.committed_batch

    def late_commit():
        newest = found()
        monkeypatch.setattr(table, "committed_batch", found)
        table.write_counts(counts(spark, ("a", 5), ("b", 2)), 1)
        return newest

    monkeypatch.setattr(table, "committed_batch", late_commit)
    assert table.compact_counts() == 0
    assert dict(table.snapshot().collect()) == {"a": 5, "b": 2}


def test_rows_committed_during_compaction_are_not_doubled(spark, tmp_path, monkeypatch):
    table = BatchTable(spark, str(tmp_path / "t"), "tag string, count bigint")
    table.write(counts(spark, ("a", 1)), 0)
    table.commit(0)
    found = table.committed_batch

    def late_commit():
        newest = found()
        monkeypatch.setattr(table, "committed_batch", found)
        table.write(counts(spark, ("b", 2)), 1)
        table.commit(1)
        return newest

    monkeypatch.setattr(table, "committed_batch", late_commit)
    table.compact()
    assert sorted(map(tuple, table.read().collect())) == [("a", 1), ("b", 2)]


def test_replay_leaves_a_committed_batch_alone(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path / "t"), "tag string, count bigint")
    table.write(counts(spark, ("a", 1)), 0)
    table.commit(0)
    reading = table.read()
    table.write(counts(spark, ("a", 1)), 0)
    assert [tuple(r) for r in reading.collect()] == [("a", 1)]


def test_upserts_with_split_late_and_replayed_transactions(spark, tmp_path):
    """Ten tweets per slice; a transaction's partitions land apart, a later one lands first."""
    at = dt.datetime(2026, 3, 1)
    body = json.dumps({"id": 1, "text": "t", "entities": {"hashtags": [{"text": "x"}]}})  # made up for the test
    messages = [(offset, part, "k", body, at) for part in (0, 1) for offset in range(30)]
    spark.createDataFrame(messages, "msg_offset bigint, kafka_partition int, msg_key string, value string, "
                                    "broker_ts timestamp").write.parquet(str(tmp_path / "messages"))
    landings = [[(2, 0, 10, 20, 1)], [(1, 0, 0, 10, 1)], [(1, 1, 0, 10, 1)], [(1, 0, 0, 10, 2)]]
    slices = str(tmp_path / "slices")
    for i, rows in enumerate(landings):
        data = [(*row, at + dt.timedelta(minutes=i)) for row in rows]
        spark.createDataFrame(data, "txid bigint, kafka_partition int, start_offset bigint, next_offset bigint, "
                                    "attempt int, emitted_at timestamp").coalesce(1).write.mode("append").parquet(slices)
        table = upsert_counts(spark, slices, str(tmp_path / "messages"), str(tmp_path / "state"),
                              hashtag_rows, ["content_name"], ["string"])
        assert dict(table.snapshot().collect()) == {"x": (10, 20, 30, 30)[i]}


def test_many_landed_files_are_counted_in_few_batches(spark, sf001, tmp_path, monkeypatch):
    spark.read.parquet(f"{sf001}/tweet_messages.parquet").repartition(20).write.parquet(f"{tmp_path}/tweet_messages.parquet")
    committed, commit = [], CountTable.commit
    monkeypatch.setattr(CountTable, "commit", lambda table, batch_id, rows=None: (
        committed.append(batch_id), commit(table, batch_id, rows)))
    found = live.compact_count_table(spark, str(tmp_path))
    assert_same_rows(found, live.maintain_country_hashtag_counts(spark, sf001).collect())
    assert 1 < len(set(committed)) <= live.COUNT_BATCHES
