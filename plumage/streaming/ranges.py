"""Exact de-duplication of messages whose state does not grow with the messages.

A broker numbers the messages of a topic partition without gaps.  So the offsets seen
so far are a few ranges, and a copy is a message whose offset lies in one of them.  The
state holds those ranges, for blocks of offsets, so that a busy partition is spread over
several tasks.  A finished block has a single range, whatever the order in which its
messages arrived.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

BLOCK = 1 << 16  # offsets per state entry


def covered(offsets: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Which offsets lie in one of the ranges, which are sorted and exclude their ends."""
    if not len(starts):
        return np.zeros(len(offsets), bool)
    at = np.searchsorted(starts, offsets, "right") - 1
    return (at >= 0) & (offsets < ends[at])


def merged(starts: np.ndarray, ends: np.ndarray, new: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The ranges with distinct new offsets added; ranges that touch become one."""
    order = np.argsort(all_starts := np.concatenate([starts, new]), kind="stable")
    first, last = all_starts[order], np.concatenate([ends, new + 1])[order]
    gap = first[1:] > last[:-1]
    return first[np.concatenate([[True], gap])], last[np.concatenate([gap, [True]])]


class NewMessages(StatefulProcessor):
    """Passes on the messages of a block of offsets that were not seen before."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.ranges = handle.getValueState("ranges", "starts array<bigint>, ends array<bigint>")

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        known = self.ranges.get() if self.ranges.exists() else ([], [])
        starts, ends = (np.array(side, np.int64) for side in known)
        for some in rows:
            offsets = some["msg_offset"].to_numpy()
            fresh = ~some["msg_offset"].duplicated().to_numpy() & ~covered(offsets, starts, ends)
            if fresh.any():
                starts, ends = merged(starts, ends, offsets[fresh])
                yield some[fresh].drop(columns="block")
        self.ranges.update((starts.tolist(), ends.tolist()))

    def close(self) -> None:
        pass


def new_messages(stream: DataFrame) -> DataFrame:
    """The rows of a message stream, one per topic partition and offset, however late a copy comes.

    Needs the RocksDB state store.  The rows pass through Python, so select only needed columns first.
    """
    blocks = stream.withColumn("block", F.floor(F.col("msg_offset") / BLOCK))
    return blocks.groupBy("kafka_partition", "block").transformWithStateInPandas(
        NewMessages(), stream.schema, outputMode="Append", timeMode="None")
