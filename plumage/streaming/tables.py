"""Restart-safe Parquet tables written one micro-batch at a time.

Layout of a table at ``path``::

    data/batch_id=N/...        rows written by micro-batch N
    _commits/batch_id=N/       a one-row marker written after the data
    base/version=K/...         compacted rows of every batch up to K
    _compactions/version=K/    marker written after the base

A micro-batch first overwrites its own ``batch_id=N`` folder and then writes
its marker.  Replaying batch N after a failure rewrites the same folder with
the same rows, so a replay never doubles anything (the write is idempotent),
and readers only read batch ids up to the newest marker, so a half-written
batch is never visible.  Batches commit in order because a streaming query
runs one micro-batch at a time.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException


COMPACT_AFTER = 20  # micro-batches


def _max_marker(spark: SparkSession, path: str, column: str, upto: int | None = None) -> int | None:
    """The newest marker (up to ``upto``), by the names of the markers' folders; no file is opened."""
    try:
        files = spark.read.schema(f"{column} long").parquet(path).inputFiles()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    found = (int(re.search(rf"/{column}=(\d+)/", file)[1]) for file in files)
    return max((n for n in found if upto is None or n <= upto), default=None)


class BatchTable:
    """Append-only table with one idempotent folder per micro-batch."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType | str | None = None):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = T._parse_datatype_string(schema) if isinstance(schema, str) else schema

    # writing ---------------------------------------------------------------------

    def write(self, df: DataFrame, batch_id: int, partition_by: Sequence[str] = ()) -> None:
        """Write the rows of batch ``batch_id`` (does not commit them).

        What a failed attempt left is overwritten; a committed batch, which
        readers may be using, is left alone.  Its rows are still computed, as
        stateful queries need all of their output to be read.
        """
        if self._is_committed(batch_id):
            df.write.format("noop").mode("overwrite").save()
            return
        writer = df.write.mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(f"{self.path}/data/batch_id={batch_id}")

    def commit(self, batch_id: int, rows: int | None = None) -> None:
        """Make batch ``batch_id`` and all earlier ones visible to readers."""
        if self._is_committed(batch_id):
            return
        marker = self.spark.createDataFrame(
            [(int(batch_id), rows)], "batch_id long, rows long"
        ).coalesce(1)
        marker.write.mode("overwrite").parquet(f"{self.path}/_commits/batch_id={batch_id}")

    def add(self, rows: DataFrame) -> None:
        """Add rows to what the newest committed batch holds."""
        upto = self.committed_batch()
        folder = f"base/version={upto}" if upto == self.compacted_version() else f"data/batch_id={upto}"
        rows.write.mode("append").parquet(f"{self.path}/{folder}")

    def _is_committed(self, batch_id: int) -> bool:
        done = self.committed_batch()
        return done is not None and batch_id <= done

    # reading ---------------------------------------------------------------------

    def committed_batch(self) -> int | None:
        """The newest committed batch id, or None before the first commit."""
        return _max_marker(self.spark, f"{self.path}/_commits", "batch_id")

    def compacted_version(self, upto: int | None = None) -> int | None:
        """The newest base version, or the newest that holds no batch after ``upto``."""
        return _max_marker(self.spark, f"{self.path}/_compactions", "version", upto)

    def compact_if_due(self, batch_id: int, after: int = COMPACT_AFTER) -> None:
        """Compact once ``after`` batches have been committed since the last time."""
        if batch_id - (self.compacted_version() or 0) >= after:
            self.compact()

    def _empty(self) -> DataFrame:
        if self.schema is None:
            raise ValueError(f"table {self.path} has no committed batch and no schema")
        return self.spark.createDataFrame([], self.schema)

    def batches(self, after: int | None = None, upto: int | None = None) -> DataFrame | None:
        """Rows of committed batches ``after < batch_id <= upto`` with ``batch_id``."""
        upto = self.committed_batch() if upto is None else upto
        if upto is None:
            return None
        reader = self.spark.read.option("basePath", f"{self.path}/data")
        if self.schema is not None:
            reader = reader.schema(T.StructType(self.schema.fields + [T.StructField("batch_id", T.LongType())]))
        df = reader.parquet(f"{self.path}/data")
        cond = F.col("batch_id") <= F.lit(upto)
        if after is not None:
            cond = cond & (F.col("batch_id") > F.lit(after))
        return df.where(cond)

    def read(self, before: int | None = None) -> DataFrame:
        """All committed rows (base version plus later batches), without batch ids.

        With ``before``, only batches with a smaller id: what a re-run of batch
        ``before`` must see, whatever it committed in an earlier attempt.
        """
        upto = self.committed_batch()
        if before is not None and upto is not None:
            upto = min(upto, before - 1) if before > 0 else None
        version = self.compacted_version(None if before is None else before - 1)
        parts = []
        if version is not None:
            parts.append(self.spark.read.parquet(f"{self.path}/base/version={version}"))
        later = self.batches(after=version, upto=upto) if upto is not None else None
        if later is not None and (version is None or upto > version):
            parts.append(later.drop("batch_id"))
        if not parts:
            return self._empty()
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def rows_upto(self, batch_id: int) -> DataFrame:
        """What readers see once ``batch_id`` is the newest committed batch."""
        return self.read(before=batch_id + 1)

    def compact(self, partition_by: Sequence[str] = (), without: DataFrame | None = None,
                arrange: Callable[[DataFrame], DataFrame] | None = None) -> int | None:
        """Fold every committed batch into one base version and switch readers to it.

        Readers pick the newest compaction marker, so the switch is atomic; the
        base is written before its marker, and batches after it (including the
        newest uncompacted one) stay readable.  The newest commit is looked up once,
        so a batch that is committed meanwhile is neither lost nor read twice.
        Rows with the values of a row of ``without`` are left out, and ``arrange`` may
        change the others.  Returns the new version.
        """
        upto = self.committed_batch()
        if upto is None or upto == self.compacted_version():
            return self.compacted_version()
        snapshot = self.rows_upto(upto)
        if without is not None:
            snapshot = snapshot.join(without, without.columns, "left_anti").select(*snapshot.columns)
        if arrange is not None:
            snapshot = arrange(snapshot)
        if partition_by:
            snapshot = snapshot.hint("rebalance", *partition_by)  # splits large ones
        writer = snapshot.write.mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(f"{self.path}/base/version={upto}")
        marker = self.spark.createDataFrame([(int(upto),)], "version long").coalesce(1)
        marker.write.mode("overwrite").parquet(f"{self.path}/_compactions/version={upto}")
        return upto


class CountTable(BatchTable):
    """A shared table of all-time counts per key.

    Each micro-batch writes the *absolute* count of every key it touched
    (Structured Streaming's update mode emits exactly that), so the latest
    row of a key is its current count: ``max_by(count, batch_id)``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        key_types: Sequence[str],
        order: str | None = None,
    ):
        fields = [T.StructField(k, T._parse_datatype_string(t)) for k, t in zip(keys, key_types)]
        fields.append(T.StructField("count", T.LongType()))
        if order is not None:
            fields.append(T.StructField(order, T.LongType()))
        super().__init__(spark, path, T.StructType(fields))
        self.keys = list(keys)
        self.order = order

    def write_counts(self, counts: DataFrame, batch_id: int) -> None:
        self.write(counts.select(*self.keys, F.col("count").cast("long")), batch_id)
        self.commit(batch_id)

    def rows_upto(self, batch_id: int) -> DataFrame:
        return self.snapshot(batch_id)

    def snapshot(self, upto: int | None = None) -> DataFrame:
        """One row per key with its latest committed count (of the batches up to ``upto``).

        The latest is the one of the newest batch and, in a table with an order
        column such as a txid, the one that comes last within that batch.
        """
        upto = self.committed_batch() if upto is None else upto
        version = self.compacted_version(upto)
        parts = []
        if version is not None:
            base = self.spark.read.parquet(f"{self.path}/base/version={version}")
            ordered = {self.order: F.lit(None).cast("long")} if self.order else {}
            parts.append(base.withColumns({"batch_id": F.lit(version).cast("long"), **ordered}))
        if upto is not None and (version is None or upto > version):
            parts.append(self.batches(after=version, upto=upto))
        if not parts:
            return self._empty().select(*self.keys, "count")
        rows = parts[0]
        for p in parts[1:]:
            rows = rows.unionByName(p)
        if len(parts) == 1 and version is not None:
            return rows.select(*self.keys, "count")
        newest = F.struct("batch_id", self.order) if self.order else "batch_id"  # txids may land out of order
        return rows.groupBy(*self.keys).agg(F.max_by("count", newest).alias("count"))

    def snapshot_before(self, batch_id: int) -> DataFrame:
        """What a run of batch ``batch_id`` must build on, whatever it committed in an earlier attempt."""
        done = self.committed_batch()
        if done is None or batch_id == 0:
            return self._empty().select(*self.keys, "count")
        return self.snapshot(min(done, batch_id - 1))

    def compact_counts(self) -> int | None:
        return self.compact()

