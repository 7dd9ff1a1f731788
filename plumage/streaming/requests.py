"""Serve a stream of client requests in bulk.

Requests arrive as a stream (new files of ``rpc_requests`` or any streaming
DataFrame with the same columns).  Each micro-batch of requests for one
function is answered together by ``answer(requests)``, which typically reads
the latest committed snapshot of a count table or index, and the answers are
written to a restart-safe table keyed by the micro-batch.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plumage.schema import REQUEST_SCHEMA
from plumage.sources.tables import _as_glob
from plumage.streaming.jobs import _run
from plumage.streaming.tables import BatchTable


def stream_requests(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The landed requests as a file stream with a declared schema."""
    reader = spark.readStream.schema(REQUEST_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(_as_glob(path))


def serve_requests(
    spark: SparkSession,
    requests: str | DataFrame,
    function_name: str,
    state_dir: str,
    answer: Callable[[DataFrame], DataFrame],
    answer_ddl: str,
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
) -> BatchTable:
    """Answer every request for ``function_name`` in bulk, micro-batch by micro-batch.

    ``answer`` gets a batch DataFrame of (request_id, args, requested_at) and
    returns the answer rows (``answer_ddl``).  A replayed micro-batch
    rewrites its own answers, so each request is answered once.
    """
    source = requests if isinstance(requests, DataFrame) else stream_requests(spark, requests, max_files_per_trigger)
    wanted = source.where(F.col("function_name") == F.lit(function_name)).select("request_id", "args", "requested_at")
    answers = BatchTable(spark, f"{state_dir}/answers", answer_ddl)

    def sink(batch: DataFrame, batch_id: int) -> None:
        answers.write(answer(batch), batch_id)
        answers.commit(batch_id)

    _run(wanted, f"{state_dir}/checkpoint", sink, "append", trigger, f"serve_{function_name}")
    return answers
