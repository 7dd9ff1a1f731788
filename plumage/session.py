"""Where jobs keep checkpoints, count tables and indexes.

On a cluster the shared folder is the one named by ``spark.checkpoint.dir``;
it is read from the session, never guessed.  Only a local session without
that setting gets a fresh folder of its own, so tests and single-machine runs
work out of the box.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import SparkSession

_LOCAL_ROOTS: dict[str, str] = {}


def shared_root(spark: SparkSession) -> str:
    """The shared folder for job state (``spark.checkpoint.dir``)."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    app = spark.sparkContext.applicationId
    if app not in _LOCAL_ROOTS:
        _LOCAL_ROOTS[app] = tempfile.mkdtemp(prefix="plumage-")
        spark.sparkContext.setCheckpointDir(_LOCAL_ROOTS[app])
    return _LOCAL_ROOTS[app].rstrip("/")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder for one run of job ``name`` under the shared root."""
    return f"{shared_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def lasting_dir(spark: SparkSession, name: str, source: str) -> str:
    """The folder in which job ``name`` keeps its state about ``source`` from run to run."""
    return f"{shared_root(spark)}/{name}-{hashlib.sha256(source.encode()).hexdigest()[:12]}"
