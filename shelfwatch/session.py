"""Session settings and the shared scratch location.

Library functions never create a session; :func:`build_session` is for the
command line and for tests.  :func:`scratch_dir` returns the shared folder the
cluster names in ``spark.checkpoint.dir``; jobs write intermediate tables and
stream checkpoints below it.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the jobs are tuned for; any of them can be overridden.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    # Result pages can be a few hundred KB each: cap Arrow batches by bytes.
    "spark.sql.execution.arrow.maxRecordsPerBatch": "2000",
    "spark.sql.execution.arrow.maxBytesPerBatch": str(64 * 1024 * 1024),
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app: str = "shelfwatch",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """A session with :data:`DEFAULT_CONF` plus ``conf``."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for k, v in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def scratch_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    It is read from the running context or from ``spark.checkpoint.dir``.  A
    local session without one gets a fresh folder under the system temporary
    directory; a cluster session without one is an error, because a
    machine-local folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    found = sc.getCheckpointDir() if hasattr(sc, "getCheckpointDir") else None
    found = found or sc.getConf().get("spark.checkpoint.dir") or None
    if not found:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder for this cluster")
        found = tempfile.mkdtemp(prefix="shelfwatch-")
        sc.setCheckpointDir(found)
        found = sc.getCheckpointDir() or found
    return found.removeprefix("file:")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder below the scratch folder for one run of ``name``."""
    return os.path.join(scratch_dir(spark), f"{name}-{uuid.uuid4().hex[:12]}")
