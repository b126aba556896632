"""Spark session settings shared by the jobs, and the shared folder for durable intermediates."""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on. AQE re-plans joins from runtime sizes (a side that turns out small
# is broadcast, a skewed shuffle partition is split) and merges small shuffle partitions up to
# the advisory size rather than keeping as many as there are cores, and UTC keeps report
# timestamps stable.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}

_fallback_dirs: dict[str, str] = {}


def build_session(master: str | None = None, app_name: str = "rxatlas", conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the job defaults; ``conf`` overrides them."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for durable intermediates and job outputs.

    Read from ``spark.checkpoint.dir``, which a cluster points at shared storage. Only when it is
    unset (a local run or a test) is a folder under the system temp directory taken, once per
    application, and registered as the checkpoint folder too. On a cluster that would be a folder which
    other machines can't read, so there ``ValueError`` is raised instead.
    """
    sc = spark.sparkContext
    path = sc.getConf().get("spark.checkpoint.dir", None)
    if not path:
        if not re.fullmatch(r"local(\[[^\]]*\])?", sc.master):
            raise ValueError("set spark.checkpoint.dir to a folder that the whole cluster shares")
        app = sc.applicationId
        if app not in _fallback_dirs:
            _fallback_dirs[app] = tempfile.mkdtemp(prefix="rxatlas-")
        path = _fallback_dirs[app]
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(path)
    return path.rstrip("/")


def fresh_output_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder below the shared folder, for one run's output."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"
