"""Session helpers: building a session, the run clock and the shared work folder."""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid
from datetime import datetime

from pyspark.sql import SparkSession

# Report clock used when a run does not pass one: the close of the reporting
# period the scheduled jobs are configured for.  Override per run with the
# Spark setting ``feedworks.asOf`` or the ``as_of`` argument of each job.
DEFAULT_AS_OF = "2026-11-01 00:00:00"
AS_OF_CONF = "feedworks.asOf"


def build_session(master: str = "local[*]", app_name: str = "feedworks",
                  shuffle_partitions: int = 8, conf: dict[str, str] | None = None) -> SparkSession:
    """Return a session configured the way the jobs expect.

    UTC session time, AQE with partition coalescing and skew-join splitting,
    and no web UI; ``conf`` adds or overrides settings.  On a cluster pass the
    cluster master and leave ``spark.checkpoint.dir`` to the cluster
    configuration.
    """
    builder = (
        SparkSession.builder.master(master).appName(app_name)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    for key, value in (conf or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def resolve_as_of(spark: SparkSession, as_of: str | datetime | None = None) -> datetime:
    """The report clock: the argument, else the session setting, else the default."""
    if as_of is None:
        as_of = spark.conf.get(AS_OF_CONF, DEFAULT_AS_OF)
    if isinstance(as_of, datetime):
        return as_of
    return datetime.fromisoformat(str(as_of))


def work_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints, lake copies and written tables.

    Uses ``spark.checkpoint.dir`` as the cluster names it.  Only a local-mode
    session without that setting gets a fresh folder of its own, which is then
    also registered as the checkpoint folder.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="feedworks-"))
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder under the work root for one run of one job."""
    path = f"{work_root(spark)}/{job}/run-{uuid.uuid4().hex[:12]}"
    if path.startswith("/"):
        os.makedirs(path, exist_ok=True)
    return path


def job_folder(spark: SparkSession, job: str, *inputs: object) -> str:
    """The folder of a job over these inputs, the same on every run, so that a stopped job goes on where it was."""
    key = hashlib.sha1("\n".join(str(x).rstrip("/") for x in inputs).encode()).hexdigest()[:16]
    path = f"{work_root(spark)}/{job}/{key}"
    if path.startswith("/"):
        os.makedirs(path, exist_ok=True)
    return path
