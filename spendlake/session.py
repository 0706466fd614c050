"""Session settings and shared folders.

Jobs that write (commits, exports, checkpoints) work below the folder the
session names in ``spark.checkpoint.dir``: on a cluster that is shared storage.
Only a local session without that setting gets a fresh scratch folder.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# Settings the jobs are tuned for: UTC timestamps, AQE with skew-join splitting
# and runtime broadcast (Spark checks the measured size against the threshold).
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "32MB",
    "spark.sql.optimizer.windowGroupLimitThreshold": "1000",
    # Export folders hold one sub-folder per user; list them in a bounded number of tasks.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "64",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the recommended runtime settings to an existing session."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder; a local session without one gets a scratch folder."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if conf:
        sc.setCheckpointDir(conf)
        return sc.getCheckpointDir().rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running spendlake jobs")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="spendlake-ckpt-"))
    return sc.getCheckpointDir().rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder for one job run below the checkpoint folder."""
    return f"{checkpoint_root(spark)}/spendlake-work/{name}-{uuid.uuid4().hex[:12]}"


def run_together(spark: SparkSession, *steps: Callable[[], object]) -> None:
    """Run steps that don't need each other's results at the same time, so that each uses the cores others leave idle.

    Returns once all have ended; the first error is raised then.
    """
    with ThreadPoolExecutor(len(steps)) as pool:
        running = [pool.submit(inheritable_thread_target(spark)(step)) for step in steps]
    for step in running:
        step.result()
