"""Session settings and shared-storage helpers used by every job."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Settings the jobs are written for: adaptive execution with skew-join
# splitting, UTC session time and Arrow transfer for the few pandas steps.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    # Model fitting runs many small jobs; keep the driver's job history short.
    "spark.ui.retainedJobs": "200",
    "spark.ui.retainedStages": "200",
    "spark.ui.retainedTasks": "5000",
    "spark.sql.ui.retainedExecutions": "50",
    "spark.ui.dagGraph.retainedRootRDDs": "200",
    # Plan text is rebuilt on every adaptive re-plan; keep it bounded.
    "spark.sql.maxPlanStringLength": "200000",
}

# Version of the layout of job state (stream state, saved models, merge logs).
# Changing a state schema bumps it, so old checkpoints are never restarted.
STATE_LAYOUT_VERSION = "4"

# Largest dimension (in rows) that a job broadcasts to every task.
MAX_BROADCAST_ROWS = 1_000_000


def build_session(master: str = "local[*]", app: str = "limnos", **conf: str) -> SparkSession:
    """Create or reuse a session with the recommended settings."""
    builder = SparkSession.builder.master(master).appName(app)
    for key, value in {**RECOMMENDED_CONF, "spark.ui.enabled": "false", **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job state.

    Uses the session's ``spark.checkpoint.dir``. When it is unset, a folder
    under the SQL warehouse (shared storage on a cluster) is registered.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        root = warehouse.rstrip("/") + "/_limnos_checkpoints"
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def work_path(spark: SparkSession, job: str, *parts: str) -> str:
    """A stable folder for a job's tables, keyed by the job's inputs."""
    key = hashlib.sha1("|".join(parts).encode()).hexdigest()[:12] if parts else "default"
    return f"{checkpoint_root(spark)}/{job}/v{STATE_LAYOUT_VERSION}-{key}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any file system Spark can read."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise a frame in the shared checkpoint folder (survives executor loss)."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def has_at_most(df: DataFrame, rows: int) -> bool:
    """True when ``df`` holds at most ``rows`` rows; reads at most rows + 1."""
    return df.limit(rows + 1).count() <= rows


def join_dimension(
    facts: DataFrame,
    dim: DataFrame,
    on,
    how: str = "left",
    max_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Join a dimension, broadcasting it only when its size is checked small.

    Beyond ``max_rows`` the join is a shuffle join, where adaptive execution
    splits partitions of hot keys.
    """
    if has_at_most(dim, max_rows):
        dim = F.broadcast(dim)
    return facts.join(dim, on, how)
