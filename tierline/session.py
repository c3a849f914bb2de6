"""Session settings and the shared folder that jobs write to.

Jobs never pick a machine-local folder on a cluster. Intermediate tables,
checkpoints and job outputs go under the folder the cluster names in
``spark.checkpoint.dir``. Only a local-mode session without that setting gets
a fresh private folder, which is what tests and single-machine runs use.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"

# Settings a job relies on: adaptive execution re-plans joins and partition
# counts at runtime from measured sizes, and splits skewed join partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
}


def build_session(
    app_name: str = "tierline",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create or reuse a session with the library's recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(RECOMMENDED_CONF)
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_folder(spark: SparkSession) -> str:
    """Root folder for checkpoints and outputs, shared by all executors.

    Reads ``spark.checkpoint.dir`` from the session. When it is unset, a
    local-mode session gets a new private folder (and the setting is filled
    in for the rest of the session); a cluster session raises instead of
    silently writing to one machine's disk. A session without a local
    SparkContext (Spark Connect) must name the folder in its configuration.
    """
    try:
        sc = spark.sparkContext
    except Exception:
        configured = spark.conf.get(CHECKPOINT_KEY, None)
        if not configured:
            raise RuntimeError(f"{CHECKPOINT_KEY} is not set; jobs need a shared folder") from None
        return configured.rstrip("/")
    configured = sc.getConf().get(CHECKPOINT_KEY, None)
    if configured:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"{CHECKPOINT_KEY} is not set; jobs need a folder every executor can reach"
        )
    folder = tempfile.mkdtemp(prefix="tierline-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir().rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint()`` usable in this session."""
    shared_folder(spark)


def new_run_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared root for one run of a job."""
    return f"{shared_folder(spark)}/runs/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df):
    """Write ``df`` once to the shared checkpoint folder and return a scan of it.

    For an expensive input that several branches of one plan read: each
    branch would otherwise recompute it (branches that prune different
    columns share no shuffle). It also cuts lineage, so a lost executor
    recomputes from the written files.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
