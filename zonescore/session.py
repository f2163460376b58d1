"""Session helpers: a tuned SparkSession and the shared work folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings a job wants whatever the cluster: adaptive execution (coalescing,
# skew-join splitting), a fixed session time zone, since every stored
# timestamp is zone-less, and a union that does not claim its inputs' hash
# partitioning (with adaptive coalescing the inputs' partitions need not line
# up, and a window above such a union then misses rows of the same key).
JOB_SETTINGS = {
    "spark.sql.unionOutputPartitioning": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


def build_session(master: str | None = None, app_name: str = "zonescore",
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Create or fetch a session with the job settings applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in JOB_SETTINGS.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.ui.enabled", "false").config("spark.ui.showConsoleProgress", "false")
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared folder named by ``spark.checkpoint.dir``.

    A cluster names a shared folder there; jobs keep checkpoints and their
    written intermediate tables under it.  Only a local-mode session with no
    setting gets a fresh folder of its own.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        path = tempfile.mkdtemp(prefix="zonescore-ckpt-")
        spark.conf.set("spark.checkpoint.dir", path)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(path)
    return path


def scratch_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the shared work folder for one run."""
    root = ensure_checkpoint_dir(spark).rstrip("/")
    return f"{root}/zonescore/{purpose}-{uuid.uuid4().hex}"
