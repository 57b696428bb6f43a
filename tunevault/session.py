"""Session settings and the shared folder used for written intermediate tables.

Jobs that cut lineage (``checkpoint``) or write a new version of the catalog need a
folder every executor can reach. On a cluster that is ``spark.checkpoint.dir``; a
local session without one gets a fresh private folder, which is only valid because
driver and executors share one machine.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Settings the jobs are written for: adaptive execution re-plans joins from measured
# sizes (a dimension becomes a broadcast only when its shuffle output is small), splits
# skewed join partitions such as the compilation artist, and coalesces tiny partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def create_session(
    master: str = "local[*]", shuffle_partitions: int = 8, app: str = "tunevault", driver_memory: str = "8g"
) -> SparkSession:
    """Build (or reuse) a session with the settings above."""
    builder = SparkSession.builder.master(master).appName(app).config("spark.driver.memory", driver_memory)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and written intermediate tables.

    Reads ``spark.checkpoint.dir`` from the session. Only a local-mode session with
    the setting unset gets its own fresh folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the whole cluster")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tunevault-"))
    return sc.getCheckpointDir()


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, never-used folder under the shared folder."""
    return f"{shared_dir(spark).rstrip('/')}/{label}-{uuid.uuid4().hex}"


MOST_SENT_BYTES = 128 << 20


def few_enough(df: DataFrame, row_bytes: int = 32) -> bool:
    """Whether a table is small enough to be sent to every executor."""
    return df.count() * row_bytes <= MOST_SENT_BYTES


def lookup(df: DataFrame, row_bytes: int = 32) -> DataFrame:
    """A written table to be joined to a large one: sent to every executor if it is small enough.

    Both ways give the same rows; a table that is sent spares the large one a shuffle.
    """
    return F.broadcast(df) if few_enough(df, row_bytes) else df
