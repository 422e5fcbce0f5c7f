"""Session helpers: a configured session builder and the shared work folder.

Jobs that write (raw zone, curated days, serving table, streaming state) put
their files under the shared folder named by `spark.checkpoint.dir`, the same
folder `DataFrame.checkpoint()` uses, so that every executor can read what
another wrote and lost executors do not lose data.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def forum_session(app_name: str = "threadline", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """A session configured the way the jobs expect: UTC, adaptive execution, no UI.

    Streaming state (one entry per post, kept because no row is ever dropped
    as late) lives in RocksDB on executor disk rather than on the JVM heap.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.streaming.stateStore.providerClass",
                       "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The shared folder from `spark.checkpoint.dir`.

    When the setting is absent and Spark runs in local mode, a fresh folder is
    made and registered as the checkpoint folder. On a cluster the setting
    must be present: a machine-local folder would not survive executor loss.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder for this job")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="threadline-"))
    return sc.getCheckpointDir().rstrip("/")


def new_workspace(spark: SparkSession, name: str) -> str:
    """A fresh, uniquely named folder under the shared folder for one job run."""
    return f"{shared_dir(spark)}/threadline/{name}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialises a DataFrame in the shared checkpoint folder and cuts its lineage."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)
