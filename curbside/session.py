"""Session settings and the shared folder that jobs write into."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the jobs are tuned for. They are applied only where the session
# leaves them unset, so a cluster's own configuration always wins.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def build_session(master: str | None = None, app_name: str = "curbside", **conf: str) -> SparkSession:
    """Create or reuse a session; settings passed here win, the recommended ones fill gaps."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {"spark.ui.enabled": "false", **conf}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    apply_recommended(spark)
    return spark


def apply_recommended(spark: SparkSession) -> None:
    """Set each recommended setting the session leaves unset."""
    for key, value in RECOMMENDED_CONF.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster the setting must name a folder every executor can reach. A
    local session without it gets a fresh temporary folder, registered as the
    context's checkpoint folder so later jobs reuse it.
    """
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if root:
        if context.getCheckpointDir() is None:
            # DataFrame.checkpoint() writes to the context's folder; point it at the shared one.
            context.setCheckpointDir(root)
        return root.rstrip("/")
    if not context.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    context.setCheckpointDir(tempfile.mkdtemp(prefix="curbside-"))
    return context.getCheckpointDir().rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the shared checkpoint folder for one job run."""
    return f"{checkpoint_root(spark)}/curbside/{name}/{uuid.uuid4().hex}"


def store_dir(spark: SparkSession, name: str, source: str) -> str:
    """The folder under the shared checkpoint folder that holds a store of ``source``, the same in every run."""
    return f"{checkpoint_root(spark)}/curbside/{name}/{uuid.uuid5(uuid.NAMESPACE_URL, source.rstrip('/')).hex}"
