"""Session settings and the shared working folder for stored results."""

from __future__ import annotations

import logging
import tempfile
import uuid

from pyspark.sql import SparkSession

log = logging.getLogger(__name__)

# Settings every job in this package relies on: UTC calendar arithmetic,
# adaptive execution (runtime partition coalescing, skew-join splitting and
# broadcast conversion based on measured sizes), and the RocksDB state store
# so streaming state can exceed executor memory.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str | None = None, app_name: str = "votegrid",
                  shuffle_partitions: int | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the settings above.

    On a cluster, leave ``master`` unset so the launcher decides; size
    ``shuffle_partitions`` to the data (roughly input bytes / 128 MB).
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_root(spark: SparkSession) -> str:
    """The shared folder for stored tables, reports and streaming progress.

    It is the session's checkpoint folder: ``spark.checkpoint.dir`` as the
    cluster configures it (shared storage), or one set earlier with
    ``SparkContext.setCheckpointDir``. Only when neither exists (a local
    run) is a fresh local folder created and registered as the checkpoint
    folder.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        local = tempfile.mkdtemp(prefix="votegrid-")
        log.warning("no checkpoint folder is configured; using local folder %s", local)
        sc.setCheckpointDir(local)
        root = sc.getCheckpointDir() or local
    return root.rstrip("/")


def run_folder(spark: SparkSession, name: str) -> str:
    """A new, empty folder under :func:`work_root` for one run of a job."""
    return f"{work_root(spark)}/{name}/run-{uuid.uuid4().hex[:12]}"


def stable_folder(spark: SparkSession, name: str) -> str:
    """A fixed folder under :func:`work_root`, reused (and replaced) by reruns."""
    return f"{work_root(spark)}/{name}"
