"""Spark session defaults and the shared working folder."""

from __future__ import annotations

import logging
import tempfile

from pyspark.sql import SparkSession

log = logging.getLogger(__name__)

#: Settings every warehouse session wants: adaptive execution (coalescing and skew
#: splitting), UTC so dates never shift, and no web UI.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(
    master: str | None = None,
    app_name: str = "strata",
    shuffle_partitions: int | None = None,
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the warehouse defaults applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(DEFAULT_CONF)
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def is_single_machine(master: str) -> bool:
    """Whether driver and tasks share one process, and so one disk."""
    return master == "local" or master.startswith("local[")


def work_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written intermediate tables.

    On a cluster this is the folder named by ``spark.checkpoint.dir``, which every
    executor can reach; without that setting the call raises, because files written to
    a machine's own disk would be missing for the other executors. Only a session in
    local mode gets a private folder when it names none.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if not current:
        current = spark.conf.get("spark.checkpoint.dir", None)
        if current:
            sc.setCheckpointDir(current)
    if not current:
        if not is_single_machine(sc.master):
            raise ValueError(
                "spark.checkpoint.dir is not set: name a folder that the driver and every executor share"
            )
        current = tempfile.mkdtemp(prefix="strata-work-")
        log.warning("spark.checkpoint.dir is not set; using the local folder %s", current)
        sc.setCheckpointDir(current)
        current = sc.getCheckpointDir() or current
    return current.rstrip("/")
