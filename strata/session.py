"""Session helpers: a tuned builder and the shared folder for durable state."""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile

from pyspark import SparkConf
from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(master: str | None = None, app_name: str = "strata", shuffle_partitions: int = 8,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session configured for this library.

    ``master`` defaults to the one the launcher configured (``spark-submit``),
    else ``local[*]``. Adaptive execution is on so that joins whose side turns
    out small at run time become broadcast joins, skewed join partitions are
    split and tiny shuffle partitions are coalesced.
    """
    if master is None:
        master = SparkConf().get("spark.master", None) or "local[*]"
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_root(spark: SparkSession) -> str:
    """Return the shared folder for checkpoints, stream state and job output.

    The cluster names it in ``spark.checkpoint.dir``; Spark then checkpoints
    into a unique folder below it, which is what this returns. Only a local
    session without that setting gets a fresh private folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = sc.getConf().get(CHECKPOINT_CONF, None)
    if configured:
        sc.setCheckpointDir(configured)
    elif (sc.master or "").startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="strata-"))
    else:
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set; a cluster run needs a shared folder for durable state")
    return sc.getCheckpointDir().rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the shared work root for one run of a job."""
    return os.path.join(work_root(spark), f"{name}-{uuid.uuid4().hex[:12]}")


_SHIPPED_TO: set[str] = set()


def ship_library(spark: SparkSession) -> None:
    """Make this package importable in the Python workers of the session (once per SparkContext).

    Jobs that run Python on the executors (grouped-map and stateful pandas
    functions) call functions of this package; the package is zipped on
    the driver and distributed with ``addPyFile``. Harmless when the package
    is already installed on the workers.
    """
    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED_TO:
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    archive = os.path.join(tempfile.mkdtemp(prefix="strata-lib-"), "strata.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(package_dir):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(package_dir)))
    sc.addPyFile(archive)
    _SHIPPED_TO.add(sc.applicationId)
