"""Session helpers: a tuned local/cluster session and the shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession


def build_session(master: str | None = None, app_name: str = "aloft",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create (or get) a session with adaptive execution on.

    Adaptive query execution coalesces small shuffle partitions, splits
    skewed join partitions and re-plans joins from runtime sizes, which is
    what keeps hub-airport skew from landing on one task.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for k, v in conf.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def work_root(spark: SparkSession) -> str:
    """Shared folder for written tables, stream checkpoints and saved models.

    It is the folder named by ``spark.checkpoint.dir``.  When that setting
    is unset and the session is local, a fresh scratch folder is created and
    registered; a cluster session without the setting is an error, because
    a machine-local folder is not visible to every executor.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        root = tempfile.mkdtemp(prefix="aloft-work-")
        spark.conf.set("spark.checkpoint.dir", root)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def work_path(spark: SparkSession, *parts: str) -> str:
    """Path under the shared work folder."""
    return "/".join([work_root(spark), "aloft", *parts])


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether there is anything at ``path``; errors other than a missing path are raised."""
    try:
        spark.read.format("binaryFile").load(path)
        return True
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return False
        raise


def run_id() -> str:
    return uuid.uuid4().hex[:12]


def stable_name(path: str) -> str:
    """Short, stable folder name for an input location."""
    import hashlib

    digest = hashlib.sha1(os.path.abspath(path).encode() if "://" not in path else path.encode())
    return digest.hexdigest()[:12]
