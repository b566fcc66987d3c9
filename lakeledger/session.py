"""Session helpers: where jobs keep their working tables and checkpoints."""

from __future__ import annotations

import os
import tempfile
import uuid
from urllib.parse import urlparse

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    On a cluster the setting must be present: working tables written to a
    machine-local folder would vanish with the executor that wrote them. Only a
    local-mode session without the setting gets a private temporary folder.
    """
    configured = spark.conf.get(CHECKPOINT_CONF, None)
    if not configured:
        configured = spark.sparkContext.getConf().get(CHECKPOINT_CONF, None)
    if configured:
        return configured.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set; point it at a folder every executor can reach"
        )
    local = tempfile.mkdtemp(prefix="lakeledger-")
    try:
        spark.conf.set(CHECKPOINT_CONF, local)
    except Exception:
        # Some deployments refuse core settings at runtime; the checkpoint directory below suffices.
        pass
    spark.sparkContext.setCheckpointDir(local)
    return local


def _is_local_path(path: str) -> bool:
    scheme = urlparse(path).scheme
    return scheme in ("", "file")


def run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared folder for one run of one job."""
    path = f"{shared_dir(spark)}/lakeledger/{name}-{uuid.uuid4().hex[:12]}"
    if _is_local_path(path):
        os.makedirs(urlparse(path).path if path.startswith("file:") else path, exist_ok=True)
    return path


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint()`` usable, writing under the shared folder."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(f"{shared_dir(spark)}/lakeledger/rdd-checkpoints")
