"""Session helpers: working folders and checkpointing.

Stored layers and checkpoints live under the folder the cluster names in
``spark.checkpoint.dir``.  Only a local-mode session with no such setting gets
a private folder of its own, so tests can run anywhere.
"""

from __future__ import annotations

import hashlib
import os
import tempfile

from pyspark.sql import SparkSession

_LOCAL_FALLBACK: dict[str, str] = {}


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, setting it on the context if needed."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        if not current:
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if current:
        # The context picked a unique child folder; store layers beside it.
        return current.rstrip("/").rsplit("/", 1)[0]
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "that every executor can reach"
        )
    key = sc.applicationId
    if key not in _LOCAL_FALLBACK:
        _LOCAL_FALLBACK[key] = tempfile.mkdtemp(prefix="cinelake-")
    sc.setCheckpointDir(os.path.join(_LOCAL_FALLBACK[key], "checkpoints"))
    return _LOCAL_FALLBACK[key]


def work_dir(spark: SparkSession, data_dir: str, job: str) -> str:
    """Folder for the stored outputs of one job over one input folder.

    Reruns of the same job over the same input reuse (and overwrite) it, so
    repeated runs replace their outputs instead of appending.
    """
    place = data_dir.rstrip("/") if "://" in data_dir else os.path.abspath(data_dir)
    tag = hashlib.sha1(place.encode()).hexdigest()[:12]
    return f"{checkpoint_root(spark)}/cinelake/{tag}/{job}"


def ensure_checkpointing(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint()`` usable by resolving the shared folder."""
    checkpoint_root(spark)
