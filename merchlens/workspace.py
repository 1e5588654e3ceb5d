"""Where jobs keep the tables they write between steps.

Written tables and checkpoints live under the session's ``spark.checkpoint.dir``,
which on a cluster names shared storage that survives the loss of an executor.
A local session without a checkpoint directory gets a fresh local folder, with a
warning; on a cluster that is an error.
"""

from __future__ import annotations

import os
import tempfile
import uuid
import warnings

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint directory, set to a fresh local folder if unset."""
    return ensure_checkpoint_dir(spark)


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure the session can checkpoint, and return the checkpoint root."""
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None)
    current = sc.getCheckpointDir()
    if configured:
        if not current:
            sc.setCheckpointDir(configured)
        return configured
    if current:
        return os.path.dirname(current.rstrip("/")) if _is_rdd_subdir(current) else current
    if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
        raise RuntimeError("Set spark.checkpoint.dir to shared storage: executors can't share a local folder")
    local = tempfile.mkdtemp(prefix="merchlens-checkpoints-")
    warnings.warn("spark.checkpoint.dir is unset; using the local folder " + local
                  + ".", stacklevel=2)
    sc.setCheckpointDir(local)
    return local


def _is_rdd_subdir(path: str) -> bool:
    # SparkContext.setCheckpointDir appends a random UUID folder to the configured path.
    tail = os.path.basename(path.rstrip("/"))
    try:
        uuid.UUID(tail)
        return True
    except ValueError:
        return False


def fresh_folder(spark: SparkSession, name: str) -> str:
    """A new, unused folder for one run's output under the checkpoint directory."""
    return os.path.join(checkpoint_root(spark), "merchlens", f"{name}-{uuid.uuid4().hex}")


def stable_folder(spark: SparkSession, name: str, *parts: str) -> str:
    """A folder named by its inputs, so reruns of a job find their earlier work."""
    import hashlib

    digest = hashlib.sha1("\u0000".join(parts).encode("utf-8")).hexdigest()[:16]
    return os.path.join(checkpoint_root(spark), "merchlens", f"{name}-{digest}")
