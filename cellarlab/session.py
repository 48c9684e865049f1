"""Session settings and the shared working folder.

Jobs that must cut lineage or keep state between runs write under the
folder named by ``spark.checkpoint.dir``, which a cluster points at shared
storage. The session is never asked to invent one: when the setting is
absent the caller must pass a folder explicitly.
"""

from __future__ import annotations

import posixpath
import uuid

from pyspark.sql import SparkSession

# Settings the jobs rely on; a cluster may override the sizes.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Jobs cut lineage with checkpoint(); let Spark delete checkpoint files
    # once their DataFrames are no longer referenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``; an error when unset."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage or pass a folder explicitly"
        )
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root


def workspace(spark: SparkSession, *parts: str, fresh: bool = False) -> str:
    """A folder under the checkpoint root; ``fresh`` appends a unique suffix."""
    root = checkpoint_root(spark)
    names = list(parts)
    if fresh:
        names.append(uuid.uuid4().hex)
    return posixpath.join(root, "cellarlab", *names)
