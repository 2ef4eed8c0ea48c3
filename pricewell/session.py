"""Session settings the library relies on, and the shared work folder."""

from __future__ import annotations

import os
import re
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job needs.  Times are UTC instants; day boundaries are UTC.
# Payload objects may repeat a key, and the last occurrence must win, as it
# does for ordinary JSON readers.
REQUIRED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings above to ``spark`` and return it."""
    for key, value in REQUIRED_CONF.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    On a cluster this setting names shared storage and is used as is (it is
    also where ``DataFrame.checkpoint`` writes).  Only when neither it nor a
    checkpoint folder of the context is set, as in a local session, is a
    fresh local folder created and registered.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    sc = spark.sparkContext
    if not base:
        base = sc.getCheckpointDir()
    if not base and not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise ValueError("set spark.checkpoint.dir to a folder that the whole cluster shares")
    if not base:
        base = tempfile.mkdtemp(prefix="pricewell-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(base)
    return base


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, never-used folder under the shared folder for one run."""
    return os.path.join(shared_dir(spark), f"{name}-{uuid.uuid4().hex}")
