"""Where jobs keep the tables they write.

Jobs that store intermediate or result tables (quarantine tables, merged flight
tables, stream logs and checkpoints) put them under the shared folder the cluster
names in ``spark.checkpoint.dir``.  Each run takes a fresh sub-folder, so nothing a
job writes is ever overwritten by another run.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and stored tables.

    Taken from ``spark.checkpoint.dir``.  Only a single-machine session (``local``
    master) without that setting gets a private folder of its own, which is then also
    used for ``DataFrame.checkpoint``.
    """
    sc = spark.sparkContext
    folder = sc.getConf().get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"{CHECKPOINT_DIR_KEY} is not set; point it at a folder every executor can reach"
            )
        folder = tempfile.mkdtemp(prefix="flightdesk-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder path under the shared folder, named for its purpose."""
    return f"{shared_dir(spark)}/flightdesk/{purpose}-{uuid.uuid4().hex}"
