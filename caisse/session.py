"""Spark session construction and the shared working folder.

Jobs that persist results (collections, report folders, quarantine tables,
streaming checkpoints) write under the folder the cluster names in
``spark.checkpoint.dir``. On a cluster that folder must be shared storage;
only a local-mode session without one gets a fresh temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Adaptive execution sizes shuffles at run time: start from many shuffle
# partitions and let it coalesce them to about 128 MB each, split skewed
# join partitions, and read files in 128 MB splits. For very large inputs
# raise spark.sql.shuffle.partitions (e.g. to tens of thousands) so that no
# partition outgrows executor memory before coalescing.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.files.maxPartitionBytes": "128m",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "caisse", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with adaptive execution switched on."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for lineage cuts and written tables.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint folder) and
    makes sure ``DataFrame.checkpoint`` writes there too. A local-mode
    session without one gets a new temporary folder; any other session must
    be configured, since a machine-local folder is not visible to executors
    on other hosts.
    """
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not root:
        if not (context.master or "").startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at shared storage "
                "before running jobs that persist results")
        root = tempfile.mkdtemp(prefix="caisse-")
    if not context.getCheckpointDir():
        context.setCheckpointDir(root)
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh, never-used folder under the checkpoint root for one run."""
    return f"{checkpoint_root(spark)}/caisse/{label}-{uuid.uuid4().hex[:12]}"
