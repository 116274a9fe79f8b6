"""Session helpers: a tuned SparkSession for command-line runs and the shared work folder."""

from __future__ import annotations

import os
import re
import uuid

from pyspark.sql import SparkSession


UNION_PARTITIONING = "spark.sql.unionOutputPartitioning"


def plan_unions_safely(spark: SparkSession) -> None:
    """Shuffle a union before it is joined by key, unless the session has a setting of its own.

    Spark 4.1 otherwise relies on the partitioning of the union's parts. Adaptive execution may still
    change one of them, and the join then fails with "Can't zip RDDs with unequal numbers of partitions".
    """
    if not spark._jsparkSession.conf().contains(UNION_PARTITIONING):
        spark.conf.set(UNION_PARTITIONING, "false")


def build_session(master: str | None = None, app_name: str = "ledgermatch", **conf: str) -> SparkSession:
    """Create (or reuse) a session with adaptive execution on and the web UI off.

    On a cluster, leave ``master`` unset so that spark-submit decides.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    defaults = {
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        UNION_PARTITIONING: "false",
    }
    defaults.update(conf)
    for key, value in defaults.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _local_checkpoints(spark: SparkSession) -> str:
    """A folder in the warehouse, for a session whose executors share this machine's disk."""
    master = spark.sparkContext.master
    if not re.match(r"local(\[|$)", master):
        raise ValueError(f"set spark.checkpoint.dir to a folder that all executors of {master} share")
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_ledgermatch_checkpoints"


def shared_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder for intermediate tables under the cluster's shared checkpoint folder.

    The folder comes from ``spark.checkpoint.dir``; when that is unset in a local
    session, one is created under the warehouse folder and registered. On a cluster
    the setting is required.
    """
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        base = _local_checkpoints(spark)
        spark.sparkContext.setCheckpointDir(base)
    base = base.rstrip("/")
    return f"{base}/{purpose}-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint`` usable, keeping a folder the cluster already names."""
    if spark.sparkContext.getCheckpointDir():
        return
    spark.sparkContext.setCheckpointDir(spark.conf.get("spark.checkpoint.dir", None) or _local_checkpoints(spark))


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so Python-side file helpers can open a local path."""
    if path.startswith("file:"):
        path = path[5:]
        while path.startswith("//"):
            path = path[1:]
    return os.path.abspath(path)


def materialize(df, purpose: str):
    """Write ``df`` once as Parquet under the shared work folder and read it back.

    This cuts lineage like ``checkpoint()`` but computes the plan only once and
    keeps a columnar copy, so later readers prune columns and push filters.
    """
    plan_unions_safely(df.sparkSession)
    path = shared_work_dir(df.sparkSession, purpose)
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


_SHIPPED: set[str] = set()

BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def bound_arrow_batches(spark: SparkSession, size: int = 8 * 2**20) -> None:
    """Limit the bytes that a Python worker gets at once, unless the session has a limit of its own.

    Spark otherwise cuts batches by row count, and 10,000 long texts need much memory.
    """
    if not spark._jsparkSession.conf().contains(BATCH_BYTES):
        spark.conf.set(BATCH_BYTES, str(size))


def ship_package(spark: SparkSession) -> None:
    """Make ``ledgermatch`` importable by Python workers, as ``--py-files`` would, and bound their batches.

    Jobs that run Python on executors (workbook decoding and export, report
    hashing) call this first. When the package is installed on the cluster
    nodes it is harmless: the zip only adds a copy to the import path.
    """
    bound_arrow_batches(spark)
    import tempfile
    import zipfile

    sc = spark.sparkContext
    key = sc.applicationId
    if key in _SHIPPED:
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    archive = os.path.join(tempfile.mkdtemp(prefix="ledgermatch-pyfiles-"), "ledgermatch.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(package_dir):
            for name in files:
                if name.endswith(".py") or name.endswith(".sql"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(package_dir)))
    sc.addPyFile(archive)
    _SHIPPED.add(key)
