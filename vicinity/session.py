"""Spark session and shared-folder helpers.

Jobs that cut lineage or publish intermediate tables write under the shared
folder the cluster names in ``spark.checkpoint.dir``.  The helpers here read
that setting from the running session and only create a folder of their own
when the session runs in local mode without one (as in tests and laptops).
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

#: Settings every job of this library relies on.  AQE re-plans joins and
#: coalesces shuffle partitions at run time, and its skew-join handling splits
#: the dense grid cells of the proximity joins.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(master: str = "local[*]", app_name: str = "vicinity", **conf: str) -> SparkSession:
    """Create (or reuse) a session with the recommended settings.

    On a cluster the launcher normally supplies the session; this is for local
    runs and tests.  Extra settings are passed as keyword arguments with dots
    replaced by underscores, or through ``conf`` directly.
    """
    builder = SparkSession.builder.master(master).appName(app_name)
    merged = dict(RECOMMENDED_CONF)
    merged.setdefault("spark.ui.enabled", "false")
    # Call-site capture costs several driver round trips per API call; plan
    # building for the wide projections here is much faster without it.
    merged.setdefault("spark.python.sql.dataFrameDebugging.enabled", "false")
    merged.update({k.replace("_", "."): v for k, v in conf.items()})
    for key, value in merged.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def apply_recommended_conf(spark: SparkSession) -> None:
    """Set the runtime SQL settings this library relies on, where unset."""
    for key, value in RECOMMENDED_CONF.items():
        if spark.conf.get(key, None) in (None, ""):
            spark.conf.set(key, value)


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder of the session.

    Reads ``spark.checkpoint.dir`` (or the folder set on the context).  When
    neither is set and the session is local, a fresh folder is created under
    the system temporary folder and registered as the checkpoint folder.  On a
    cluster an unset folder is an error: a machine-local folder would not
    survive the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = sc.getConf().get("spark.checkpoint.dir", None) or spark.conf.get(
        "spark.checkpoint.dir", None
    )
    if configured:
        sc.setCheckpointDir(configured)
        return (sc.getCheckpointDir() or configured).rstrip("/")
    if not _is_local(spark):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    folder = tempfile.mkdtemp(prefix="vicinity-")
    sc.setCheckpointDir(folder)
    return (sc.getCheckpointDir() or folder).rstrip("/")


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A new, unique path under the shared folder for one job's own output."""
    return f"{shared_dir(spark)}/{purpose}/{uuid.uuid4().hex}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` reliably in the shared checkpoint folder.

    Used where one frame feeds several passes (the model frame feeds every
    fit).  A reliable checkpoint survives the loss of executors, unlike a
    cached or locally checkpointed frame.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so Python file APIs can open a local path."""
    if path.startswith("file://"):
        return path[len("file://"):]
    if path.startswith("file:"):
        return path[len("file:"):]
    return path


def is_local_path(path: str) -> bool:
    return "://" not in path or path.startswith("file:")


def ensure_parent(path: str) -> None:
    if is_local_path(path):
        os.makedirs(os.path.dirname(local_path(path)) or ".", exist_ok=True)


_SHIPPED: set[int] = set()

#: Rows that a Python worker gets at a time: Spark's default, and what it is
#: lowered to, as a batch of long texts has to fit into the worker's memory.
BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"
DEFAULT_BATCH, TEXT_BATCH = "10000", "1000"


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers, once per context.

    Steps that run Python on executors (``mapInPandas``) import this package
    there.  In local mode a zip of it is written to the shared folder and added
    with ``addPyFile``, as ``--py-files`` would.  On a cluster the package is
    expected to be installed on the workers or passed with ``--py-files``.
    Rows go to the workers in smaller batches unless the session says otherwise.
    """
    if spark.conf.get(BATCH_ROWS) == DEFAULT_BATCH:
        spark.conf.set(BATCH_ROWS, TEXT_BATCH)
    sc = spark.sparkContext
    key = id(sc._jsc)
    if key in _SHIPPED:
        return
    if not _is_local(spark):
        _SHIPPED.add(key)
        return
    import importlib.util
    import zipfile

    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    root = os.path.dirname(pkg_dir)
    target_dir = local_path(shared_dir(spark))
    os.makedirs(target_dir, exist_ok=True)
    archive = os.path.join(target_dir, f"vicinity-{uuid.uuid4().hex}.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(pkg_dir):
            for name in files:
                if name.endswith(".py") or name.endswith(".sql"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, root))
    if importlib.util.find_spec("vicinity") is not None:
        sc.addPyFile(archive)
    _SHIPPED.add(key)
