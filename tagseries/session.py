"""Session helpers: a configured SparkSession and shared work folders.

Jobs that write files, logs or checkpoints need a folder every executor can
reach. On a cluster that is the folder named by ``spark.checkpoint.dir``; it
is read from the session and only set here when it is missing (local runs and
tests).
"""

from __future__ import annotations

import os
import re
import tempfile
import threading
import uuid

from pyspark.sql import SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "tagseries",
                  extra: dict | None = None) -> SparkSession:
    """Return a session with the settings the jobs are written for.

    AQE is on (partition coalescing and skew-join splitting), streaming state
    lives in RocksDB (off-heap, so open windows may exceed executor memory),
    the session zone is UTC, and the web UI is off.
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.streaming.stateStore.providerClass",
                "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def work_root(spark: SparkSession) -> str:
    """The shared folder for run outputs and checkpoints.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint folder). When
    neither is set, a local session gets a fresh local folder, registered so
    later ``checkpoint()`` calls work; on a cluster that is an error.
    """
    root = spark.conf.get(_CHECKPOINT_KEY, None)
    if not root:
        sc_dir = _context(spark).getCheckpointDir() if _context(spark) is not None else None
        if sc_dir:
            root = sc_dir
    if not root:
        if not re.fullmatch(r"local(\[.*\])?", spark.conf.get("spark.master", "local")):
            raise ValueError(f"set {_CHECKPOINT_KEY} to a folder that all executors share")
        root = tempfile.mkdtemp(prefix="tagseries-")
        spark.conf.set(_CHECKPOINT_KEY, root)
    ensure_checkpoint_dir(spark, root)
    return root.rstrip("/")


def _context(spark: SparkSession):
    """The SparkContext of a classic session; None for a remote (Connect) session."""
    try:
        return spark.sparkContext
    except Exception:
        return None


def ensure_checkpoint_dir(spark: SparkSession, root: str | None = None) -> None:
    """Make ``DataFrame.checkpoint()`` usable, pointing it at the shared folder."""
    sc = _context(spark)
    if sc is None:
        return  # a remote session checkpoints into the server's spark.checkpoint.dir
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(os.path.join(root or work_root(spark), "checkpoints"))


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the work root for one job run."""
    return f"{work_root(spark)}/runs/{name}-{uuid.uuid4().hex[:12]}"


_SHIPPED: set[str] = set()
_SHIP_LOCK = threading.Lock()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by executor Python workers, once per application.

    The jobs that run Python on executors (file and workbook writers,
    workbook decoding) call this. The package is
    zipped on the driver and handed to ``addPyFile``, which distributes it
    with the job; an installed copy on the workers works as well.
    """
    sc = _context(spark)
    app = sc.applicationId if sc is not None else spark.conf.get("spark.app.id", "remote")
    with _SHIP_LOCK:
        if app not in _SHIPPED:
            _ship(spark, sc)
            _SHIPPED.add(app)


def _ship(spark: SparkSession, sc) -> None:
    import zipfile

    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    parent = os.path.dirname(pkg_dir)
    zip_path = os.path.join(tempfile.mkdtemp(prefix="tagseries-pkg-"), "tagseries.zip")
    with zipfile.ZipFile(zip_path, "w", zipfile.ZIP_DEFLATED) as zf:
        for root, _dirs, files in os.walk(pkg_dir):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(root, name)
                    zf.write(full, os.path.relpath(full, parent))
    if sc is not None:
        sc.addPyFile(zip_path)
    else:
        spark.addArtifacts(zip_path, pyfile=True)
