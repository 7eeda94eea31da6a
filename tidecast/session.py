"""Session helpers: recommended settings and the shared checkpoint folder."""

from __future__ import annotations

import os
import re
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job in this package is tuned for. Adaptive execution re-plans
# joins at runtime (broadcasting sides that turn out small, splitting skewed
# partitions) and coalesces small shuffle partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Fall back from whole-stage code generation when a generated method grows
    # past the size the JVM still compiles to native code.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Streaming state (the line ids seen within the watermark) kept in RocksDB
    # rather than on the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def package_root() -> str:
    """The folder holding the ``tidecast`` package."""
    return os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


def make_importable(spark: SparkSession) -> None:
    """Let Python workers of this application import the package from where the driver found it.

    PySpark hands ``SparkContext.environment`` to every Python worker and adds
    its ``PYTHONPATH`` to the worker's search path; this adds the package root
    there (once). It suits local runs and clusters that mount the same folder;
    elsewhere ship the package with ``--py-files`` or install it.
    """
    env = spark.sparkContext.environment
    paths = [p for p in env.get("PYTHONPATH", "").split(os.pathsep) if p]
    if package_root() not in paths:
        env["PYTHONPATH"] = os.pathsep.join([package_root(), *paths])


def _export_package_path() -> None:
    """Let Python workers of a local session import this package, whatever the working folder."""
    root = package_root()
    paths = [p for p in os.environ.get("PYTHONPATH", "").split(os.pathsep) if p]
    if root not in paths:
        os.environ["PYTHONPATH"] = os.pathsep.join([root, *paths])


def local_session(app_name: str = "tidecast", cores: str = "*", shuffle_partitions: int = 8) -> SparkSession:
    """Build a local session for tests and single-machine runs.

    On a cluster, ship the package to executors instead (``--py-files`` or an
    installed wheel) and use the cluster's own session.
    """
    _export_package_path()
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app_name)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, creating a local one only when none is set.

    On a cluster ``spark.checkpoint.dir`` must name a shared folder, which is used as is.
    """
    current = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if current:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(current)
        return current
    if not re.match(r"local(\[|$)", spark.sparkContext.master):
        raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
    folder = tempfile.mkdtemp(prefix="tidecast-ckpt-")
    spark.conf.set("spark.checkpoint.dir", folder)
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def work_dir(spark: SparkSession, name: str) -> str:
    """A folder for tables a job writes, under the shared checkpoint folder."""
    base = ensure_checkpoint_dir(spark)
    return os.path.join(base, name)


def run_dir(spark: SparkSession, name: str) -> str:
    """A new folder for one run of a job, so results of separate runs never share files."""
    return work_dir(spark, f"{name}/{uuid.uuid4().hex}")
