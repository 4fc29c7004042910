"""Session construction and the shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC session time (timestamps are stored without a zone),
# adaptive execution for partition coalescing and skew handling, Arrow for pandas exchange.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def get_session(app_name: str = "tessera", master: str | None = None,
                conf: dict[str, str] | None = None) -> SparkSession:
    """Build (or reuse) a session with the package defaults applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Lineage cuts, intermediate tables and default outputs live there. Only a
    local-mode session without the setting gets a fresh private folder, so a
    cluster job never falls back to a machine-local path.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if root:
            sc.setCheckpointDir(root)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        root = tempfile.mkdtemp(prefix="tessera-")
        sc.setCheckpointDir(root)
        root = sc.getCheckpointDir() or root
    return root.rstrip("/")


def work_path(spark: SparkSession, *parts: str, fresh: bool = False) -> str:
    """A path below the checkpoint root; ``fresh`` adds a unique run folder."""
    base = checkpoint_root(spark)
    if base.startswith("file:"):
        base = base[len("file:"):]
    pieces = ["tessera", *parts] + ([uuid.uuid4().hex] if fresh else [])
    return "/".join([base.rstrip("/")] + [p.strip("/") for p in pieces])


def path_exists(spark: SparkSession, path: str) -> bool:
    """True where a file or folder exists in whichever store the path names."""
    name = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return name.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(name)


_SHIPPED: set[int] = set()


def ship_package(spark: SparkSession) -> None:
    """Make ``tessera`` importable in local-mode Python workers (once per context).

    Operators that run Python in tasks call this. On a cluster the package is
    deployed with the job (``--py-files`` or an installed wheel), so nothing is
    written; ``tessera.ship=false`` also turns it off locally.
    """
    sc = spark.sparkContext
    if (id(sc) in _SHIPPED or not sc.master.startswith("local")
            or spark.conf.get("tessera.ship", "true") == "false"):
        return
    import shutil

    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    target = os.path.join(local_path(work_path(spark, "pyfiles", fresh=True)), "tessera")
    os.makedirs(os.path.dirname(target), exist_ok=True)
    archive = shutil.make_archive(target, "zip", root_dir=os.path.dirname(pkg_dir), base_dir="tessera")
    sc.addPyFile(archive)
    _SHIPPED.add(id(sc))


def table_path(source_dir: str, name: str) -> str:
    """Location of one Parquet table inside a source folder."""
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so Python file APIs can use the path."""
    return path[len("file:"):] if path.startswith("file:") else path


def ensure_local_dir(path: str) -> str:
    os.makedirs(local_path(path), exist_ok=True)
    return path
