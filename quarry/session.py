"""Session helpers: building a session, locating the shared work folder.

Jobs that write tables put them under the shared folder the cluster names in
``spark.checkpoint.dir``.  On a cluster that setting must point at shared
storage (HDFS, S3, ABFS, ...).  Only a local session may fall back to a fresh
temporary folder, which is what tests and one-machine runs get.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def build_session(master: str = "local[*]", app: str = "quarry", shuffle_partitions: int | None = None,
                  extra: dict | None = None) -> SparkSession:
    """A session with the settings every job here assumes.

    UTC session time zone (instants are stored in UTC), AQE on so shuffle
    partition counts and join strategies adapt to the real data size, and the
    web UI off.  ``shuffle_partitions`` should be left ``None`` on a cluster so
    the cluster's own setting (sized to the data) applies.
    """
    b = (SparkSession.builder.master(master).appName(app)
         .config("spark.ui.enabled", "false")
         .config("spark.ui.showConsoleProgress", "false")
         .config("spark.sql.session.timeZone", "UTC")
         .config("spark.sql.adaptive.enabled", "true")
         .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
         .config("spark.sql.adaptive.skewJoin.enabled", "true")
         .config("spark.sql.execution.arrow.pyspark.enabled", "true"))
    if shuffle_partitions is not None:
        b = b.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for k, v in (extra or {}).items():
        b = b.config(k, v)
    spark = b.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


_FALLBACK_ROOTS: dict[str, str] = {}


def shared_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Reads ``spark.checkpoint.dir`` from the session.  When it is unset and the
    session is local, a fresh temporary folder is taken (once per application)
    and registered as the checkpoint folder; a non-local session without the
    setting is an error, since a machine-local folder is invisible to the
    other executors.
    """
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_KEY, None) or sc.getConf().get(CHECKPOINT_KEY, None)
    if not root:
        app = sc.applicationId
        root = _FALLBACK_ROOTS.get(app)
        if root is None:
            if not (sc.master or "").startswith("local"):
                raise RuntimeError(f"{CHECKPOINT_KEY} must name a shared folder on a cluster")
            root = tempfile.mkdtemp(prefix="quarry-")
            _FALLBACK_ROOTS[app] = root
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_workspace(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the shared root for one run of a job."""
    path = f"{shared_root(spark)}/quarry/{name}-{uuid.uuid4().hex[:12]}"
    if "://" not in path or path.startswith("file:"):
        os.makedirs(path.replace("file:", ""), exist_ok=True)
    return path


def table_path(root: str, name: str) -> str:
    """Path of a Parquet table ``name`` inside a folder of tables."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str):
    """Read one Parquet table from a folder of tables."""
    return spark.read.parquet(table_path(root, name))


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers (for pandas UDFs).

    Zips the package in memory, writes the zip into the shared folder through
    the Hadoop file system and registers it with ``addPyFile``, once per Spark
    application.  A cluster that already has the package installed on every
    executor loses nothing but one small upload.
    """
    import io
    import zipfile

    app = spark.sparkContext.applicationId
    if app in _SHIPPED:
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as zf:
        for base, _, files in os.walk(pkg_dir):
            for f in files:
                if f.endswith(".py") or f.endswith(".sql"):
                    full = os.path.join(base, f)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg_dir)))
    target = f"{new_workspace(spark, 'pyfiles')}/quarry.zip"
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(target)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    out = fs.create(jpath, True)
    try:
        out.write(bytearray(buf.getvalue()))
    finally:
        out.close()
    spark.sparkContext.addPyFile(target)
    _SHIPPED.add(app)
