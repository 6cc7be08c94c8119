"""Session construction and the shared folder for checkpoints and written tables."""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(master: str = "local[*]", app_name: str = "inkstream",
                  shuffle_partitions: int = 8, **conf: str) -> SparkSession:
    """A session with the settings the jobs are written for.

    UTC session time, adaptive execution with skew handling, Arrow for pandas
    UDFs and no web UI. Extra ``conf`` entries override the defaults.
    """
    builder = (
        SparkSession.builder.master(master).appName(app_name)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def ship_code() -> None:
    """Send this package's Python functions to executors by value.

    UDFs, ``mapInPandas`` functions and the rounds source are defined in this
    package. Registering it with PySpark's serializer makes their code travel
    with the task, so executors need only the third-party libraries, not an
    installed copy of the package.
    """
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules["inkstream"])


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster the setting names storage every executor can reach, so the
    session's value is always used. Only a local session, whose tasks run on
    this machine, may leave it unset: it gets a fresh private folder.
    """
    sc = spark.sparkContext
    root = sc.getConf().get(CHECKPOINT_CONF, None)
    if root is None and sc.getCheckpointDir() is None and not re.match(r"local(\[|$)", sc.master):
        raise ValueError(f"set {CHECKPOINT_CONF} to a folder that the driver and all executors share")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root or tempfile.mkdtemp(prefix="inkstream-"))
    return (root or sc.getCheckpointDir()).rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder under the checkpoint root for one run of ``job``."""
    return f"{checkpoint_root(spark)}/inkstream/{job}/{uuid.uuid4().hex}"


